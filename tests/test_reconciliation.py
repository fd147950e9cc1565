"""Tests for reconciling the packed export with the other input tables, using hand-computed results."""

from revisit.plans.inputs import export_reconciliation
from revisit.plans.inputs_sql import EXPORT_RECONCILIATION_SQL
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_tables

CLICK, BLANK = "100:7:5:0511:0", "101:8:::"
# The export is synthetic, and some of its packed records are intentionally malformed.
TABLES = {
    "user_log": [
        (1, 1, 100, 7, 10, 5, "0511", 0),
        (2, 1, 100, 7, 10, 5, "0511", 0),
        (3, 1, 101, 8, 10, None, "", None),
        (4, 1, 101, 8, 10, None, None, None),
        (5, 2, 100, 7, 10, None, "511", 2),
    ],
    "user_info": [(1, 3, None), (2, 4, 1)],
    "train_pairs": [(1, 1, 10, 1), (2, 1, 10, 0), (3, 2, 10, 0)],
    "test_pairs": [(1, 1, 10, None)],
    "aux_labels": [
        (1, 1, 10, 3, 2, 1, f"{BLANK}#{CLICK}#{BLANK}#{CLICK}"),
        (2, 1, 10, 3, None, None, f"{CLICK}#{CLICK}#{CLICK}##x:7:5:0511:0"),
        (3, 2, 10, 4, 0, 1, "100:7:0:511:2#100:7::0511:2#100:7::511:2"),
        (4, 3, 10, None, 2, -1, None),
        (5, 3, 10, 1, None, None, ""),
        (6, 2, 10, 4, 1, -1, "100:7::511:2"),
        (7, 3, 10, 0, 2, 7, None),
    ],
}


def test_matches_actions_as_multisets_and_reports_mismatches(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **TABLES)
    result_df = export_reconciliation(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(result_df) == [
        (1, 1, 10, 4, 0, 4, 4, True, True),
        (2, 1, 10, 3, 2, 4, 2, True, True),
        (3, 2, 10, 3, 0, 1, 1, False, False),
        (4, 3, 10, 0, 0, 0, 0, True, True),
        (5, 3, 10, 0, 0, 0, 0, False, False),
        (6, 2, 10, 1, 0, 1, 1, False, True),
        (7, 3, 10, 0, 0, 0, 0, False, True),
    ]
    assert_same_rows(result_df, run_sql(EXPORT_RECONCILIATION_SQL, input_dir))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "disagreements")),
        "row_id",
        "differences",
    ) == [
        (2, ["invalid_pieces", "actions_not_in_log", "actions_not_in_export"]),
        (3, ["actions_not_in_log", "label", "profile"]),
        (5, ["label", "profile"]),
        (6, ["label"]),
        (7, ["label"]),
    ]


def test_fully_reconciles_each_export_row_when_both_sides_are_skewed(
    spark, tmp_path, as_if_large
):
    skewed_tables = {
        "user_log": [(row_id, 1, 100, 7, 10, 5, "0511", 0) for row_id in range(40)],
        "aux_labels": [
            (copies, 1, 10, 3, 2, 0, "#".join([CLICK] * copies)) for copies in range(60)
        ],
    }
    result_df = export_reconciliation(
        spark, write_tables(tmp_path, **TABLES | skewed_tables)
    )
    expected = [(copies, 40, min(copies, 40)) for copies in range(60)]
    assert (
        collect_sorted_rows(result_df, "packed_rows", "log_rows", "matched_rows")
        == expected
    )
