"""Test that unknown history entries stay null or are filled with a default code before the arrays are built."""

from revisit.operators.histories import build_merchant_histories
from revisit.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows


def test_unknown_entries_are_filled_without_higher_order_functions(spark, capsys):
    actions = [
        (9, 1, 5, 3),
        (2, 1, 6, 0),
        (4, 1, 7, 2),
        (3, 1, 5, None),
        (11, 1, 5, 1),
        (1, 2, 6, 9),
    ]
    log_df = create_small_dataframe(
        spark,
        actions,
        "log_seq bigint, user_id bigint, merchant_id bigint, action_type int",
    )
    vocabulary_df = create_small_dataframe(
        spark,
        [("merchant", 1, 5), ("merchant", 2, 6)],
        "vocabulary string, code int, raw_id bigint",
    )
    for unknown_code in (None, -1):
        histories_df = build_merchant_histories(log_df, vocabulary_df, 4, unknown_code)
        assert collect_sorted_rows(histories_df) == [
            (1, 4, [2, 1, unknown_code, 1], [1, unknown_code, 3, 4]),
            (2, 1, [2], [unknown_code]),
        ]
        histories_df.explain()
        assert "lambdafunction" not in capsys.readouterr().out
