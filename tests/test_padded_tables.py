"""Tests that histories are padded on write and that the Arrow and Spark writers produce the same table."""

import pyarrow.parquet as pq
import pytest

from revisit.operators import histories
from revisit.plans.sequences import sequence_matrix
from revisit.sources.arrow_tables import write_batches
from tests.support import collect_sorted_rows

LISTS = [(1, None), (2, []), (3, [7, None]), (4, [1, 2, 3]), (5, [None, 5, 6, 8])]
PADDED = [
    (1, [0, 0, 0]),
    (2, [0, 0, 0]),
    (3, [7, None, 0]),
    (4, [1, 2, 3]),
    (5, [None, 5, 6]),
]


@pytest.mark.parametrize("by_arrow", [True, False])
def test_write_padded_pads_arrays_and_does_not_overwrite(
    spark, tmp_path, monkeypatch, configure, by_arrow
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    if not by_arrow:
        monkeypatch.setattr(histories, "arrow_reaches", lambda *_: False)
    df = spark.createDataFrame(LISTS, "id int, seen array<int>").coalesce(2)
    path = str(tmp_path / "50% é" / "table")
    assert collect_sorted_rows(histories.write_padded(df, ["seen"], path, 3)) == PADDED
    with pytest.raises(Exception, match="table"):
        histories.write_padded(df, ["seen"], path, 2)
    assert collect_sorted_rows(spark.read.parquet(path)) == PADDED


def test_empty_table_preserves_schema(spark, tmp_path):
    empty_df = spark.range(0).selectExpr("id", "array(1) AS seen")
    path = str(tmp_path / "table")
    assert histories.write_padded(empty_df, ["seen"], path).isEmpty()
    assert spark.read.parquet(path).dtypes == empty_df.dtypes


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        write_batches(
            spark.range(0, 4, numPartitions=1),
            str(tmp_path / "table"),
            lambda batch: len(batch) / 0,
        )
    assert not list(tmp_path.iterdir())


def test_sequence_matrix_is_padded_and_written_with_arrow(spark, small_dir, tmp_path):
    sequence_matrix(spark, small_dir, str(tmp_path))
    part_files = [pq.ParquetFile(path) for path in (tmp_path / "matrix").glob("part-*")]
    assert part_files and all(
        "arrow" in part.metadata.created_by for part in part_files
    )
    for column in histories.MERCHANT_HISTORY:
        assert {
            len(history)
            for part in part_files
            for history in part.read([column])[column]
        } == {500}
