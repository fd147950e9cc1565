"""Tests that activity profiles are built from log partitions of bounded size."""

from pyspark.sql import functions as F

from revisit.operators import activity


def test_partition_size_stays_bounded_as_log_grows(spark, monkeypatch):
    monkeypatch.setattr(activity, "ACTIONS_PER_TASK", 1000)
    for row_count in (10_000, 40_000):
        [partitioned_df] = activity.user_routes(
            spark.range(row_count).selectExpr("id DIV 4 AS user_id")
        )
        partition_sizes = (
            partitioned_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
        assert partition_sizes.sum() == row_count and partition_sizes.max() < 1250
