"""Test that feature joins process a bounded number of candidate rows per task."""

import pytest
from pyspark.sql import functions as F

from revisit.operators import skew
from revisit.plans.features import features_before_cutoff, with_features
from revisit.sources.tables import InputTables
from tests.support import assert_same_rows


def test_rows_per_task_stay_bounded_as_candidate_count_grows(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(skew, "JOIN_ROWS_PER_TASK", 1000, raising=False)
    for candidate_count in (10_000, 30_000):
        pairs_df = spark.range(candidate_count).selectExpr(
            "id AS user_id", "id DIV 2 AS merchant_id"
        )
        matrix_df = with_features(pairs_df, InputTables(spark, small_dir))
        rows_per_task = (
            matrix_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
        assert rows_per_task.sum() == candidate_count and rows_per_task.max() < 1250


@pytest.mark.parametrize("salted", [False, True])
def test_explicit_partition_count_preserves_rows_without_extra_shuffle(
    spark, as_if_large, capsys, salted
):
    left_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(500).selectExpr("nullif(id, 1) AS key", "id AS value")
    left_df, lookup_df = (
        df.withColumn("day", F.expr("DATE '2025-06-01' + int(key % 2)"))
        for df in (left_df, lookup_df)
    )
    salts = skew.compute_salts(left_df, ["key"]) if salted else None
    joined_df = skew.lookup(
        left_df, lookup_df, ["day", "key"], salts=salts, partitions=11
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert_same_rows(joined_df, skew.lookup(left_df, lookup_df, ["day", "key"]))


def test_cutoff_features_are_unaffected_by_rows_per_task_limit(
    spark, awkward_dir, as_if_large, monkeypatch
):
    expected = features_before_cutoff(spark, awkward_dir).toArrow()
    monkeypatch.setattr(skew, "JOIN_ROWS_PER_TASK", len(expected) / 12)
    assert_same_rows(features_before_cutoff(spark, awkward_dir), expected)
