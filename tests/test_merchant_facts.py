"""Tests that distinct users per merchant are counted in partitions of bounded size."""

from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from revisit.operators import activity, skew
from tests.support import assert_same_rows


def actions(spark, count, user_id_expr="id DIV 2"):
    id_exprs = [
        "id % 3 AS merchant_id",
        "id % 17 AS item_id",
        "id % 5 AS cat_id",
        "id % 7 AS brand_id",
    ]
    day_expr = "DATE '2025-06-01' + int(id % 90) AS action_day"
    return spark.range(0, count, numPartitions=2).selectExpr(
        f"{user_id_expr} AS user_id", *id_exprs, "id % 4 AS action_type", day_expr
    )


def test_user_fact_partition_size_stays_bounded_as_log_grows(spark, monkeypatch):
    monkeypatch.setattr(activity, "ACTIONS_PER_TASK", 1000)
    for row_count in (10_000, 40_000):
        user_facts_df, other_facts_df = activity.partition_facts(
            actions(spark, row_count), activity.MERCHANT
        )
        partition_sizes = (
            user_facts_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
        assert partition_sizes.sum() == row_count and partition_sizes.max() < 1250
        assert other_facts_df.distinct().count() == 3 * (17 + 5 + 7 + 4)


def test_skew_handling_preserves_profiles_with_hot_and_null_users(spark, monkeypatch):
    log_df = actions(
        spark, 3000, "CASE WHEN id % 4 = 0 THEN 7 WHEN id % 4 > 1 THEN id DIV 9 END"
    )
    cutoffs = (date(2025, 6, 3), date(2025, 8, 1))
    cutoff_case = (
        activity.filter_before_cutoffs(log_df, cutoffs),
        replace(activity.MERCHANT, cutoffs=cutoffs),
    )
    cases = [(log_df, activity.MERCHANT), cutoff_case]
    expected_profiles = [activity.build_activity_profile(*case) for case in cases]
    monkeypatch.setattr(activity, "ACTIONS_PER_TASK", 200)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    for case, expected_df in zip(cases, expected_profiles):
        assert_same_rows(activity.build_activity_profile(*case), expected_df)
