"""Reporting jobs that summarize the activity log, labels and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.numbers import safe_divide
from revisit.operators.candidates import with_profile
from revisit.operators.scaling import summarize_features
from revisit.plans.features import get_all_candidates, read_clean_log, with_features
from revisit.schema import ACTION_TYPES, FEATURES, PAIR_KEYS, PURCHASE
from revisit.sources.tables import InputTables, read_table

_IS_PURCHASE = f"action_type = {PURCHASE}"


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics to check for constant features, train/test drift and label correlation."""
    tables = InputTables(spark, data_dir)
    return summarize_features(
        with_features(get_all_candidates(tables), tables), FEATURES, ["origin"]
    )


def label_rates_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate by age range and gender, with totals under 'all'."""
    tables = InputTables(spark, data_dir)
    users = (
        tables["train_pairs"]
        .groupBy("user_id")
        .agg(F.expr("count(*) AS pairs"), F.expr("sum(label) AS returns"))
    )
    label_counts = (
        with_profile(users, tables["user_info"])
        .cube("age_range", "gender")
        .agg(
            F.expr("sum(pairs) AS pair_rows"),
            F.expr("count(*) AS user_count"),
            F.expr("sum(returns) AS positives"),
        )
    )
    return label_counts.selectExpr(
        "coalesce(string(age_range), 'all') AS age_group",
        "coalesce(string(gender), 'all') AS gender_group",
        "pair_rows",
        "user_count",
        "positives",
        "positives / pair_rows AS label_rate",
    )


def merchant_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's visitors and buyers by age range and gender."""
    visitors = (
        read_clean_log(spark, data_dir)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("count(*) AS actions"), F.expr(f"bool_or({_IS_PURCHASE}) AS bought")
        )
    )
    audience = (
        with_profile(visitors, read_table(spark, data_dir, "user_info"))
        .groupBy("merchant_id", "age_range", "gender")
        .agg(
            F.expr("sum(actions) AS row_count"),
            F.expr("count(*) AS visitors"),
            F.expr("count_if(bought) AS buyers"),
        )
    )
    return audience.selectExpr(
        "*", "visitors / sum(visitors) OVER (PARTITION BY merchant_id) AS visitor_share"
    )


def merchant_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's conversion funnel (visit, purchase, repeat purchase on another day) without labels."""
    purchase_day_expr = f"IF({_IS_PURCHASE}, action_day, NULL)"
    visitors = (
        read_clean_log(spark, data_dir)
        .withColumn("purchase_day", F.expr(purchase_day_expr))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr(f"bool_or({_IS_PURCHASE}) AS bought"),
            F.expr("min(purchase_day) < max(purchase_day) AS returned"),
        )
    )
    merchants = visitors.groupBy("merchant_id").agg(
        F.expr("count(*) AS visitors"),
        F.expr("count_if(bought) AS buyers"),
        F.expr("count_if(returned) AS returning_buyers"),
    )
    return merchants.withColumns(
        {
            "buy_rate": safe_divide("buyers", "visitors"),
            "return_rate": safe_divide("returning_buyers", "buyers"),
        }
    )


def merchant_monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each merchant's monthly action counts by action type and add the month-over-month change.

    Rows with a null date are assigned to month 0. As in a standard pivot, cells with no actions are null.
    """
    pivot_conditions = {
        f"action_{action}": f"action_type = {action}" for action in ACTION_TYPES
    }
    pivot_conditions["action_other"] = (
        f"action_type IS NULL OR action_type NOT IN {ACTION_TYPES}"
    )
    monthly_counts = (
        read_clean_log(spark, data_dir)
        .groupBy("merchant_id", F.expr("coalesce(month(action_day), 0) AS month_no"))
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"nullif(count_if({condition}), 0) AS {name}")
                for name, condition in pivot_conditions.items()
            ),
        )
    )
    previous_month_window = "PARTITION BY merchant_id ORDER BY month_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    change_expr = (
        f"row_count - coalesce(sum(row_count) OVER ({previous_month_window}), 0)"
    )
    return monthly_counts.selectExpr(
        "*", f"IF(month_no > 1, {change_expr}, NULL) AS row_change"
    )
