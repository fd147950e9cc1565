"""Approximate aggregations using fixed-size, mergeable sketches. For monitoring and sizing, never model features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from revisit.operators.metrics import is_scored
from revisit.operators.scaling import by_feature

# Log2 of the HyperLogLog register count. The standard errors are about 1.6% and 0.6%.
GROUP_PRECISION = 12
COLUMN_PRECISION = 15
_MERGE_GROUPS = 256


def _group_for_merge(df: DataFrame) -> GroupedData:
    """Group input partitions for a two-stage aggregation, so that no single task merges every sketch."""
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "merge_group"
    )


def estimate_distinct_counts(
    df: DataFrame, key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts per key.

    ``columns`` maps each output name to the column to count.
    """
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg({column}, {GROUP_PRECISION})) AS {name}"
        )
        for name, column in columns.items()
    ]
    return df.groupBy(key).agg(F.expr("count(*) AS row_count"), *estimates)


def estimate_column_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, maximum and approximate distinct count of each id column.

    Nulls are treated as 0 for the maximum and the distinct count.
    """
    partial_df = _group_for_merge(df).agg(
        *(
            F.expr(
                f"""struct(count_if({column} IS NULL) AS nulls, max(coalesce({column}, 0)) AS highest,
                    hll_sketch_agg(coalesce({column}, 0), {COLUMN_PRECISION}) AS sketch) AS {column}"""
            )
            for column in columns
        )
    )
    merge_sql = ", ".join(
        f"""struct('{column}' AS column_name, coalesce(sum({column}.nulls), 0) AS null_rows,
            max({column}.highest) AS max_id,
            hll_sketch_estimate(hll_union_agg({column}.sketch, true)) AS distinct_estimate)"""
        for column in columns
    )
    return partial_df.selectExpr(f"array({merge_sql}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find values with a relative frequency of at least ``support`` in each column, using frequent-item sketches.

    The count error is at most ``support / 8`` of the total row count, so every qualifying value is
    returned and none with a frequency below ``support / 2``.
    """
    max_tracked = math.ceil(32 / support)
    partial_df = _group_for_merge(df).agg(
        F.expr("count(*) AS total_rows"),
        *(
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked}) AS {column}")
            for column in columns
        ),
    )
    by_column = partial_df.unpivot(
        "total_rows", list(columns), "column_name", "sketch"
    ).groupBy("column_name")
    top_k_df = by_column.agg(
        F.expr("sum(total_rows) AS total_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {math.ceil(2 / support)}) AS leaders"
        ),
    )
    estimates_df = top_k_df.selectExpr(
        "column_name", "inline(leaders) AS (raw_id, rows_estimate)", "total_rows"
    )
    return estimates_df.filter(f"rows_estimate >= {0.75 * support!r}D * total_rows")


def build_daily_reach_sketches(log_df: DataFrame) -> DataFrame:
    """Aggregate a cleaned log by merchant and day into a ``row_count`` and a HyperLogLog sketch of ``users``."""
    by_day = log_df.filter("action_day IS NOT NULL").groupBy(
        "merchant_id", "action_day"
    )
    return by_day.agg(
        F.expr("count(*) AS row_count"),
        F.hll_sketch_agg("user_id", GROUP_PRECISION).alias("users"),
    )


def estimate_trailing_reach(sketches_df: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimate distinct users per merchant and day over the trailing ``span`` calendar days, as ``reach_<span>``."""
    estimates = [f"""hll_sketch_estimate(hll_union_agg(users) OVER (
            PARTITION BY merchant_id ORDER BY action_day RANGE BETWEEN {span - 1} PRECEDING AND CURRENT ROW
        )) AS reach_{span}""" for span in spans]
    return sketches_df.selectExpr("merchant_id", "action_day", "row_count", *estimates)


def estimate_reach_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each merchant's row count and approximate distinct users over an inclusive date range."""
    grouped = sketches_df.filter(
        F.col("action_day").between(start_date, end_date)
    ).groupBy("merchant_id")
    return grouped.agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(users)) AS reach"),
    )


def estimate_quantile_boundaries(
    df: DataFrame, features: Sequence[str], num_bins: int, rank_error: float
) -> DataFrame:
    """Estimate the boundaries of ``num_bins`` equal-frequency bins per feature, to within ``rank_error``."""
    probabilities = ", ".join(f"{i / num_bins!r}D" for i in range(1, num_bins))
    accuracy = math.ceil(1 / rank_error)
    quantiles_df = by_feature(
        df,
        features,
        [f"percentile_approx(value, array({probabilities}), {accuracy}) AS cuts"],
    )
    exploded_df = quantiles_df.selectExpr(
        "feature", "posexplode(cuts) AS (place, cut_value)"
    )
    return exploded_df.selectExpr("feature", "place + 1 AS cut_no", "cut_value")


def estimate_auc_with_bounds(df: DataFrame, score_col: str, width: float) -> DataFrame:
    """Estimate AUC, with bounds that contain the exact value and are at most ``width`` apart.

    Scores are binned at quantiles of the positive class, and each quantile value gets its own bin.
    The order of a positive-negative pair is unknown only within a bin of unequal scores, and no
    such bin holds more than ``width`` of the positives.
    """
    scored_df = df.filter(is_scored(score_col)).selectExpr(
        f"double({score_col}) + 0D AS score", "label"
    )
    num_bins = math.ceil(2 / width)
    probabilities = [i / num_bins for i in range(num_bins + 1)]
    quantiles = scored_df.filter("label = 1").approxQuantile(
        "score", probabilities, width / 8
    )
    edges = {
        edge
        for value in [-math.inf, *quantiles]
        for edge in (value, math.nextafter(value, math.inf))
    }
    splits = sorted(edges | {math.nextafter(math.inf, 0), math.inf})
    binned_df = Bucketizer(splits=splits, inputCol="score", outputCol="bin").transform(
        scored_df
    )
    bin_stats_df = binned_df.groupBy("bin").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
        F.expr("min(score) < max(score) AS undecided"),
    )
    totals_df = bin_stats_df.selectExpr(
        "*", "sum(negatives) OVER (ORDER BY bin) - negatives / 2 AS beaten"
    ).selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        "sum(positives * beaten) AS wins",
        "sum(IF(undecided, positives * (negatives / 2), 0)) AS doubt",
    )
    numerators = {
        "auc_estimate": "wins",
        "auc_low": "wins - doubt",
        "auc_high": "wins + doubt",
    }
    return totals_df.selectExpr(
        "positives",
        "negatives",
        *(
            f"try_divide({expr}, double(positives) * negatives) AS {name}"
            for name, expr in numerators.items()
        ),
    )
