"""Approximate, bounded-memory jobs for monitoring and sizing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revisit.models.attention.spec import embedding_width
from revisit.operators import sketches
from revisit.operators.cleaning import clean_log
from revisit.operators.matrix import FeatureTables
from revisit.plans.features import read_clean_log
from revisit.schema import BEHAVIOUR_FEATURES
from revisit.sources.files import join
from revisit.sources.tables import InputTables, read_table, write_table
from revisit.sources.workspace import resolve_output_folder


def merchant_distincts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per merchant, as a cheaper alternative to exact counts for dashboards."""
    columns = {
        "users_estimate": "user_id",
        "items_estimate": "item_id",
        "categories_estimate": "cat_id",
        "brands_estimate": "brand_id",
    }
    return sketches.estimate_distinct_counts(
        read_clean_log(spark, data_dir), "merchant_id", columns
    )


def merchant_reach_rollup_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spans: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Estimate each merchant's distinct users over trailing windows ending on each date.

    Writes ``daily_reach``, one sketch per merchant and day, and computes the result from that table alone.
    Use :func:`revisit.operators.sketches.estimate_reach_between` to query it for any other date range.
    """
    path = join(
        resolve_output_folder(spark, output_dir, "merchant_reach"), "daily_reach"
    )
    daily_sketches = write_table(
        sketches.build_daily_reach_sketches(read_clean_log(spark, data_dir)), path
    )
    return sketches.estimate_trailing_reach(daily_sketches, spans)


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each id column in the log and derive its embedding dimension."""
    columns = ["user_id", "item_id", "cat_id", "seller_id", "brand_id"]
    cardinalities = sketches.estimate_column_cardinalities(
        read_table(spark, data_dir, "user_log"), columns
    )
    return cardinalities.withColumn(
        "embedding_dim", embedding_width("distinct_estimate")
    )


def heavy_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the user, seller and item ids frequent enough to cause skew, in a single scan of the log."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "user_log"),
        ["user_id", "seller_id", "item_id"],
        share,
    )


def feature_quantiles_approx(
    spark: SparkSession, data_dir: str, bins: int = 32, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate equal-frequency bin boundaries for each long-tailed behaviour feature."""
    tables = InputTables(spark, data_dir)
    features = FeatureTables.build(clean_log(tables["user_log"]), tables["aux_labels"])
    return sketches.estimate_quantile_boundaries(
        features.behaviour(tables["train_pairs"]), BEHAVIOUR_FEATURES, bins, rank_error
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, score: str = "pay_score", width: float = 0.005
) -> DataFrame:
    """Estimate a score's AUC on ``item_samples`` with bounds, avoiding the sort that exact AUC requires."""
    return sketches.estimate_auc_with_bounds(
        read_table(spark, data_dir, "item_samples"), score, width
    )
