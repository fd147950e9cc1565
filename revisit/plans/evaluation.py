"""Jobs for train/validation splits and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.functions.numbers import DEFAULT_SEED
from revisit.operators.metrics import (
    auc,
    confusion_by_threshold,
    cross_entropy,
    is_scored,
)
from revisit.operators.splits import (
    HOLDOUT_SHARE,
    random_holdout,
    subset_name,
    with_tail_subset,
)
from revisit.schema import TABLE_SCHEMAS
from revisit.sources.tables import read_table


def _read_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_pairs").select(
        *TABLE_SCHEMAS["train_pairs"]
    )


def split_random(
    spark: SparkSession,
    data_dir: str,
    share: float = HOLDOUT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mark a random sample of labelled pairs as 'valid'. The split is deterministic for a given seed."""
    return _read_labelled_pairs(spark, data_dir).withColumn(
        "subset", subset_name(random_holdout("row_id", share, seed))
    )


def split_tail(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Mark the last labelled pairs in file order as 'valid', matching the neural network's holdout."""
    return with_tail_subset(_read_labelled_pairs(spark, data_dir), "row_id", share)


def roc_auc(spark: SparkSession, data_dir: str, score: str = "pay_score") -> DataFrame:
    """Compute the exact ROC AUC of a score for accepted versus declined item offers."""
    samples = read_table(spark, data_dir, "item_samples")
    skipped_count = samples.selectExpr(f"count_if(NOT {is_scored(score)})").scalar()
    return auc(samples, score).select(
        "positives", "negatives", skipped_count.alias("skipped_rows"), "auc"
    )


def log_loss(spark: SparkSession, data_dir: str, score: str = "pay_score") -> DataFrame:
    """Compute the log loss of predicted probabilities on ``item_samples``, and of a constant baseline."""
    return cross_entropy(read_table(spark, data_dir, "item_samples"), score)


def threshold_report(
    spark: SparkSession, data_dir: str, score: str = "pay_score"
) -> DataFrame:
    """Compute the confusion matrix at each distinct score, predicting positive for offers at or above it."""
    return confusion_by_threshold(read_table(spark, data_dir, "item_samples"), score)
