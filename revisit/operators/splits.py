"""Deterministic train/validation splits that are independent of storage layout and partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.functions.numbers import DEFAULT_SEED, deterministic_uniform
from revisit.operators.ordering import with_row_index

HOLDOUT_SHARE = 0.2


def subset_name(is_holdout: Column) -> Column:
    """Return 'valid' for holdout rows and 'train' otherwise."""
    return F.when(is_holdout, "valid").otherwise("train")


def random_holdout(
    key: str, fraction: float = HOLDOUT_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate selecting a random ``fraction`` of rows, each sampled independently by its unique ``key``."""
    return deterministic_uniform(key, seed) < fraction


def random_fold(key: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each value of ``key`` a random fold from 1 to ``num_folds``."""
    return (F.floor(deterministic_uniform(key, seed) * num_folds) + 1).cast("int")


def head_size(row_count: int, fraction: float) -> int:
    """Return the row count left after holding out ``fraction``, rounded down without floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the held-out share must lie between 0 and 1, not {fraction}")
    return math.floor(row_count * (1 - Fraction(str(fraction))))


def with_tail_subset(
    df: DataFrame, key: str, fraction: float = HOLDOUT_SHARE
) -> DataFrame:
    """Add ``row_no``, ordered by the unique ``key``, and ``subset``, which is 'valid' for the last ``fraction``."""
    is_holdout = F.col("row_no") >= head_size(df.count(), fraction)
    return with_row_index(df, [key], "row_no").withColumn(
        "subset", subset_name(is_holdout)
    )


def tail_holdout(df: DataFrame, key: str, fraction: float = HOLDOUT_SHARE) -> Column:
    """Return the :func:`with_tail_subset` holdout as a predicate on ``key``, to avoid sorting wide rows."""
    keys_df = with_tail_subset(df.select(F.col(key).alias("key")), "key", fraction)
    min_holdout_key = keys_df.filter("subset = 'valid'").agg(F.min("key")).first()[0]
    return F.lit(False) if min_holdout_key is None else F.col(key) >= min_holdout_key
