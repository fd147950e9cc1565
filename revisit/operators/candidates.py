"""Combine candidate pairs and join them to user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.operators.skew import Salts, lookup
from revisit.schema import PAIR_KEYS, UNKNOWN_AGE, UNKNOWN_GENDER

PROFILE_DEFAULTS = {"age_range": UNKNOWN_AGE, "gender": UNKNOWN_GENDER}


def union_pairs(train_pairs: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Union the train and test pairs, tagging each row with its ``origin``. Test rows have a null label."""
    train = train_pairs.selectExpr("'train' AS origin", "row_id", *PAIR_KEYS, "label")
    test = test_pairs.selectExpr("'test' AS origin", "row_id", *PAIR_KEYS)
    return train.unionByName(test, allowMissingColumns=True)


def split_by_origin(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidates into train and test sets, dropping ``origin`` from both and the null ``label`` from test."""
    train = candidates.filter("origin = 'train'").drop("origin")
    test = candidates.filter("origin = 'test'").drop("origin", "label")
    return train, test


def require_unique_profiles(user_info: DataFrame) -> DataFrame:
    """Return one profile per user. A duplicate ``user_id`` fails the job, as it would cause join fan-out."""
    profiles = user_info.groupBy("user_id").agg(
        F.expr("count(*) AS copies"),
        F.expr("min(age_range) AS age_range"),
        F.expr("min(gender) AS gender"),
    )
    error_message_sql = (
        "concat('user_info has a repeated profile key: user_id ', user_id)"
    )
    return profiles.filter(
        f"IF(copies = 1, true, raise_error({error_message_sql}))"
    ).drop("copies")


def with_profile(
    df: DataFrame, user_info: DataFrame, salts: Salts | None = None
) -> DataFrame:
    """Add ``age_range`` and ``gender``, using defaults for missing values, and a ``has_profile`` flag."""
    profiles = require_unique_profiles(user_info).withColumn("has_profile", F.lit(True))
    return lookup(df, profiles, ["user_id"], salts=salts).fillna(
        {**PROFILE_DEFAULTS, "has_profile": False}
    )
