"""Data quality checks that count input rows that would break or silently distort features, encoding or scoring."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.functions.times import clock_time_status
from revisit.operators.candidates import union_pairs
from revisit.operators.skew import compute_salts, lookup
from revisit.schema import (
    ACTION_TYPES,
    AGE_RANGES,
    GENDERS,
    REQUIRED_COLUMNS,
    PAIR_KEYS,
    InputError,
)

# Checks whose failure aborts a strict run.
BLOCKING_CHECKS = (
    "time_malformed",
    "user_unlogged",
    "merchant_unlogged",
    "profile_unlogged",
)


def _aggregate_checks(
    df: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per check by summing its two SQL expressions: the checked and the failed row count."""
    results_sql = ", ".join(
        f"struct('{name}' AS check_name, coalesce(sum({checked_expr}), 0) AS checked_rows, "
        f"coalesce(sum({failed_expr}), 0) AS bad_rows)"
        for name, (checked_expr, failed_expr) in checks.items()
    )
    return df.selectExpr(f"array({results_sql}) AS results").selectExpr(
        "inline(results)"
    )


def _build_check_exprs(
    failure_condition: str, count_expr: str = "copies"
) -> tuple[str, str]:
    return count_expr, f"IF({failure_condition}, {count_expr}, 0)"


def _flag_distinct_keys(df: DataFrame, keys: list[str], flag_col: str) -> DataFrame:
    return df.select(*keys).distinct().withColumn(flag_col, F.lit(True))


def _check_log(log: DataFrame) -> DataFrame:
    distinct_rows = log.groupBy(*REQUIRED_COLUMNS["user_log"]).agg(
        F.expr("count(*) AS copies")
    )
    checks = {
        "time_null": _build_check_exprs("time_status = 'missing'"),
        "time_malformed": _build_check_exprs("time_status = 'malformed'"),
        "brand_null": _build_check_exprs("brand_id IS NULL"),
        "action_invalid": _build_check_exprs(
            f"action_type IS NULL OR action_type NOT IN {ACTION_TYPES}"
        ),
        "log_repeated": ("copies", "copies - 1"),
    }
    return _aggregate_checks(
        distinct_rows.withColumn("time_status", clock_time_status("time_stamp")), checks
    )


def _check_profiles(user_info: DataFrame, logged_users: DataFrame) -> DataFrame:
    checks = {
        "profile_code_invalid": _build_check_exprs(
            f"age_range NOT IN {AGE_RANGES} OR gender NOT IN {GENDERS}", "1"
        ),
        "profile_unlogged": _build_check_exprs("user_logged IS NULL", "1"),
    }
    return _aggregate_checks(lookup(user_info, logged_users, ["user_id"]), checks)


def _check_pairs(
    candidates: DataFrame, log: DataFrame, logged_users: DataFrame, user_info: DataFrame
) -> DataFrame:
    pairs = candidates.groupBy(*PAIR_KEYS).agg(
        F.expr("count(*) AS copies"),
        F.expr("count_if(origin = 'train') AS train_copies"),
        F.expr("count_if(origin = 'test') AS test_copies"),
        F.expr("min(label) < max(label) AS both_labels"),
    )
    pairs = pairs.join(
        _flag_distinct_keys(log, list(PAIR_KEYS), "pair_logged"),
        list(PAIR_KEYS),
        "left",
    )
    salts = compute_salts(candidates, PAIR_KEYS)
    pairs = lookup(pairs, logged_users, ["user_id"], salts=salts)
    pairs = lookup(
        pairs,
        _flag_distinct_keys(user_info, ["user_id"], "has_profile"),
        ["user_id"],
        salts=salts,
    )
    pairs = lookup(
        pairs,
        _flag_distinct_keys(log, ["merchant_id"], "merchant_logged"),
        ["merchant_id"],
        salts=salts,
    )
    checks = {
        "user_unlogged": _build_check_exprs("user_logged IS NULL"),
        "merchant_unlogged": _build_check_exprs("merchant_logged IS NULL"),
        "pair_unlogged": _build_check_exprs("pair_logged IS NULL"),
        "profile_missing": _build_check_exprs("has_profile IS NULL"),
        "pair_repeated": ("copies", "copies - 1"),
        "label_conflict": _build_check_exprs("both_labels", "train_copies"),
        "test_in_train": _build_check_exprs("train_copies > 0", "test_copies"),
    }
    return _aggregate_checks(pairs, checks)


def check_inputs(
    log: DataFrame, user_info: DataFrame, train_pairs: DataFrame, test_pairs: DataFrame
) -> DataFrame:
    """Validate the raw inputs and return one row per check, with ``checked_rows`` and ``bad_rows``."""
    visits = log.selectExpr("user_id", "seller_id AS merchant_id")
    logged_users = _flag_distinct_keys(visits, ["user_id"], "user_logged")
    reports = [
        _check_log(log),
        _check_profiles(user_info, logged_users),
        _check_pairs(
            union_pairs(train_pairs, test_pairs), visits, logged_users, user_info
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def raise_on_blocking_findings(report: DataFrame) -> None:
    """Raise ``InputError`` if a :func:`check_inputs` report shows malformed timestamps or ids missing from the log."""
    findings = report.filter(
        f"check_name IN {BLOCKING_CHECKS} AND bad_rows > 0"
    ).collect()
    if findings:
        details = ", ".join(
            f"{finding.check_name} ({finding.bad_rows} rows)"
            for finding in sorted(findings)
        )
        raise InputError(f"the inputs fail these checks: {details}")
