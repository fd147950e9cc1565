"""Input table schemas, categorical code definitions and model feature names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an input table, file or saved model is invalid."""


_ACTION_SCHEMA = {
    "log_seq": "bigint",
    "user_id": "bigint",
    "item_id": "bigint",
    "cat_id": "bigint",
    "seller_id": "bigint",
    "brand_id": "bigint",
    "time_stamp": "string",
    "action_type": "int",
}
_PAIR_SCHEMA = {"row_id": "bigint", "user_id": "bigint", "merchant_id": "bigint"}
_PROFILE_SCHEMA = {"age_range": "int", "gender": "int"}

TABLE_SCHEMAS = {
    "user_log": _ACTION_SCHEMA,
    "user_info": {"user_id": "bigint", **_PROFILE_SCHEMA},
    "train_pairs": {**_PAIR_SCHEMA, "label": "int"},
    "test_pairs": {**_PAIR_SCHEMA, "prob": "double"},
    "aux_labels": {
        **_PAIR_SCHEMA,
        **_PROFILE_SCHEMA,
        "label": "int",
        "activity_log": "string",
    },
    "log_feed": {
        **_ACTION_SCHEMA,
        "event_time": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "item_samples": {
        "sample_id": "bigint",
        "user_code": "bigint",
        "gender": "int",
        "item_id": "bigint",
        "cate_id": "bigint",
        "pay_score": "double",
        "hist_item_id": "array<bigint>",
        "hist_cate_id": "array<bigint>",
        "label": "int",
    },
    "csv_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "merchant_vectors": {"merchant_id": "bigint", "embedding": "array<double>"},
    "network_layers": {
        "layer_name": "string",
        "kernel": "array<array<double>>",
        "bias": "array<double>",
    },
    "tree_model": {
        "tree_no": "bigint",
        "nodes": "array<struct<feature:string,threshold:double,below:int,not_below:int,leaf:double>>",
    },
}

# Columns that the jobs require in each of the five model input tables.
REQUIRED_COLUMNS = {
    "user_log": (
        "user_id",
        "item_id",
        "cat_id",
        "seller_id",
        "brand_id",
        "time_stamp",
        "action_type",
    ),
    "user_info": ("user_id", "age_range", "gender"),
    "train_pairs": ("user_id", "merchant_id", "label"),
    "test_pairs": ("user_id", "merchant_id"),
    "aux_labels": ("merchant_id", "label"),
}
# Required columns that may contain nulls.
NULLABLE_COLUMNS = {
    "user_log": ("brand_id", "time_stamp", "action_type"),
    "user_info": ("age_range", "gender"),
    "train_pairs": (),
    "test_pairs": (),
    "aux_labels": ("label",),
}
# The column that holds a row's position in its source file, for tables where order matters.
ORDER_COLUMNS = {"user_log": "log_seq", "train_pairs": "row_id", "test_pairs": "row_id"}

PAIR_KEYS = ("user_id", "merchant_id")
CANDIDATE_COLUMNS = ("origin", "row_id", *PAIR_KEYS)

# Action types in the log. Histories offset them by one to reserve 0 for padding.
ACTION_TYPES = (0, 1, 2, 3)
CLICK = 0
PURCHASE = 2
PADDING = 0
HISTORY_LENGTH = 500

# Profile codes. Ages: 1 under 18, 2 18-24, 3 25-29, 4 30-34, 5 35-39, 6 40-49, 7 and 8 50+.
# Genders: 0 female, 1 male.
AGE_RANGES = (0, 1, 2, 3, 4, 5, 6, 7, 8)
GENDERS = (0, 1, 2)
UNKNOWN_AGE = 0
UNKNOWN_GENDER = 2
UNKNOWN_BRAND = 0

# Sentinel label in aux_labels for a pair that is not a candidate.
NOT_A_CANDIDATE = -1
# Log timestamps have only a month and day; this year is assumed when parsing them.
LOG_YEAR = 2025

USER_FEATURES = tuple(f"u{n}" for n in range(1, 11))
MERCHANT_FEATURES = tuple(f"m{n}" for n in range(1, 11))
PAIR_FEATURES = tuple(f"um{n}" for n in range(1, 10))
BEHAVIOUR_FEATURES = (
    *USER_FEATURES,
    *MERCHANT_FEATURES,
    *PAIR_FEATURES,
    "r1",
    "r2",
    "r3",
)
PROFILE_FEATURES = (
    *(f"age_{age}" for age in AGE_RANGES),
    *(f"g_{gender}" for gender in GENDERS),
)
FEATURES = (*BEHAVIOUR_FEATURES, *PROFILE_FEATURES)
TREE_INPUTS = (*PAIR_KEYS, *FEATURES)


def schema_ddl(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise an :class:`InputError` listing any of ``columns`` that are missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [column for column in columns if column not in existing_cols]
    if missing_cols:
        raise InputError(f"{source_name} lacks the column(s) {', '.join(missing_cols)}")
