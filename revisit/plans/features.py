"""Feature engineering jobs built on the activity log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.sequences import feature_vector
from revisit.functions.text import quoted
from revisit.operators.activity import (
    MERCHANT,
    PAIR,
    USER,
    Grain,
    build_activity_profile,
    build_shopper_profiles,
)
from revisit.operators.affinity import with_affinity
from revisit.operators.candidates import split_by_origin, union_pairs, with_profile
from revisit.operators.cleaning import clean_log, report_malformed_times
from revisit.operators.indicators import fit_one_hot_encodings, one_hot_encode
from revisit.operators.matrix import (
    PROFILE_ENCODINGS,
    FeatureTables,
    build_features_at_cutoffs,
    count_non_candidates,
)
from revisit.operators.scaling import Scaler
from revisit.operators.skew import compute_salts
from revisit.schema import (
    CANDIDATE_COLUMNS,
    FEATURES,
    MERCHANT_FEATURES,
    PAIR_FEATURES,
    PAIR_KEYS,
    PURCHASE,
    TREE_INPUTS,
    USER_FEATURES,
)
from revisit.session import run_concurrently
from revisit.sources.files import Files, join
from revisit.sources.tables import InputTables, read_table, write_table
from revisit.sources.workspace import materialize, resolve_output_folder

BACKTEST_CUTOFFS = (date(2025, 9, 1), date(2025, 11, 1), date(2025, 11, 11))
CATALOG_COLUMNS = {"item": "item_id", "category": "cat_id", "brand": "brand_id"}


def read_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the activity log in ``data_dir``."""
    return clean_log(read_table(spark, data_dir, "user_log"))


def get_all_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the union of the train and test pairs, tagged by ``origin``."""
    return union_pairs(tables["train_pairs"], tables["test_pairs"])


def with_features(pairs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the 44 features from the input tables and join them to ``pairs``."""
    feature_tables, salts = run_concurrently(
        pairs.sparkSession,
        lambda: FeatureTables.build(
            clean_log(tables["user_log"]), tables["aux_labels"], pairs
        ),
        lambda: compute_salts(pairs, PAIR_KEYS),
    )
    return feature_tables.matrix(pairs, tables["user_info"], salts)


def build_labelled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for the labelled pairs in ``data_dir``."""
    tables = InputTables(spark, data_dir)
    return with_features(tables["train_pairs"], tables)


def _write_train_and_test(df: DataFrame, folder: str) -> DataFrame:
    """Write the ``train`` and ``test`` tables, computing each row only once, and return their union."""

    def write_split(origin: str, split_df: DataFrame) -> DataFrame:
        return write_table(split_df, join(folder, origin)).withColumn(
            "origin", F.lit(origin)
        )

    write_tasks = [
        partial(write_split, *split)
        for split in zip(("train", "test"), split_by_origin(df.persist()))
    ]
    try:
        train, test = run_concurrently(df.sparkSession, *write_tasks)
    finally:
        df.unpersist()
    return train.unionByName(test, allowMissingColumns=True).select(*df.columns)


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the 44 features shared by all models for every train and test pair.

    Writes labelled rows to ``train`` and the rest, without a label, to ``test``. Malformed
    timestamps are reported, and fail the job if ``strict`` is set.
    """
    tables = InputTables(spark, data_dir)
    log = tables["user_log"]
    _, matrix = run_concurrently(
        spark,
        lambda: report_malformed_times(log, strict),
        lambda: with_features(get_all_candidates(tables), tables),
    )
    return _write_train_and_test(
        matrix, resolve_output_folder(spark, output_dir, "feature_matrix")
    )


def features_before_cutoff(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Compute point-in-time features for each cutoff date to avoid data leakage in backtests."""
    tables = InputTables(spark, data_dir)
    log = clean_log(tables["user_log"])
    return build_features_at_cutoffs(
        get_all_candidates(tables),
        log,
        tables["user_info"],
        tables["aux_labels"],
        cutoffs,
    )


def tree_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tree model inputs as one array per candidate: the two ids followed by the 44 features.

    Writes ``train``, ``test`` and ``input_names.json``, which lists the inputs in vector order.
    """
    tables = InputTables(spark, data_dir)
    matrix = with_features(get_all_candidates(tables), tables)
    vectors = matrix.select(
        "origin", "row_id", "label", feature_vector(TREE_INPUTS).alias("inputs")
    )
    folder = resolve_output_folder(spark, output_dir, "tree_inputs")
    inputs = _write_train_and_test(vectors, folder)
    Files(spark).write_json(join(folder, "input_names.json"), TREE_INPUTS)
    return inputs


def dense_standardized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the features to z-scores so that large counts do not dominate a neural network's inputs.

    Means and standard deviations are fitted on the training rows only and saved to ``scaler.json``.
    """
    tables = InputTables(spark, data_dir)
    matrix = materialize(
        with_features(get_all_candidates(tables), tables).drop(*PAIR_KEYS, "label")
    )
    scaler = Scaler.fit(matrix.filter("origin = 'train'"), FEATURES)
    scaler.save(
        spark,
        join(
            resolve_output_folder(spark, output_dir, "dense_standardized"),
            "scaler.json",
        ),
    )
    return scaler.transform(matrix)


def candidate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all candidate pairs to their user profiles, defaulting a missing age to 0 and a missing gender to 2."""
    tables = InputTables(spark, data_dir)
    candidates = get_all_candidates(tables)
    return with_profile(
        candidates, tables["user_info"], compute_salts(candidates, ["user_id"])
    )


def profile_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode user profiles using the age and gender codes observed among the candidates.

    Writes the ``indicators`` table with one column per indicator. Because that schema depends on the
    data, the result is unpivoted to long format, with one row per candidate and indicator.
    """
    candidates = candidate_profiles(spark, data_dir).drop("has_profile")
    encodings = fit_one_hot_encodings(
        candidates, {encoding.column: encoding.prefix for encoding in PROFILE_ENCODINGS}
    )
    folder = resolve_output_folder(spark, output_dir, "profile_one_hot")
    wide_df = write_table(
        one_hot_encode(candidates, encodings), join(folder, "indicators")
    )
    names = [name for encoding in encodings for name in encoding.names]
    structs = ", ".join(
        f"struct('{name}', {position}, {quoted(name)} AS flag)"
        for position, name in enumerate(names, 1)
    )
    struct_type = "struct<column_name: string, column_no: int, flag: int>"
    return wide_df.selectExpr(
        "origin", "row_id", f"inline(CAST(array({structs}) AS array<{struct_type}>))"
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action counts, distinct counts, activity time span and buy-to-click ratio per user."""
    [users] = build_shopper_profiles(read_clean_log(spark, data_dir), USER)
    return users.select("user_id", *USER_FEATURES, "r1")


def merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action counts, distinct counts, non-candidate count and buy-to-click ratio per merchant."""
    activity = build_activity_profile(read_clean_log(spark, data_dir), MERCHANT)
    merchants = activity.join(
        count_non_candidates(read_table(spark, data_dir, "aux_labels")),
        "merchant_id",
        "full",
    )
    return merchants.select("merchant_id", *MERCHANT_FEATURES, "r2").fillna(0)


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity features for every user-merchant pair in the log, including non-candidates."""
    [pairs] = build_shopper_profiles(read_clean_log(spark, data_dir), PAIR)
    return pairs.select(*PAIR_KEYS, *PAIR_FEATURES, "r3")


def catalog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity metrics and distinct user and merchant counts for each item, category and brand."""
    log = read_clean_log(spark, data_dir)
    grain = Grain(
        keys=("entity_id",),
        distinct={"user_count": "user_id", "merchant_count": "merchant_id"},
        buy_click_ratio="buy_click_ratio",
    )
    profiles = [
        build_activity_profile(
            log.withColumnRenamed(column, "entity_id"), grain
        ).selectExpr(f"'{name}' AS grain", "*")
        for name, column in CATALOG_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def user_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by user and category, and rank each user's categories by descending action count."""
    grain = Grain(
        keys=("user_id", "cat_id"),
        distinct={"item_count": "item_id", "merchant_count": "merchant_id"},
    )
    [user_categories] = build_shopper_profiles(read_clean_log(spark, data_dir), grain)
    # Each window partition has one row per category, regardless of the user's action count.
    rank_window = "PARTITION BY user_id ORDER BY row_count DESC, cat_id"
    unbounded_window = (
        f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return user_categories.selectExpr(
        "*",
        f"row_count / sum(row_count) OVER ({unbounded_window}) AS user_share",
        f"row_number() OVER ({rank_window}) AS preference_rank",
    )


def pair_calendar_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's date range, recency, and active and purchase days, parsing the timestamp as a date."""
    log = read_clean_log(spark, data_dir)
    pair_days = log.groupBy(*PAIR_KEYS, "action_day").agg(
        F.expr(f"bool_or(action_type = {PURCHASE}) AS bought")
    )
    pairs = pair_days.groupBy(*PAIR_KEYS).agg(
        F.expr("min(action_day) AS first_day"),
        F.expr("max(action_day) AS last_day"),
        F.expr("count(action_day) AS active_days"),
        F.expr("count(action_day) FILTER (WHERE bought) AS purchase_days"),
    )
    max_log_date = log.agg(F.max("action_day")).scalar()
    return pairs.select(
        *PAIR_KEYS,
        "first_day",
        "last_day",
        F.datediff("last_day", "first_day").alias("span_days"),
        F.datediff(max_log_date, "last_day").alias("idle_days"),
        "active_days",
        "purchase_days",
    )


def candidate_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-merchant affinity per candidate: activity shares, merchant rank, and category and brand overlap."""
    tables = InputTables(spark, data_dir)
    return with_affinity(
        get_all_candidates(tables).select(*CANDIDATE_COLUMNS),
        clean_log(tables["user_log"]),
    )
