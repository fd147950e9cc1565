"""Jobs that prepare the attention model's inputs: encoded ids, user histories and the feature spec."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.sequences import action_code
from revisit.models.attention.inputs import checked_inputs
from revisit.models.attention.presets import ITEM_OFFER_SPEC, describe_repurchase_inputs
from revisit.models.attention.spec import FeatureSpec
from revisit.operators import histories
from revisit.operators.cleaning import clean_log
from revisit.operators.encoding import (
    ALL_VOCABULARIES,
    MERCHANTS,
    PAIR_VOCABULARIES,
    encode,
    fit_vocabularies,
    is_unknown,
    report_unknown_ids,
    with_padding_entries,
)
from revisit.operators.skew import compute_salts
from revisit.plans.features import get_all_candidates, read_clean_log, with_features
from revisit.schema import HISTORY_LENGTH, PAIR_KEYS
from revisit.session import run_concurrently
from revisit.sources.files import join
from revisit.sources.tables import InputTables, read_table, write_table
from revisit.sources.workspace import materialize, resolve_output_folder


def build_pair_vocabularies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fit the user and merchant vocabularies on the log and add the padding entry."""
    return with_padding_entries(
        fit_vocabularies(clean_log(tables["user_log"]), PAIR_VOCABULARIES)
    )


def id_vocabularies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit dense codes for users, items, categories, brands and merchants, and write them as ``vocabularies``."""
    vocab_df = with_padding_entries(fit_vocabularies(read_clean_log(spark, data_dir)))
    return write_table(
        vocab_df,
        join(
            resolve_output_folder(spark, output_dir, "id_vocabularies"), "vocabularies"
        ),
    )


def log_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the log's ids and action types as embedding table indices."""
    log_df = read_clean_log(spark, data_dir)
    code_cols = ["user_code", "item_code", "cat_code", "merchant_code", "brand_code"]
    id_cols = [vocabulary.id_column for vocabulary in ALL_VOCABULARIES]
    vocab_df, salts = run_concurrently(
        spark,
        lambda: materialize(fit_vocabularies(log_df)),
        lambda: compute_salts(log_df, id_cols),
    )
    actions_df = log_df.select(
        "log_seq",
        *id_cols,
        "time_stamp",
        action_code("action_type").alias("action_code"),
    )
    return encode(actions_df, vocab_df, ALL_VOCABULARIES, salts).select(
        "log_seq", *code_cols, "time_stamp", "action_code"
    )


def candidates_encoded(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode pairs and profiles with the log's vocabularies and flag out-of-vocabulary ids.

    If ``strict``, raise an error that names the unknown id instead.
    """
    tables = InputTables(spark, data_dir)
    pairs_df = get_all_candidates(tables).selectExpr(
        "origin", "row_id AS row_key", *PAIR_KEYS
    )
    profiles_df = tables["user_info"].selectExpr(
        "'profile' AS origin", "user_id AS row_key", "user_id"
    )
    ids_df = pairs_df.unionByName(profiles_df, allowMissingColumns=True)
    encoded_df = encode(
        ids_df,
        materialize(build_pair_vocabularies(tables)),
        PAIR_VOCABULARIES,
        compute_salts(pairs_df, PAIR_KEYS),
    )
    if strict:
        report_unknown_ids(encoded_df, PAIR_VOCABULARIES, strict)
    return encoded_df.withColumn(
        "has_unknown", F.expr(" OR ".join(map(is_unknown, PAIR_VOCABULARIES)))
    )


def user_histories(
    spark: SparkSession, data_dir: str, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Build the network's padded merchant and action sequences from each user's first log records."""
    log_df = read_clean_log(spark, data_dir)
    histories_df = histories.build_merchant_histories(
        log_df, materialize(fit_vocabularies(log_df, [MERCHANTS])), length
    )
    users_df = (
        log_df.groupBy("user_id")
        .agg(F.expr("count(*) AS total_rows"))
        .join(histories_df, "user_id")
    )
    return histories.pad_lists(users_df, histories.MERCHANT_HISTORY, length)


def recent_item_histories(
    spark: SparkSession, data_dir: str, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Build padded item and category sequences from each user's most recent actions, in chronological order."""
    history_cols = {"hist_item_id": "item_id", "hist_cate_id": "cat_id"}
    dated_log_df = read_clean_log(spark, data_dir).filter("action_day IS NOT NULL")
    latest_actions_df = histories.get_latest_actions(
        dated_log_df, ["action_day", "log_seq"], length
    )
    histories_df = histories.collect_histories(
        latest_actions_df, {"days": "action_day", **history_cols}
    )
    summary_df = histories_df.selectExpr(
        "user_id", "kept_rows", "element_at(days, -1) AS last_day", *history_cols
    )
    return histories.pad_lists(summary_df, list(history_cols), length)


def history_coverage(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (50, 100, 200, 500, 1000),
) -> DataFrame:
    """Report the truncation and padding at each history length, to help choose one."""
    tables = InputTables(spark, data_dir)
    return histories.evaluate_history_lengths(
        clean_log(tables["user_log"]), get_all_candidates(tables), lengths
    )


def sequence_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Extend the feature matrix with the encoded ids and user histories that the network needs.

    Writes ``matrix`` and the ``vocabularies`` that decode it. Ids missing from the log get null codes
    and are reported, or fail the job if ``strict`` is set.
    """
    tables = InputTables(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir, "sequence_matrix")
    candidates_df = get_all_candidates(tables)
    vocab_df, salts, features_df = run_concurrently(
        spark,
        lambda: write_table(
            build_pair_vocabularies(tables), join(output_folder, "vocabularies")
        ),
        lambda: compute_salts(candidates_df, PAIR_KEYS),
        lambda: with_features(candidates_df, tables),
    )
    report_unknown_ids(
        histories.with_codes(candidates_df, vocab_df, salts), PAIR_VOCABULARIES, strict
    )
    histories_df = histories.build_merchant_histories(
        clean_log(tables["user_log"]), vocab_df, length
    )
    matrix_df = histories.with_histories(
        histories.with_codes(features_df, vocab_df, salts), histories_df, salts
    )
    return histories.write_padded(
        matrix_df, histories.MERCHANT_HISTORY, join(output_folder, "matrix"), length
    )


def feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature type and embedding size of each network input in the sequence matrix."""
    tables = InputTables(spark, data_dir)
    vocab_df, salts, matrix_df = run_concurrently(
        spark,
        lambda: materialize(build_pair_vocabularies(tables)),
        lambda: compute_salts(tables["train_pairs"], PAIR_KEYS),
        lambda: with_features(tables["train_pairs"], tables),
    )
    return describe_repurchase_inputs(
        histories.with_codes(matrix_df, vocab_df, salts), vocab_df
    )


def model_inputs(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = ITEM_OFFER_SPEC
) -> DataFrame:
    """Convert the item offer samples to network inputs according to a feature spec, and flag invalid rows."""
    return checked_inputs(
        read_table(spark, data_dir, "item_samples"), spec, ["sample_id", "label"]
    )
