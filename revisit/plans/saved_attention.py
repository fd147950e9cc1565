"""Inference jobs for the pretrained attention network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.models.attention.stored import PretrainedNetwork
from revisit.plans.features import get_all_candidates, read_clean_log
from revisit.plans.predictions import prediction_path, publish_scores
from revisit.schema import CANDIDATE_COLUMNS, PAIR_KEYS
from revisit.sources.tables import InputTables, read_table


def _load_network(spark: SparkSession, data_dir: str) -> PretrainedNetwork:
    tables = InputTables(spark, data_dir)
    return PretrainedNetwork(tables["merchant_vectors"], tables["network_layers"])


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pretrained embeddings for the actions in each user's history."""
    return _load_network(spark, data_dir).entry_vectors(read_clean_log(spark, data_dir))


def attention_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply attention pooling to each candidate's user history, using the candidate merchant as the query."""
    candidates = get_all_candidates(InputTables(spark, data_dir)).select(
        *CANDIDATE_COLUMNS
    )
    return _load_network(spark, data_dir).pool(
        candidates, read_clean_log(spark, data_dir)
    )


def saved_attention_scores(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score the test pairs with the pretrained network and write the prediction file."""
    pairs = read_table(spark, data_dir, "test_pairs").select("row_id", *PAIR_KEYS)
    scores = _load_network(spark, data_dir).score(
        pairs, read_clean_log(spark, data_dir)
    )
    return publish_scores(
        scores, prediction_path(spark, output_path, "saved_attention"), single_file
    )
