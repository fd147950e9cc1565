"""Queries that run each operator on a full table with production parameters, returning one row per input row.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet. Large outputs, such as
texts and token ids, are reported as SHA-256 digests so that runs are cheap to compare.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.llm import bpe
from revisit.llm.corpus import to_utf8_bytes
from revisit.llm.decontamination import MatchConfig, detect_contamination
from revisit.llm.embedding_dedup import find_similar_vectors
from revisit.llm.line_dedup import drop_repeated_lines
from revisit.llm.near_dedup import MinHashConfig, find_near_duplicates
from revisit.llm.sharding import assign_shards
from revisit.llm.substring_dedup import remove_repeated_passages
from revisit.llm.token_counts import count_tokens
from revisit.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from revisit.schema import InputError
from revisit.sources.files import join

TOXIC_FROM = 0.7
RANK_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{table}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return join(directory, name)


def _sha256(text: str | Column) -> Column:
    return F.sha2(to_utf8_bytes(text), 256)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard similarity threshold of 0.8."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"),
        MinHashConfig(shingle_words=2, threshold_percent=80),
    )


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating lines of 40 or more characters found in at least five documents."""
    cleaned = drop_repeated_lines(
        read(spark, data_dir, "documents"), min_length=40, min_docs=5
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def round_trip(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Encode and decode each document, returning ``doc_id``, the token count and digests of the ids and decoded text.

    Token ids are hashed as little-endian 32-bit integers, and included as ``ids`` if ``with_ids`` is set.
    """
    ranks_path = resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    decode = bpe.build_decoder(docs.sparkSession, ranks_path)

    @F.arrow_udf(
        f"n_tokens long, ids_sha256 string, decoded_sha256 string{', ids array<int>' if with_ids else ''}"
    )
    def summarize_tokens(ids: pa.Array) -> pa.Array:
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(tokens.values.to_numpy().astype("<u4")).hexdigest()
                for tokens in ids
            ],
            "decoded_sha256": [
                hashlib.sha256(content).hexdigest()
                for content in decode(ids).to_pylist()
            ],
        }
        return pa.record_batch(
            columns | {"ids": ids} if with_ids else columns
        ).to_struct_array()

    encoded = bpe.encode(docs.select("doc_id", "text"), ranks_path)
    return encoded.select("doc_id", summarize_tokens("ids").alias("report")).select(
        "doc_id", "report.*"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the result of encoding each document to byte-level BPE ids and decoding it again."""
    return round_trip(read(spark, data_dir, "documents"), tokenizer_dir, with_ids=False)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    matches = detect_contamination(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        MatchConfig(10),
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and component within its label, at a cosine threshold of 0.93."""
    return find_similar_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def shard_plan(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to size-balanced shards, co-locating identical texts. Each row adds 16 bytes of overhead."""
    doc_stats = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + 16).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.unhex(F.md5(to_utf8_bytes("text"))).alias("digest"),
    )
    sharded = assign_shards(
        doc_stats,
        shards,
        size=F.col("size"),
        group=F.col("digest"),
        order=F.col("doc_id"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def get_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, holding out a third of the labels for evaluation."""
    return fit_toxicity(docs, read(spark, data_dir, "labels").filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, whether it is at least 0.7, and whether its label was held out."""
    docs = read(spark, data_dir, "documents")
    scored = score_toxicity(docs, get_toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that also occur in a document with a smaller id."""
    deduped = remove_repeated_passages(
        read(spark, data_dir, "documents"), window_words=50
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )
