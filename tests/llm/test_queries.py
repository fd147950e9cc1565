"""Tests for the corpus queries on the shared tables against SQL or Python reference implementations."""

import hashlib
import struct
import zlib

import pytest

from revisit.cli import main
from revisit.llm import queries, queries_sql
from revisit.llm.__main__ import JOBS
from tests.llm.test_tokens import library_count, build_tiktoken_encoding
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

WITH_SQL = [
    name.removesuffix("_SQL").lower()
    for name in vars(queries_sql)
    if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return collect_sorted_rows(
        queries.read(spark, small_dir, "documents"), "doc_id", "text"
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, small_dir, name):
    expected = run_sql(getattr(queries_sql, f"{name.upper()}_SQL"), small_dir)
    assert_same_rows(getattr(queries, name)(spark, small_dir), expected)


def test_token_lengths_via_cli(spark, small_dir, texts, tmp_path):
    main(["token_lengths", small_dir, "--result", f"{tmp_path}/lengths"], JOBS)
    count_tokens = library_count("byte_bpe_50k.json")
    expected = [
        (doc_id, len(text.encode()), count_tokens(text), count_tokens(text) > 512)
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/lengths")) == expected


def test_token_round_trip(spark, small_dir, texts):
    encoding = build_tiktoken_encoding(queries.RANK_FILE)
    expected = []
    for doc_id, text in texts:
        token_ids = encoding.encode_ordinary(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_rows(queries.token_round_trip(spark, small_dir)) == expected


def test_shard_plan(spark, small_dir, texts):
    plan = queries.shard_plan(spark, small_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(plan.drop("shard", "slot")) == expected
    pdf = plan.toPandas()
    groups = pdf.groupby("text_crc32")
    assert set(pdf.shard) == set(range(40)) and (groups.shard.nunique() == 1).all()
    assert (
        pdf.groupby("shard")["size"].sum().max()
        < pdf["size"].sum() / 40 + groups["size"].sum().max()
    )


def test_toxicity_scores(spark, small_dir, texts):
    scores = queries.toxicity_scores(spark, small_dir).orderBy("doc_id").toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _ in texts
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
