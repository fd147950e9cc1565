"""Test token counts and byte-level BPE against reference tokenizer libraries run on unchunked text."""

import base64
from functools import cache
from pathlib import Path
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revisit.llm import bpe
from revisit.llm.queries import RANK_FILE, round_trip, resolve_tokenizer_path
from revisit.llm.token_counts import TokenCounter, count_tokens
from revisit.schema import InputError
from tests.llm.support import make_corpus, sort_rows, physical_plan
from tests.support import collect_sorted_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "\x00",
    "'",
    "'ll",
    "'s",
    "l",
    "the",
    "Word",
    "12",
    "3.5",
    "!?",
    "_",
    "é",
    "e\u0301",
    "\u0301",
    "東京",
    "🙂",
    "\u088f",
    "▁",
    "<|endoftext|>",
    "<s>",
    "Σ",
]


def random_text(rng, count):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=count))


def make_edge_case_rows():
    rng = Random(1)
    texts = [
        None,
        "",
        " ",
        "x" * 700,
        " " * 300 + "a",
        random_text(rng, 40_000),
        *(random_text(rng, n) for n in range(90)),
    ]
    return [*enumerate(texts), (5, texts[5]), (None, texts[50]), (None, None)]


@cache
def library_count(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def counter(name):
    return TokenCounter(
        Path(resolve_tokenizer_path(name)).read_bytes(),
        Path(name).suffix,
        batch_bytes=16,
    )


def build_tiktoken_encoding(name):
    lines = Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_reference_library(spark, name):
    rows = make_edge_case_rows()
    reference_count = library_count(name)
    counts_df = count_tokens(
        make_corpus(spark, rows), resolve_tokenizer_path(name), batch_bytes=2000
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text or ""), "mine")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens", "row"
    ) == sort_rows(expected)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_chunking_preserves_token_count(name, text):
    assert counter(name).cut is not None
    assert counter(name).count([text, text]) == [library_count(name)(text)] * 2


def test_text_is_not_split_when_token_contains_space():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZERS[0]))
    tokenizer.add_tokens(["New York"])
    assert TokenCounter(tokenizer.to_str().encode(), ".json", batch_bytes=2).count(
        ["New York"]
    ) == [1]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(InputError, match="neither a .json nor a .model"):
        count_tokens(make_corpus(spark, []), resolve_tokenizer_path(RANK_FILE))


@pytest.mark.parametrize(
    ("name", "chunking"),
    [
        (RANK_FILE, {}),
        (RANK_FILE, {"chunk_chars": 41, "overlap_chars": 30}),
        ("byte_bpe_multi_50k.tiktoken", {"chunk_chars": 9, "overlap_chars": 9}),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, chunking):
    rows = make_edge_case_rows()
    reference_encoding = build_tiktoken_encoding(name)
    ranks_path = resolve_tokenizer_path(name)
    result_df = bpe.decode(
        bpe.encode(make_corpus(spark, rows), ranks_path, **chunking), ranks_path
    )
    expected = [
        (
            doc_id,
            reference_encoding.encode_ordinary(text or ""),
            (text or "").encode(),
            "mine",
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "ids", "decoded", "key"
    ) == sort_rows(expected)


def test_chunk_boundaries_align_for_normal_text_but_not_oversized_word(spark):
    normal_text = "they'll say it again,  " * 20
    texts_df = spark.createDataFrame(
        [(1, normal_text), (2, "z" * 400)], "key long, text string"
    )
    aligned_chunks = (
        bpe._align_chunk_boundaries(bpe._pretokenise_chunks(texts_df, 50, 25), 50, 25)
        .orderBy("chunk_no")
        .collect()
    )
    assert {chunk.key for chunk in aligned_chunks} == {1} and len(aligned_chunks) == 9
    assert (
        "".join(
            chunk.chunk[chunk.bounds[0] : chunk.bounds[-1]] for chunk in aligned_chunks
        )
        == normal_text
    )


def test_round_trip_encodes_once_and_decodes_in_same_worker(spark):
    docs_df = make_corpus(spark, [(1, "short"), (2, "long " * 9000), (3, "z" * 40_000)])
    ranks_path = resolve_tokenizer_path(RANK_FILE)
    for result_df in (
        round_trip(docs_df),
        bpe.decode(bpe.encode(docs_df, ranks_path), ranks_path),
    ):
        plan_nodes = [
            line
            for line in physical_plan(result_df).splitlines()
            if "encode_whole(" in line
        ]
        assert plan_nodes and all(
            node.count("encode_whole(") == 1 and "(encode_whole(" in node
            for node in plan_nodes
        )


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark):
    ranks_path = resolve_tokenizer_path(RANK_FILE)
    partial_utf8_token = build_tiktoken_encoding(RANK_FILE).encode_single_token(b"\xe6")
    ids_df = spark.createDataFrame(
        [([partial_utf8_token],), ([],), (None,)], "ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(ids_df, ranks_path), "decoded") == [
        (b"",),
        (b"",),
        (b"\xe6",),
    ]
    with pytest.raises(PythonException, match="60000 is not an id"):
        bpe.decode(
            spark.createDataFrame([([1, 60_000],)], "ids array<int>"), ranks_path
        ).collect()


def test_empty_input_returns_empty_output(spark):
    assert count_tokens(
        make_corpus(spark, []), resolve_tokenizer_path(TOKENIZERS[0])
    ).isEmpty()
    assert round_trip(make_corpus(spark, [])).isEmpty()
