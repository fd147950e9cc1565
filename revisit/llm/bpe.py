"""Byte-level BPE encoding and decoding with a ``.tiktoken`` rank file.

Long texts are split into overlapping chunks, which are pre-tokenised in parallel. A chunk may start
inside a pre-token, so its first boundaries can be wrong. The split pattern has no lookbehind, however,
so once two chunks share a boundary in their overlap, later boundaries match and the chunks can be
aligned there. The aligned segments are then encoded in parallel. Texts that fit in one chunk are
encoded within their partition, without a shuffle. Decoding concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
import re
import sys
from array import array
from collections.abc import Callable, Iterable
from functools import cache, lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisit.llm.batches import MemoCache, broadcast_vocabulary, prepare_workers
from revisit.llm.corpus import sanitise_utf8
from revisit.schema import InputError, require_columns
from revisit.sources.workspace import materialize

# Truncation can change a chunk's last two pre-tokens, e.g. a truncated 'll becomes ' and l.
_UNSTABLE_PRETOKENS = 2


def _get_character_ranges(character_class: str, last_code_point: int) -> str:
    """Return regex ranges for a character class as tiktoken defines it. Python's Unicode version may differ."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=f"{character_class}+", mergeable_ranks=ranks, special_tokens={}
    )
    all_chars = (
        np.r_[:0xD800, 0xE000 : last_code_point + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    code_points = np.array(
        [ord(char) for char in matcher.decode(matcher.encode_ordinary(all_chars))]
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


@cache
def _split_pattern(last_code_point: int) -> re.Pattern:
    """Compile the byte-level BPE pre-tokeniser regex: contractions and runs of letters, digits, symbols or spaces."""
    letter, digit, space = (
        _get_character_ranges(name, last_code_point)
        for name in (r"\p{L}", r"\p{N}", r"\s")
    )
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def pretokens(text: str) -> list[str]:
    """Split a text into pre-tokens, which are encoded independently."""
    # Character classes limited to the Basic Multilingual Plane match several times faster and cover nearly all texts.
    is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
    return _split_pattern(0xFFFF if is_bmp_only else sys.maxunicode).findall(text)


class _Vocabulary:
    def __init__(self, content: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.strip().splitlines())
        }
        # This pattern makes tiktoken treat its whole input as a single pre-token.
        encoder = tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._packed_ids = MemoCache(
            lambda piece: array("i", encoder.encode_ordinary(piece)).tobytes()
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    def encode(self, texts: Iterable[Iterable[str]]) -> pa.Array:
        """Encode pre-tokenised texts as lists of token ids."""
        packed = [
            b"".join(map(self._packed_ids.__getitem__, pieces)) for pieces in texts
        ]
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            raise InputError(
                f"{flat_ids.filter(tokens.is_null())[0]} is not an id of the vocabulary"
            )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


@lru_cache(maxsize=1)
def _load_vocabulary(content: bytes) -> _Vocabulary:
    return _Vocabulary(content)


def _pretokenise_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Pre-tokenise overlapping chunks independently, returning ``key``, ``chunk_no``, ``chunk`` and ``bounds``."""

    @F.arrow_udf("array<string>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        def chunk_text(text: str) -> list[str]:
            starts = range(0, len(text) - overlap_chars, chunk_chars)
            return [
                text[start : start + chunk_chars + overlap_chars] for start in starts
            ]

        return pa.array(map(chunk_text, texts.to_pylist()), pa.list_(pa.string()))

    @F.arrow_udf("array<int>")
    def get_pretoken_bounds(chunks: pa.Array) -> pa.Array:
        lengths_per_chunk = (map(len, pretokens(chunk)) for chunk in chunks.to_pylist())
        return pa.array(
            (list(accumulate(lengths, initial=0)) for lengths in lengths_per_chunk),
            pa.list_(pa.int32()),
        )

    chunks_df = texts_df.select(
        "key", F.posexplode(chunk_texts("text")).alias("chunk_no", "chunk")
    ).repartition("key", "chunk_no")
    return materialize(chunks_df.withColumn("bounds", get_pretoken_bounds("chunk")))


def _align_chunk_boundaries(
    chunks_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Trim ``bounds`` at the boundaries shared by adjacent chunks. Drop texts with an overlap that has none."""
    stable_bounds = f"slice(bounds, 1, size(bounds) - {_UNSTABLE_PRETOKENS})"
    overlaps_df = chunks_df.selectExpr(
        "key",
        "chunk_no",
        f"filter({stable_bounds}, at -> at < {overlap_chars}) AS head",
        f"transform(filter({stable_bounds}, at -> at >= {chunk_chars}), at -> at - {chunk_chars}) AS tail",
    )
    chunk_window = Window.partitionBy("key").orderBy("chunk_no")
    shared_boundary = F.array_min(
        F.array_intersect(F.lag("tail").over(chunk_window), "head")
    )
    spans_df = overlaps_df.select(
        "key",
        "chunk_no",
        F.when(F.col("chunk_no") == 0, 0).otherwise(shared_boundary).alias("start"),
    )
    spans_df = spans_df.withColumns(
        {
            "stop": F.lead("start").over(chunk_window) + chunk_chars,
            "complete": F.expr("bool_and(start IS NOT NULL) OVER (PARTITION BY key)"),
        }
    )
    trimmed_bounds = F.expr(
        "filter(bounds, at -> at >= start AND (stop IS NULL OR at <= stop))"
    )
    return chunks_df.join(spans_df.filter("complete"), ["key", "chunk_no"]).withColumn(
        "bounds", trimmed_bounds
    )


def encode(
    docs: DataFrame,
    ranks_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each row's full ``text``.

    The ids match tiktoken's output without special tokens, regardless of chunk size. Null and empty texts
    produce no tokens. If a pre-token spans an entire overlap, the chunks cannot be aligned and the text
    is encoded without chunking. Rows are encoded independently, so document ids, duplicate rows and
    other columns are preserved, and empty input produces empty output.

    Spark repeats the encoding for every Python UDF that reads ``ids``, so materialize the result if there are several.
    """
    require_columns(docs, ["text"], "the corpus")
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be from 1 character to a whole chunk")
    prepare_workers(docs.sparkSession)
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return _load_vocabulary(ranks.value).encode(map(pretokens, texts.to_pylist()))

    @F.arrow_udf("array<int>")
    def encode_chunks(chunks: pa.Array, bounds: pa.Array) -> pa.Array:
        pairs = zip(
            chunks.to_pylist(),
            (chunk_bounds.values.to_numpy().tolist() for chunk_bounds in bounds),
        )
        return _load_vocabulary(ranks.value).encode(
            [text[a:b] for a, b in pairwise(offsets)] for text, offsets in pairs
        )

    is_long = F.length(sanitise_utf8("text")) > chunk_chars + overlap_chars
    # Materialize the surrogate keys as they are assigned so that task retries cannot change them.
    surrogate_key = F.monotonically_increasing_id().alias("key")
    long_docs = materialize(
        docs.filter(is_long).select(F.struct("*").alias("row"), surrogate_key)
    )
    chunks_df = _pretokenise_chunks(
        long_docs.select("key", sanitise_utf8("row.text").alias("text")),
        chunk_chars,
        overlap_chars,
    )
    aligned_df = _align_chunk_boundaries(chunks_df, chunk_chars, overlap_chars)
    chunk_tokens_df = aligned_df.withColumn("ids", encode_chunks("chunk", "bounds"))
    doc_tokens_df = chunk_tokens_df.groupBy("key").agg(
        F.expr("flatten(sort_array(collect_list(struct(chunk_no, ids))).ids) AS ids")
    )
    encoded_long_docs = long_docs.join(doc_tokens_df, "key").select(
        F.col("row").withField("ids", F.col("ids")).alias("row")
    )
    unchunked_docs = docs.filter(~is_long).union(
        long_docs.join(aligned_df.select("key"), "key", "left_anti").select("row.*")
    )
    return unchunked_docs.withColumn("ids", encode_texts(sanitise_utf8("text"))).union(
        encoded_long_docs.select("row.*")
    )


def build_decoder(
    spark: SparkSession, ranks_path: str
) -> Callable[[pa.Array], pa.Array]:
    """Return the function :func:`decode` uses to convert token id lists to bytes, for use inside an Arrow UDF."""
    prepare_workers(spark)
    ranks = broadcast_vocabulary(spark, ranks_path)
    return lambda ids: _load_vocabulary(ranks.value).decode(ids)


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace the ``decoded`` column with the bytes decoded from each row's ``ids``.

    The output is binary because a slice of ids may end inside a multi-byte character. Null and empty
    lists decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    require_columns(df, ["ids"], "the token table")
    decode_ids = build_decoder(df.sparkSession, ranks_path)

    # Returning the ids makes this UDF their only consumer, so Spark runs it in the worker that produces them.
    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def decode_to_struct(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([ids, decode_ids(ids)], ["ids", "decoded"])

    result_struct = decode_to_struct("ids")
    return df.withColumns(
        {"ids": result_struct["ids"], "decoded": result_struct["decoded"]}
    )
