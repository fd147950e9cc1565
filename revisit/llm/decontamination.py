"""Benchmark contamination detection using a prefix-filtered set join.

Each window of benchmark words is a set of positional shingles, ordered by ascending corpus frequency.
A document can only contain a window if it contains one of the window's rarest shingles (its prefix),
so only prefixes are joined with document shingles. Each match gives a candidate start position for the
window. Candidates are pruned by position and remaining document length, and the rest are verified word
by word.

The benchmark is the query set. It is broadcast in fixed-size blocks, each requiring two scans of the
corpus. Document texts are never shuffled, so a passage that occurs in every document causes no skew.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.llm.batches import (
    Batches,
    slice_by_weight,
    byte_sizes,
    map_batches_to_rows,
    iter_text_rows,
)
from revisit.llm.corpus import DOCUMENT_KEY, wrap_with_document_key, to_utf8_bytes
from revisit.llm.hashing import (
    coverage_mask,
    find_in_sorted,
    concat_ranges,
    mix64,
    sorted_distinct,
    hash_windows,
)
from revisit.operators.skew import lookup
from revisit.schema import require_columns
from revisit.sources.workspace import materialize

# A word is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z is lower-cased.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_WORD_MASK_TABLE = b"".join(
    b" " if byte in _SEPARATORS else b"w" for byte in range(256)
)
_WINDOWS_PER_PASSAGE = 2048
_CANDIDATES_PER_STEP = 1 << 17
_HIT_COLUMNS = ("hit_words", "item_ids")


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A match
    allows up to ``changed_words`` substitutions, capped so that at least one shingle of ``shingle_words``
    words is guaranteed to stay intact. The benchmark is processed in blocks of about ``block_bytes``.
    """

    window_words: int = 10
    shingle_words: int = 3
    changed_words: int = 0
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if (
            min(
                self.window_words,
                self.shingle_words,
                self.block_bytes,
                self.changed_words + 1,
            )
            < 1
        ):
            raise ValueError(
                "windows, shingles and blocks must not be empty, and changed_words not negative"
            )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _count_words(batches: Batches) -> Iterator[tuple]:
    """Yield each document's key and word count. Counting word starts is much cheaper than tokenising."""
    for *key, text in iter_text_rows(batches):
        yield *key, (b" " + text).translate(_WORD_MASK_TABLE).count(b" w")


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return wrap_with_document_key(docs).select(
        *DOCUMENT_KEY, to_utf8_bytes("row.text").alias("text")
    )


def _hash_shingles(token_ids: np.ndarray, width: int) -> np.ndarray:
    return hash_windows(mix64(token_ids.astype(np.uint64)), width)


class _Postings:
    """Inverted index from each of ``count`` integer keys to its rows in the given columns."""

    def __init__(self, keys: np.ndarray, count: int, *columns: np.ndarray):
        order = np.argsort(keys)
        self.sizes = np.bincount(keys, minlength=count)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._columns = [column[order].astype(np.int32) for column in columns]

    def of(self, keys: np.ndarray) -> list[np.ndarray]:
        rows = concat_ranges(self._starts[keys], self.sizes[keys])
        return [column[rows] for column in self._columns]


class _WindowIndex:
    """Index of the distinct windows in a benchmark block, stored as zero-padded rows of token ids."""

    def __init__(self, passages: pa.Table, config: MatchConfig):
        self._item_ids = passages["item_id"].to_pylist()
        self._codes: dict[bytes, int] = {}
        width, passage_windows = config.window_words, []
        for text in passages["text"].to_pylist():
            token_ids = [
                self._codes.setdefault(word, len(self._codes) + 1)
                for word in text.split()
            ]
            passage_windows.append(
                sliding_window_view(
                    np.array(token_ids + [0] * (width - len(token_ids)), np.int32),
                    width,
                )
            )
        self._words, window_ids = np.unique(
            np.concatenate(passage_windows), axis=0, return_inverse=True
        )
        passage_ids = np.repeat(
            np.arange(len(passage_windows)),
            [len(windows) for windows in passage_windows],
        )
        self._sources = _Postings(window_ids, len(self._words), passage_ids)

        self._lengths = np.count_nonzero(self._words, axis=1)
        shingle_widths = np.minimum(self._lengths, config.shingle_words)
        self._allowed = np.minimum(
            config.changed_words, (self._lengths - shingle_widths) // shingle_widths
        )
        self._shingle_widths = sorted_distinct(shingle_widths).tolist()
        keys = np.zeros(self._words.shape, np.uint64)
        for shingle_width in self._shingle_widths:
            flat_tokens = np.pad(
                self._words[shingle_widths == shingle_width].ravel(),
                (0, shingle_width - 1),
            )
            keys[shingle_widths == shingle_width] = _hash_shingles(
                flat_tokens, shingle_width
            ).reshape(-1, width)
        is_shingle = np.arange(width) <= (self._lengths - shingle_widths)[:, None]
        self.keys = sorted_distinct(keys[is_shingle])
        self._shingles = np.where(
            is_shingle, np.searchsorted(self.keys, keys), -1
        ).astype(np.int32)

    def prefixes(self, frequencies: np.ndarray) -> _Postings:
        """Index windows and offsets by prefix shingle. One substitution breaks at most ``shingle_words`` shingles."""
        offsets = np.argsort(
            np.where(self._shingles >= 0, frequencies[self._shingles], np.inf),
            axis=1,
            kind="stable",
        )
        window_ids, ranks = np.nonzero(
            np.arange(offsets.shape[1])
            <= self._allowed[:, None] * max(self._shingle_widths)
        )
        offsets = offsets[window_ids, ranks]
        return _Postings(
            self._shingles[window_ids, offsets], len(self.keys), window_ids, offsets
        )

    def coded(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices with their concatenated token ids (-1 if out of vocabulary) and document boundaries."""
        for batch in batches:
            for chunk in slice_by_weight(byte_sizes(batch["text"])):
                words = [_words(text) for text in batch["text"][chunk].to_pylist()]
                token_ids = np.fromiter(
                    map(self._codes.get, chain.from_iterable(words), repeat(-1)),
                    np.int32,
                )
                yield batch[chunk], token_ids, np.cumsum([0, *map(len, words)])

    def shared_shingles(self, token_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start positions and ids of this block's shingles found in ``token_ids``."""
        matches = [
            find_in_sorted(self.keys, _hash_shingles(token_ids, width))
            for width in self._shingle_widths
        ]
        return tuple(map(np.concatenate, zip(*matches)))

    def occurrences(
        self, token_ids: np.ndarray, doc_bounds: np.ndarray, prefixes: _Postings
    ) -> Iterator[tuple]:
        """Yield verified matches in bounded chunks of (document indices, window ids, start positions)."""
        positions, shingle_ids = self.shared_shingles(token_ids)
        doc_windows = sliding_window_view(
            np.pad(token_ids, (0, self._words.shape[1])), self._words.shape[1]
        )
        for chunk in slice_by_weight(prefixes.sizes[shingle_ids], _CANDIDATES_PER_STEP):
            window_ids, offsets = prefixes.of(shingle_ids[chunk])
            match_positions = np.repeat(
                positions[chunk], prefixes.sizes[shingle_ids[chunk]]
            )
            doc_indices = np.searchsorted(doc_bounds, match_positions, side="right") - 1
            starts = match_positions - offsets
            in_bounds = (starts >= doc_bounds[doc_indices]) & (
                starts + self._lengths[window_ids] <= doc_bounds[doc_indices + 1]
            )
            doc_indices = doc_indices[in_bounds]
            window_ids = window_ids[in_bounds]
            starts = starts[in_bounds]
            mismatches = (doc_windows[starts] != self._words[window_ids]) & (
                self._words[window_ids] > 0
            )
            is_match = mismatches.sum(axis=1) <= self._allowed[window_ids]
            yield doc_indices[is_match], window_ids[is_match], starts[is_match]

    def hits(self, batches: Batches, prefixes: _Postings) -> Iterator[tuple]:
        """Yield the key, matched word positions and benchmark item ids of each document containing a window."""
        for batch, token_ids, doc_bounds in self.coded(batches):
            matches = list(self.occurrences(token_ids, doc_bounds, prefixes))
            if not matches:
                continue
            doc_indices, window_ids, starts = map(np.concatenate, zip(*matches))
            is_hit = coverage_mask(
                starts, starts + self._lengths[window_ids], len(token_ids)
            )
            for doc_index in sorted_distinct(doc_indices):
                (passage_ids,) = self._sources.of(
                    sorted_distinct(window_ids[doc_indices == doc_index])
                )
                item_ids = {
                    self._item_ids[passage_id]
                    for passage_id in sorted_distinct(passage_ids)
                } - {None}
                positions = np.flatnonzero(
                    is_hit[doc_bounds[doc_index] : doc_bounds[doc_index + 1]]
                ).astype(np.int32)
                yield *(
                    batch[name][doc_index].as_py() for name in DOCUMENT_KEY
                ), positions, list(item_ids)


def _iter_benchmark_blocks(
    benchmark: DataFrame, id_type: str, config: MatchConfig
) -> Iterator[pa.Table]:
    """Split the normalised benchmark into blocks of about ``block_bytes``. Long items become overlapping passages."""

    def split_passages(batches: Batches) -> Iterator[tuple]:
        overlap = config.window_words - 1
        for item_id, text in iter_text_rows(batches):
            words = _words(text)
            for start in range(
                0, max(len(words) - overlap, bool(words)), _WINDOWS_PER_PASSAGE
            ):
                yield item_id, b" ".join(
                    words[start : start + _WINDOWS_PER_PASSAGE + overlap]
                )

    texts = benchmark.select("item_id", to_utf8_bytes("text").alias("text"))
    passages = materialize(
        map_batches_to_rows(
            texts, split_passages, f"item_id {id_type}, text binary"
        ).distinct()
    )
    n_blocks = math.ceil(
        (passages.agg(F.sum(F.length("text"))).first()[0] or 0) / config.block_bytes
    )
    blocks = (
        passages.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).toArrow()
        for block_id in range(n_blocks)
    )
    return filter(len, blocks)


def _find_block_hits(texts: DataFrame, index: _WindowIndex, schema: str) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    index_bc = sc.broadcast(index)

    def count_shingles(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(len(index_bc.value.keys), np.int64)
        for _, token_ids, _ in index_bc.value.coded(batches):
            np.add.at(counts, index_bc.value.shared_shingles(token_ids)[1], 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches_to_rows(
        texts, count_shingles, "shingle array<long>, n array<long>"
    )
    totals = (
        partial_counts.selectExpr("inline(arrays_zip(shingle, n))")
        .groupBy("shingle")
        .sum("n")
        .toArrow()
    )
    frequencies = np.zeros(len(index.keys))
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    prefixes_bc = sc.broadcast(index.prefixes(frequencies))
    hits = materialize(
        map_batches_to_rows(
            texts,
            lambda batches: index_bc.value.hits(batches, prefixes_bc.value),
            schema,
        )
    )
    index_bc.destroy()
    prefixes_bc.destroy()
    return hits


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``hit_words`` and ``item_ids`` for documents containing a benchmark window."""
    require_columns(benchmark, ("item_id", "text"), "the benchmark")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"doc_id long, text_key long, hit_words array<int>, item_ids array<{id_type}>"
    )
    texts = _select_keyed_texts(docs)
    block_hits = [
        _find_block_hits(texts, _WindowIndex(block, config), schema)
        for block in _iter_benchmark_blocks(benchmark, id_type, config)
    ]
    hits = reduce(
        DataFrame.union, block_hits or [docs.sparkSession.createDataFrame([], schema)]
    )
    agg_exprs = (
        f"sort_array(array_distinct(flatten(collect_set({name})))) AS {name}"
        for name in _HIT_COLUMNS
    )
    return materialize(hits.groupBy(*DOCUMENT_KEY).agg(*map(F.expr, agg_exprs)))


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` (zero-based matched word positions) and ``item_ids`` per row.

    ``benchmark`` requires ``item_id`` and ``text`` columns. Null or wordless texts have zero words and produce
    no windows. Documents and items are never truncated. Items with a null id contribute to ``hit_words`` but
    not ``item_ids``, and duplicate items are listed once. Each document row produces one result, regardless
    of its id. An empty benchmark gives no hits, an empty corpus gives no rows, and other columns are ignored.
    """
    word_counts = map_batches_to_rows(
        _select_keyed_texts(docs),
        _count_words,
        "doc_id long, text_key long, n_words long",
    )
    joined = lookup(
        word_counts, find_benchmark_hits(docs, benchmark, config), DOCUMENT_KEY
    )
    return joined.select(
        "doc_id",
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in _HIT_COLUMNS),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows in which :func:`detect_contamination` finds no hits, preserving all columns."""
    hits = find_benchmark_hits(docs, benchmark, config).select(*DOCUMENT_KEY)
    return lookup(wrap_with_document_key(docs), hits, DOCUMENT_KEY, "left_anti").select(
        "row.*"
    )
