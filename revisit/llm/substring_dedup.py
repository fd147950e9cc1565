"""Substring deduplication: use fixed-block anchors to remove long passages that occur in an earlier document.

Each document is split into non-overlapping blocks of half a window, called anchors. Every window contains
a complete anchor, so no duplicate is missed:

1. Probe. Look up every block-length n-gram among the anchors. A match is a hit if the
   anchor's word sequence occurs in more than one document.
2. Extend. Expand each hit to all full windows that contain it. Windows are grouped by fingerprint, avoiding
   pairwise document comparisons, and all but those with the minimum ``doc_id`` are duplicates.
3. Remove. Merge overlapping duplicates into maximal spans and delete them.

Texts are shuffled once into bounded-size partitions (the ``shelf`` column), which all three steps read. Each
partition sends each distinct fingerprint once, packed in arrays, to its hash bucket. Even a passage in a third
of the corpus thus adds only one entry per partition to its bucket. Anchors use short fingerprints because false
positives only cost time. Windows use 96 bits: among 1e12 windows, the chance of any collision is 1 in 100,000.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.llm.batches import prepare_workers
from revisit.llm.corpus import select_id_and_bytes
from revisit.llm.hashing import (
    coverage_mask,
    find_in_sorted,
    concat_ranges,
    mix64,
    sorted_distinct,
    run_start_mask,
    hash_windows,
    hash_words,
)
from revisit.session import shuffle_partitions

# A probe is 32 bits: a fingerprint in the high bits and these two flags in the low bits.
_IS_ANCHOR, _IN_SEVERAL_DOCUMENTS = 1, 2
_FLAG_BITS = 2
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])


def _pack_by_key(
    key: str, keys: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Group consecutive equal ``keys`` into one row each, collecting their values into list columns."""
    starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.append(starts, len(keys)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return {key: pa.array(keys[starts], pa.int64()), **list_columns}


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _list_lengths(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_value_length(table[name]).to_numpy()


class _DocumentBlock:
    """The documents of one partition, with their word hashes concatenated in ``doc_id`` order."""

    def __init__(self, docs: pa.Table, window_words: int):
        self.docs = docs.sort_by("doc_id")
        self.number = docs["shelf"][0].as_py()
        self.texts = self.docs["text"].to_pylist()
        hashes = [hash_words(text.split()) for text in self.texts]
        lengths = np.array([len(words) for words in hashes])
        self.words = np.concatenate(hashes)
        self.bounds = np.cumsum([0, *lengths])
        self.doc_ids = np.repeat(self.docs["doc_id"].fill_null(0).to_numpy(), lengths)
        self.offsets = concat_ranges(np.zeros_like(lengths), lengths)
        is_eligible = self.docs["doc_id"].is_valid().to_numpy() & (
            lengths >= window_words
        )
        # Number of words from each position to the end of its document.
        self.room = np.repeat(lengths * is_eligible, lengths) - self.offsets


@dataclass(frozen=True)
class _DuplicatePassageFinder:
    """Deduplication steps that each run on a single document partition or fingerprint bucket."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _bucket(self, fingerprints: np.ndarray) -> np.ndarray:
        """Map fingerprints to buckets monotonically, so sorting by fingerprint also sorts by bucket."""
        return ((fingerprints >> 32) * self.buckets >> 32).astype(np.int64)

    def _rolling_keys(self, partition: _DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each block-length n-gram's start and key (bucket in the high bits, probe fingerprint in the low)."""
        positions = np.flatnonzero(partition.room >= self.block)
        fingerprints = hash_windows(partition.words, self.block)[positions]
        return (
            positions,
            self._bucket(fingerprints) << 32
            | fingerprints.astype(np.uint32) >> _FLAG_BITS,
        )

    def probes(self, docs: pa.Table) -> pa.Table:
        partition = _DocumentBlock(docs, self.window)
        positions, keys = self._rolling_keys(partition)
        order = np.argsort(keys)
        positions, keys = positions[order], keys[order]
        is_first = run_start_mask(keys)
        run_ids = np.cumsum(is_first) - 1
        doc_ids = partition.doc_ids[positions]
        probes = keys[is_first].astype(np.uint32) << _FLAG_BITS
        probes[run_ids[partition.offsets[positions] % self.block == 0]] |= _IS_ANCHOR
        probes[run_ids[doc_ids != doc_ids[is_first][run_ids]]] |= _IN_SEVERAL_DOCUMENTS
        packed = _pack_by_key(
            "bucket", keys[is_first] >> 32, probes=probes.view(np.int32)
        )
        return pa.table(
            {**packed, "sender": np.full(len(packed["bucket"]), partition.number)}
        )

    def hits(self, bucket: pa.Table) -> pa.Table:
        probes = _flatten_list_column(bucket, "probes").view(np.uint32)
        fingerprints = probes >> _FLAG_BITS
        hit_idx, anchor_idx = find_in_sorted(
            sorted_distinct(fingerprints[probes & _IS_ANCHOR > 0]), fingerprints
        )
        min_doc_counts = np.bincount(
            anchor_idx, 1 + (probes[hit_idx] & _IN_SEVERAL_DOCUMENTS > 0)
        )
        hit_idx = hit_idx[min_doc_counts[anchor_idx] > 1]
        partition_ids = np.repeat(
            bucket["sender"].to_numpy(), _list_lengths(bucket, "probes")
        )
        keys = bucket["bucket"][0].as_py() << 32 | fingerprints[hit_idx].astype(
            np.int64
        )
        return pa.table(_pack_by_key("receiver", partition_ids[hit_idx], hits=keys))

    def _extended(
        self, partition: _DocumentBlock, responses: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the starts and two-part fingerprints of windows containing a hit, sorted by fingerprint, then id."""
        positions, keys = self._rolling_keys(partition)
        hits = positions[
            find_in_sorted(np.sort(_flatten_list_column(responses, "hits")), keys)[0]
        ]
        contains_hit = coverage_mask(
            np.maximum(hits - (self.window - self.block), 0),
            hits + 1,
            len(partition.words),
        )
        starts = np.flatnonzero(contains_hit & (partition.room >= self.window))
        is_covered = coverage_mask(starts, starts + self.window, len(partition.words))
        words = partition.words[is_covered]
        compacted_starts = np.cumsum(is_covered)[starts] - 1
        high = hash_windows(words, self.window)[compacted_starts]
        low = hash_windows(mix64(words), self.window)[compacted_starts].astype(np.int32)
        order = np.lexsort((low, high))
        return starts[order], high[order], low[order]

    def claims(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the distinct candidate windows, numbered sequentially, each with its minimum id in this partition."""
        partition = _DocumentBlock(docs, self.window)
        starts, high, low = self._extended(partition, responses)
        is_first = run_start_mask(high, low)
        candidates = {
            "high": high[is_first].view(np.int64),
            "low": low[is_first],
            "doc_ids": partition.doc_ids[starts[is_first]],
        }
        packed = _pack_by_key("bucket", self._bucket(high[is_first]), **candidates)
        partition_ids = np.full(len(packed["bucket"]), partition.number)
        return pa.table(
            {
                **packed,
                "sender": partition_ids,
                "first_number": packed["high"].offsets[:-1],
            }
        )

    def losses(self, bucket: pa.Table) -> pa.Table:
        """Return the indices of candidate windows that occur with a smaller ``doc_id`` in another partition."""
        high, low, doc_ids = (
            _flatten_list_column(bucket, name) for name in ("high", "low", "doc_ids")
        )
        order = np.lexsort((low, high))
        is_first = run_start_mask(high[order], low[order])
        doc_ids = doc_ids[order]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
        duplicate_idx = np.sort(order[doc_ids > min_doc_ids[np.cumsum(is_first) - 1]])
        lengths = _list_lengths(bucket, "high")
        candidate_ids = concat_ranges(
            bucket["first_number"].to_numpy(), lengths
        ).astype(np.int32)
        partition_ids = np.repeat(bucket["sender"].to_numpy(), lengths)
        return pa.table(
            _pack_by_key(
                "receiver",
                partition_ids[duplicate_idx],
                losses=candidate_ids[duplicate_idx],
            )
        )

    def cut(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        partition = _DocumentBlock(docs, self.window)
        starts, high, low = self._extended(partition, responses)
        is_first = run_start_mask(high, low)
        doc_ids = partition.doc_ids[starts]
        candidate_ids = np.cumsum(is_first) - 1
        duplicate_starts = starts[
            np.isin(candidate_ids, _flatten_list_column(responses, "losses"))
            | (doc_ids > doc_ids[is_first][candidate_ids])
        ]
        removal_mask = coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(partition.words)
        )
        texts = list(partition.texts)
        spans = [[] for _ in partition.texts]
        for doc_idx in sorted_distinct(
            np.searchsorted(partition.bounds, duplicate_starts, side="right") - 1
        ):
            is_removed = removal_mask[
                partition.bounds[doc_idx] : partition.bounds[doc_idx + 1]
            ]
            span_bounds = np.flatnonzero(
                np.diff(is_removed, prepend=False, append=False)
            ).tolist()
            spans[doc_idx] = list(zip(span_bounds[::2], span_bounds[1::2]))
            texts[doc_idx] = b"".join(
                compress(
                    _WORD_AND_SPACE.findall(texts[doc_idx]), (~is_removed).tolist()
                )
            )
        return pa.table(
            {
                "doc_id": partition.docs["doc_id"],
                "n_words": np.diff(partition.bounds),
                "spans": pa.array(spans, pa.list_(_SPAN)),
                "text": pa.array(texts, pa.binary()),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, shelf_bytes: int = 4 << 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, removed word ``spans``, ``n_removed`` and deduplicated ``text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is in a window
    of ``window_words`` that also occurs in the original text of a document with a smaller id. Retained words keep
    their trailing whitespace. ``shelf_bytes`` is the target partition size; a task needs about 30x that in memory.

    Null text is treated as empty, and text shorter than a window is unchanged. Long texts are not truncated.
    Duplicates within a document or between rows that share an id are retained; each such row gets
    its own output row. Rows with a null id are unchanged and do not affect other rows. An empty corpus
    returns no rows, and other columns are ignored.
    """
    if min(window_words, shelf_bytes) < 1:
        raise ValueError("windows and shelves must not be empty")
    prepare_workers(docs.sparkSession)
    texts = select_id_and_bytes(docs)
    total_bytes = texts.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / shelf_bytes), shuffle_partitions(docs.sparkSession)
    )
    finder = _DuplicatePassageFinder(window_words, num_partitions)
    partitions = texts.withColumn(
        "shelf", F.expr(f"pmod(xxhash64(doc_id, text), {num_partitions})")
    ).groupBy("shelf")

    probes = partitions.applyInArrow(
        lambda partition: finder.probes(partition),
        "bucket long, probes array<int>, sender long",
    )
    hits = probes.groupBy("bucket").applyInArrow(
        lambda bucket: finder.hits(bucket), "receiver long, hits array<long>"
    )
    candidates = partitions.cogroup(hits.groupBy("receiver")).applyInArrow(
        lambda partition, responses: finder.claims(partition, responses),
        "bucket long, high array<long>, low array<int>, doc_ids array<long>, sender long, first_number int",
    )
    duplicates = candidates.groupBy("bucket").applyInArrow(
        lambda bucket: finder.losses(bucket), "receiver long, losses array<int>"
    )
    results = partitions.cogroup(
        hits.unionByName(duplicates, allowMissingColumns=True).groupBy("receiver")
    ).applyInArrow(
        lambda partition, responses: finder.cut(partition, responses),
        "doc_id long, n_words long, spans array<struct<start: int, stop: int>>, text binary",
    )
    n_removed = (
        "aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start) AS n_removed"
    )
    return results.selectExpr(
        "doc_id", "n_words", "spans", n_removed, "string(text) AS text"
    )
