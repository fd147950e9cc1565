"""Near-duplicate detection with MinHash LSH: banding, signature filtering, exact verification and connected components.

Documents whose signatures match in a band share a bucket. A skewed bucket may hold a third of the
corpus, so its candidate pairs are never materialized. Instead:

1. Documents with identical shingle sets are linked directly and deduplicated to one representative.
2. Each document is compared with the leaders (minimum ids) of a few of its buckets. This resolves
   clusters of true near duplicates of any size in linear time.
3. Buckets that still span multiple components are split into tiles (pairs of bounded-size blocks) that cover
   all cross-component pairs. Each tile emits only the edges that merge two components.

The resulting components match those of all verified pairs that share a bucket; no bucket is truncated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisit.llm.batches import Batches, map_batches_to_rows, iter_text_rows
from revisit.llm.components import connected_components, with_component_ids
from revisit.llm.corpus import select_id_and_bytes, wrap_with_document_key
from revisit.llm.hashing import (
    find_in_sorted,
    sorted_distinct,
    hash_windows,
    hash_words,
)
from revisit.operators.skew import Salts, compute_salts, lookup
from revisit.sources.workspace import materialize

_SHINGLES_PER_STEP = 256
_LEADERS_TRIED = 3
# Per-document overhead added to the text size, which bounds the number of documents in a block.
_ROW_BYTES = 4096
_TILE = ("bucket", "band", "low_block", "high_block")

# Spark estimates table size from compressed files and ignores exploded rows. Bands, tile assignments and
# near-duplicate texts can look small enough to broadcast when they are far too large, so force a shuffle join.
_shuffle_lookup = partial(lookup, may_broadcast=False)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, and A-Z is lowercased. Each document is represented by its distinct
    shingles of ``shingle_words`` words, as 64-bit hashes; a shorter document is a single shingle. Two documents
    are linked if their Jaccard similarity is at least ``threshold_percent``. A pair with similarity s shares
    no bucket with probability (1 - s ** band_rows) ** bands: by default 5 in a million at 0.8, and
    less than 1e-13 at 0.9. A task compares two blocks of about ``block_bytes`` at a time.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    block_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_rows, self.block_bytes) < 1:
            raise ValueError("shingles, bands and blocks must not be empty")
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be from 1 to 100")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum signature matches for a candidate pair: five standard deviations below the mean at the threshold."""
        threshold = self.threshold_percent / 100
        return self.hashes * threshold - 5 * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )

    def shingles(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(text.lower().split())
        return sorted_distinct(
            hash_windows(word_hashes, min(self.shingle_words, len(word_hashes)))
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(find_in_sorted(left, right)[0])
        return overlap > 0 and 100 * overlap >= self.threshold_percent * (
            len(left) + len(right) - overlap
        )

    def sketch(self, batches: Batches) -> Iterator[tuple]:
        """Yield each document's id, shingle count, shingle set digest and MinHash signature.

        The signature stores one byte of the minimum under each multiply-add-shift hash function.
        """
        factors, addends = np.random.default_rng(self.seed).integers(
            1 << 64, size=(2, self.hashes), dtype=np.uint64
        )
        for doc_id, text in iter_text_rows(batches):
            shingles = self.shingles(text)
            keys = (shingles >> 32)[:, None]
            min_hashes = np.full(self.hashes, np.iinfo(np.uint64).max, np.uint64)
            for start in range(0, len(keys), _SHINGLES_PER_STEP):
                hash_values = keys[start : start + _SHINGLES_PER_STEP] * factors
                hash_values += addends
                np.minimum(min_hashes, hash_values.min(axis=0), out=min_hashes)
            signature = (min_hashes >> 32).astype(np.uint8).tobytes()
            yield doc_id, len(shingles), xxhash.xxh3_128_digest(
                shingles.tobytes()
            ), signature

    def _plausible_pairs(
        self, band: int, tile: list[dict], labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indices in the tile's first block, each with the last block's indices that pass the signature filter.

        A pair is emitted only for its first matching band. The caller may merge ``labels`` during iteration.
        """
        blocks = np.array([member["block"] for member in tile])
        signatures = np.frombuffer(
            b"".join(member["signature"] for member in tile), np.uint8
        )
        signatures = signatures.reshape(len(tile), self.hashes)
        last_block = np.flatnonzero(blocks == blocks[-1])
        for i in np.flatnonzero(blocks == blocks[0]):
            candidates = last_block[
                (last_block > i) & (labels[last_block] != labels[i])
            ]
            matches = signatures[candidates] == signatures[i]
            is_similar = np.count_nonzero(matches, axis=1) >= self.least_agreement
            if is_similar.any():
                seen = (
                    matches[is_similar]
                    .reshape(-1, self.bands, self.band_rows)[:, :band]
                    .all(axis=2)
                    .any(axis=1)
                )
                yield i, candidates[is_similar][~seen]

    def screen(self, batches: Batches) -> Iterator[tuple]:
        """Yield the tile members that belong to a candidate pair, so only their texts need to be fetched."""
        for key, tile, labels in _iter_tiles(batches):
            is_candidate = np.zeros(len(tile), bool)
            for i, candidates in self._plausible_pairs(key["band"], tile, labels):
                is_candidate[i] |= len(candidates) > 0
                is_candidate[candidates] = True
            yield from (
                (*key.values(), *tile[idx].values())
                for idx in np.flatnonzero(is_candidate)
            )

    def confirm(self, batches: Batches) -> Iterator[tuple]:
        """Verify candidates by exact Jaccard similarity and yield label pairs that form a spanning forest per tile."""
        for key, tile, labels in _iter_tiles(batches):
            shingle_sets = [self.shingles(member["text"]) for member in tile]
            for i, candidates in self._plausible_pairs(key["band"], tile, labels):
                for j in candidates:
                    if labels[i] != labels[j] and self.similar(
                        shingle_sets[i], shingle_sets[j]
                    ):
                        yield int(labels[i]), int(labels[j])
                        labels[labels == labels[j]] = labels[i]


def _iter_tiles(batches: Batches) -> Iterator[tuple[dict, list[dict], np.ndarray]]:
    for batch in batches:
        for key, members in zip(batch.select(_TILE).to_pylist(), batch["members"]):
            tile = members.values.to_pylist()
            yield key, tile, np.array([member["label"] for member in tile])


def _links_in_tiles(
    seats: DataFrame, suspects: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the verified edges between component labels within each tile.

    ``seats`` assigns documents to tile blocks, and ``suspects`` holds the candidates' signatures and texts.
    """

    def group_by_tile(df: DataFrame, *columns: str) -> DataFrame:
        member = F.struct("block", "doc_id", "label", *columns)
        return df.groupBy(*_TILE).agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )

    salts = compute_salts(seats, ["doc_id"])
    with_signatures = _shuffle_lookup(
        seats, suspects.select("doc_id", "signature"), ["doc_id"], "inner", salts
    )
    candidates = map_batches_to_rows(
        group_by_tile(with_signatures, "signature"),
        minhash.screen,
        "bucket long, band int, low_block long, high_block long, block long, doc_id long, label long, signature binary",
    )
    with_texts = _shuffle_lookup(
        candidates, suspects.select("doc_id", "text"), ["doc_id"], "inner", salts
    )
    return map_batches_to_rows(
        group_by_tile(with_texts, "signature", "text"),
        minhash.confirm,
        "one long, other long",
    )


def _find_shared_buckets(
    representatives: DataFrame, minhash: MinHashConfig
) -> tuple[DataFrame, Salts]:
    """Return a row per member of each multi-document bucket, with its ``leader``, and the salts for skewed buckets."""
    band_bytes = (
        f"substring(signature, band * {minhash.band_rows} + 1, {minhash.band_rows})"
    )
    bands = representatives.selectExpr(
        "doc_id", "signature", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    )
    bands = bands.selectExpr(
        f"xxhash64(band, {band_bytes}) AS bucket", "band", "doc_id"
    )
    stats = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    salts = compute_salts(bands, ["bucket"])
    return (
        materialize(
            _shuffle_lookup(
                bands, stats.filter("size > 1").drop("size"), ["bucket"], "inner", salts
            )
        ),
        salts,
    )


def _assign_leader_tiles(buckets: DataFrame) -> DataFrame:
    """Build two-document tiles that pair each document with the leaders it shares the most buckets with."""
    shared_counts = (
        buckets.filter("doc_id > leader")
        .repartition("doc_id")
        .groupBy("doc_id", "leader")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "leader")
    )
    pairs = shared_counts.withColumn("rank", rank).filter(f"rank <= {_LEADERS_TRIED}")
    tiles = pairs.selectExpr(
        "0L AS bucket", "0 AS band", "leader AS low_block", "doc_id AS high_block"
    )
    assignments = tiles.selectExpr(
        "*", "explode(array(low_block, high_block)) AS block"
    )
    return assignments.selectExpr("*", "block AS doc_id", "block AS label")


def _assign_cross_component_tiles(
    buckets: DataFrame, labels: DataFrame, salts: Salts, block_bytes: int
) -> DataFrame:
    """Assign documents to tiles that cover every pair of bucket members with different labels.

    A label whose total weight exceeds ``block_bytes`` gets dedicated blocks, which are not paired with
    each other. All other labels in the bucket share a pool of blocks.
    """
    members = _shuffle_lookup(buckets, labels, ["doc_id"], "inner")
    weights = members.groupBy("bucket", "label").agg(F.sum("weight").alias("weight"))
    block_groups = weights.groupBy(
        "bucket", F.expr(f"if(weight > {block_bytes}, label, NULL)").alias("side")
    ).agg(
        F.expr(f"ceil(sum(weight) / {block_bytes}) AS blocks"),
        F.count("*").alias("labels"),
    )
    block_groups = block_groups.selectExpr(
        "bucket",
        "side",
        "blocks",
        "sum(blocks) OVER (PARTITION BY bucket ORDER BY side) - blocks AS first",
        "sum(blocks) OVER (PARTITION BY bucket) AS total",
        "sum(labels) OVER (PARTITION BY bucket) AS labels",
    )
    block_groups = materialize(block_groups.filter("labels > 1"))
    layout = "struct(first, blocks, total, if(side IS NULL, 0, blocks) AS skipped)"
    dedicated = block_groups.filter("side IS NOT NULL").selectExpr(
        "bucket", "side AS label", f"{layout} AS own"
    )
    pooled = block_groups.filter("side IS NULL").selectExpr(
        "bucket", f"{layout} AS pool"
    )
    members = _shuffle_lookup(
        _shuffle_lookup(members, dedicated, ["bucket", "label"], salts=salts),
        pooled,
        ["bucket"],
        salts=salts,
    )
    members = members.withColumn("layout", F.coalesce("own", "pool")).filter(
        "layout IS NOT NULL"
    )
    assignments = members.select(
        "bucket", "band", "doc_id", "label", "layout.*"
    ).selectExpr(
        "*",
        "first + pmod(xxhash64(doc_id), blocks) AS block",
        "explode(sequence(0L, total - skipped - 1)) AS turn",
    )
    assignments = assignments.withColumn(
        "partner", F.expr("if(turn < first, turn, turn + skipped)")
    )
    tile_exprs = (
        "bucket",
        "band",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )
    return assignments.selectExpr(*tile_exprs, "block", "doc_id", "label")


def _compute_sketches_and_components(
    docs: DataFrame, minhash: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    texts = select_id_and_bytes(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = materialize(map_batches_to_rows(texts, minhash.sketch, schema))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialize(
        valid_sketches.groupBy("digest", "signature").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    originals = representatives.filter("copies > 1").selectExpr(
        "digest", "doc_id AS original"
    )
    duplicates = valid_sketches.select("doc_id", "digest")
    duplicates = _shuffle_lookup(
        duplicates,
        originals,
        ["digest"],
        "inner",
        compute_salts(duplicates, ["digest"]),
    ).drop("digest")

    buckets, salts = _find_shared_buckets(representatives, minhash)
    signatures = representatives.join(
        buckets.select("doc_id").distinct(), "doc_id", "left_semi"
    ).select("doc_id", "signature")
    candidates = materialize(signatures.join(texts.hint("merge"), "doc_id").distinct())
    edges = _links_in_tiles(
        materialize(_assign_leader_tiles(buckets)), candidates, minhash
    )
    components = connected_components(edges.union(duplicates))

    weight = F.least(F.length("text") + _ROW_BYTES, F.lit(minhash.block_bytes))
    labels = with_component_ids(
        candidates.select("doc_id", weight.alias("weight")), components, "doc_id"
    )
    labels = labels.withColumnRenamed("component_id", "label")
    assignments = materialize(
        _assign_cross_component_tiles(buckets, labels, salts, minhash.block_bytes)
    )
    if not assignments.isEmpty():
        components = connected_components(
            components.union(_links_in_tiles(assignments, candidates, minhash))
        )
    return sketches, components


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Null or blank texts have no shingles and never match. Long texts are not truncated.
    Rows that share an id form a single graph node, and each gets an output row. Rows with a null id
    never match, have a null component and are kept. An empty corpus returns no rows, and
    other columns are ignored.
    """
    sketches, components = _compute_sketches_and_components(docs, minhash)
    labeled = with_component_ids(
        sketches.select("doc_id", "n_shingles"), components, "doc_id"
    )
    return labeled.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns, deduplicated by id and text."""
    sketches, components = _compute_sketches_and_components(docs, minhash)
    deduped = lookup(
        wrap_with_document_key(docs),
        components.selectExpr("node AS doc_id"),
        ["doc_id"],
        "left_anti",
    )
    # Checking the sketches for duplicate rows first usually avoids shuffling the texts.
    if sketches.groupBy("doc_id", "digest").count().filter("count > 1").count():
        deduped = deduped.dropDuplicates(["doc_id", "text_key"])
    return deduped.select("row.*")
