"""Find lookalike merchants by embedding similarity, and prospective customers among their buyers."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.operators.skew import compute_salts, top_n_per_key, lookup
from revisit.schema import PAIR_KEYS, PURCHASE, InputError
from revisit.session import ship_package, shuffle_partitions
from revisit.sources.workspace import materialize

# Approximate number of merchants per block. A task compares two blocks at a time.
BLOCK_ROWS = 1024


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalise embeddings, scaling by the largest absolute component first to avoid overflow and underflow."""
    with_max_abs = vectors.selectExpr(
        "merchant_id",
        "embedding",
        "array_max(transform(embedding, x -> abs(x))) AS largest",
    )
    scaled = with_max_abs.filter("largest > 0").selectExpr(
        "merchant_id", "transform(embedding, x -> x / largest) AS scaled"
    )
    with_norm = scaled.withColumn(
        "norm", F.expr("sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x))")
    )
    return with_norm.selectExpr(
        "merchant_id", "transform(scaled, x -> x / norm) AS unit"
    )


def _unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, unit_vectors = block.values.flatten()
    return ids.to_numpy(), unit_vectors.flatten().to_numpy().reshape(len(ids), -1).T


def _find_nearest_in_tiles(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """For each merchant in a tile's left block, yield its nearest neighbours in the right block (sorted by id)."""
    for batch in batches:
        for left_block, right_block in zip(batch["own"], batch["other"]):
            (left_ids, left_matrix), (right_ids, right_matrix) = _unpack_block(
                left_block
            ), _unpack_block(right_block)
            # Rounding in a matrix product depends on position, which would break ties between identical embeddings.
            similarities = sum(map(np.multiply.outer, left_matrix, right_matrix)).clip(
                -1, 1
            )
            top_indices = np.argsort(-similarities, axis=1, kind="stable")[
                :, : count + 1
            ]
            yield pa.record_batch(
                {
                    "merchant_id": left_ids.repeat(top_indices.shape[1]),
                    "lookalike_id": right_ids[top_indices].ravel(),
                    "similarity": np.take_along_axis(
                        similarities, top_indices, axis=1
                    ).ravel(),
                }
            )


def find_nearest_merchants(
    vectors: DataFrame, count: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find each merchant's ``count`` nearest neighbours by exact cosine similarity.

    Each result has a ``lookalike_id``, ``similarity`` and ``lookalike_rank``. Ties are broken by ascending id.
    Null and zero embeddings have no direction and are excluded; the rest must be finite and of equal length.
    The search compares pairs of blocks (tiles), and only each tile's top matches are shuffled.
    """
    unit_vectors = materialize(_normalise_vectors(vectors))
    is_invalid = F.expr("exists(unit, x -> x IS NULL OR isnan(x))")
    num_merchants, num_lengths, num_invalid = unit_vectors.agg(
        F.count("*"), F.count_distinct(F.size("unit")), F.count_if(is_invalid)
    ).first()
    if num_lengths > 1 or num_invalid:
        raise InputError("merchant embeddings must be finite and of one length")
    num_blocks = max(1, math.ceil(num_merchants / block_rows))
    blocks = unit_vectors.groupBy(
        F.expr(f"pmod(xxhash64(merchant_id), {num_blocks}) AS block")
    ).agg(F.expr("sort_array(collect_list(struct(merchant_id, unit))) AS members"))
    block_ids_sql = f"explode(sequence(0L, {num_blocks - 1}))"
    partition_args = (
        shuffle_partitions(vectors.sparkSession),
        "own_block",
        "other_block",
    )
    left = blocks.selectExpr(
        "block AS own_block", f"{block_ids_sql} AS other_block", "members AS own"
    )
    right = blocks.selectExpr(
        f"{block_ids_sql} AS own_block", "block AS other_block", "members AS other"
    )
    tiles = left.repartition(*partition_args).join(
        right.repartition(*partition_args).hint("merge"), ["own_block", "other_block"]
    )

    ship_package(vectors.sparkSession)
    schema = "merchant_id bigint, lookalike_id bigint, similarity double"
    neighbours = tiles.mapInArrow(
        partial(_find_nearest_in_tiles, count=count), schema
    ).filter("merchant_id != lookalike_id")
    order = [F.desc("similarity"), "lookalike_id"]
    return top_n_per_key(
        neighbours, "merchant_id", order, count, "lookalike_rank", may_be_hot=False
    )


def find_prospects(log: DataFrame, lookalikes: DataFrame) -> DataFrame:
    """Find pairs where the user purchased from the merchant's lookalikes but has no activity with the merchant itself.

    Each pair has ``lookalike_count``, ``purchases`` and ``best_similarity``, aggregated over those lookalikes.
    The cleaned log is read once and aggregated to one row per pair before any join.
    """
    interactions = materialize(
        log.groupBy(*PAIR_KEYS).agg(
            F.expr(f"count_if(action_type = {PURCHASE}) AS purchases")
        )
    )
    buyers = interactions.filter("purchases > 0").withColumnRenamed(
        "merchant_id", "lookalike_id"
    )
    lookalike_buyers = lookup(
        buyers,
        lookalikes,
        ["lookalike_id"],
        "inner",
        compute_salts(buyers, ["lookalike_id"]),
    )
    pairs = lookalike_buyers.groupBy(*PAIR_KEYS).agg(
        F.expr("int(count(*)) AS lookalike_count"),
        F.expr("sum(purchases) AS purchases"),
        F.expr("max(similarity) AS best_similarity"),
    )
    return pairs.join(interactions.select(*PAIR_KEYS), list(PAIR_KEYS), "left_anti")


def get_top_prospects(prospects: DataFrame, length: int) -> DataFrame:
    """Return each merchant's top ``length`` prospects, with ``list_rank`` and the merchant's total ``prospect_count``.

    Rows from :func:`find_prospects` are ranked by lookalike count and purchases descending, then user id ascending.
    """
    prospects = materialize(prospects)
    order = [F.desc("lookalike_count"), F.desc("purchases"), "user_id"]
    totals = prospects.groupBy("merchant_id").agg(F.expr("count(*) AS prospect_count"))
    return top_n_per_key(prospects, "merchant_id", order, length, "list_rank").join(
        totals, "merchant_id"
    )
