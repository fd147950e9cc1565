"""Near-duplicate embedding detection using exact, tiled comparison in principal component order.

Vectors are sorted along the first principal axis and split into blocks. Two blocks with the same label
form a tile, unless they are too far apart on that axis to contain a similar pair. Each tile accumulates
dot products starting from the leading dimensions. The remaining dimensions contribute at most the product
of their norms, so a vector is pruned as soon as none of its cosine similarities can reach the threshold.

The axes only affect how early pruning happens, so there are no false negatives. A task holds two blocks
regardless of label size, and returns a link count and a component root per vector rather than pairs.
Exact duplicates are compared only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.llm.batches import Batches, map_batches_to_rows
from revisit.llm.components import connected_components, with_component_ids
from revisit.operators.ordering import with_row_index
from revisit.operators.skew import compute_salts, lookup
from revisit.schema import InputError, require_columns
from revisit.sources.workspace import materialize

# Capped because the principal axes form a square matrix that is broadcast to every executor.
MAX_DIMENSIONS = 4096
_STRIP_ROWS = 128
# Fractions of the dimensions after which the pruning bound is checked.
_PRUNING_FRACTIONS = (0, 1 / 8, 1 / 4, 1 / 2, 1)
# Well above the rotation's rounding error. Cosines this close to the threshold are recomputed without rotation.
_TOLERANCE = 1e-9
# Round the sort key so that a task retried on different hardware produces the same order.
_LEAD_DECIMALS = 6


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two. This is exact and avoids overflow in squares."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, width)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the unit vectors of the most common width, as columns by descending eigenvalue."""
    most_common = (
        vectors.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    width = most_common.width if most_common else 1
    if width > MAX_DIMENSIONS:
        raise InputError(
            f"the embeddings have {width} dimensions; at most {MAX_DIMENSIONS} are supported"
        )

    def compute_second_moments(batches: Batches) -> Iterator[tuple]:
        moments = np.zeros((width, width))
        for batch in batches:
            unit_vectors = _l2_normalise(_to_scaled_matrix(batch["embedding"], width))
            moments += unit_vectors.T @ unit_vectors
        yield from enumerate(moments)

    embeddings = vectors.filter(f"width = {width}").select("embedding")
    partial_moments = map_batches_to_rows(
        embeddings, compute_second_moments, "i int, row array<double>"
    )
    sums = (
        partial_moments.selectExpr("i", "posexplode(row) AS (j, moment)")
        .groupBy("i", "j")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros((width, width))
    moments[sums[0].to_numpy(), sums[1].to_numpy()] = sums[2].to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(moments).eigenvectors[:, ::-1])


@dataclass
class _Tile:
    """The vectors of one or two blocks, preprocessed for pairwise comparison."""

    vectors: np.ndarray
    axes: np.ndarray
    threshold: float

    def __post_init__(self):
        unit_vectors = _l2_normalise(self.vectors)
        width = self.vectors.shape[1]
        rotated = unit_vectors @ self.axes if width == len(self.axes) else unit_vectors
        split_points = sorted(
            {math.ceil(fraction * width) for fraction in _PRUNING_FRACTIONS}
        )
        self._steps = [
            (rotated[:, a:b].copy(), np.linalg.norm(rotated[:, b:], axis=1))
            for a, b in pairwise(split_points)
        ]

    def links(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs (row < column) whose cosine similarity meets the threshold."""
        cosines = np.where(rows[:, None] < columns, 0.0, -np.inf)
        for segment, residual_norms in self._steps:
            cosines += segment[rows] @ segment[columns].T
            is_candidate = (
                cosines + np.outer(residual_norms[rows], residual_norms[columns])
                >= self.threshold - _TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            cosines = cosines[row_mask][:, column_mask]
            if not len(rows):
                break
        i, j = np.nonzero(cosines >= self.threshold - _TOLERANCE)
        is_match = cosines[i, j] >= self.threshold + _TOLERANCE
        left, right = rows[i], columns[j]
        a = self.vectors[left[~is_match]]
        b = self.vectors[right[~is_match]]
        is_match[~is_match] = (
            np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
            >= self.threshold
        )
        return left[is_match], right[is_match]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs and return each vector's union-find root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _compare_tile(
    tile_vectors: pa.Table, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Return the tile-local link count and component root id of each linked vector."""
    tile_vectors = tile_vectors.sort_by("place")
    block, low_block, high_block, copies = (
        tile_vectors[name].to_numpy()
        for name in ("block", "low_block", "high_block", "copies")
    )
    tile = _Tile(
        _to_scaled_matrix(tile_vectors["embedding"], tile_vectors["width"][0].as_py()),
        axes,
        threshold,
    )
    rows = np.flatnonzero(block == low_block)
    columns = np.flatnonzero(block == high_block)
    n_links = np.zeros(len(block), np.int64)
    roots = np.arange(len(block))
    for start in range(0, len(rows), _STRIP_ROWS):
        left, right = tile.links(rows[start : start + _STRIP_ROWS], columns)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = _union_components(roots, left, right)
    ids = tile_vectors["vec_id"]
    return pa.table(
        {
            "place": tile_vectors["place"],
            "vec_id": ids,
            "root": ids.take(roots),
            "n_links": n_links,
        }
    ).filter(n_links > 0)


def _compute_tile_results(
    distinct_vectors: DataFrame, threshold: float, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors with a unique row index (``place``), and the per-tile comparison results."""
    axes_bc = distinct_vectors.sparkSession.sparkContext.broadcast(
        _compute_principal_axes(distinct_vectors)
    )

    @F.arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        width_matches = pc.list_value_length(vectors).to_numpy() == len(axes_bc.value)
        coordinates = np.zeros(len(vectors))
        coordinates[width_matches] = (
            _l2_normalise(
                _to_scaled_matrix(vectors.filter(width_matches), len(axes_bc.value))
            )
            @ axes_bc.value[:, 0]
        )
        return pa.array(coordinates.round(_LEAD_DECIMALS))

    projected = distinct_vectors.withColumn(
        "lead", project_onto_first_axis("embedding")
    )
    indexed = with_row_index(projected, ["label", "width", "lead", "key"], "place")
    indexed = indexed.withColumn("block", F.expr(f"place DIV {block_rows}"))
    blocks = indexed.groupBy("label", "width", "block").agg(
        F.min("lead").alias("start"), F.max("lead").alias("stop")
    )
    blocks = materialize(
        blocks.withColumn("last", F.expr("max(block) OVER (PARTITION BY label, width)"))
    )
    block_pairs = blocks.selectExpr(
        "label",
        "width",
        "block AS low_block",
        "stop",
        "explode(sequence(block, last)) AS block",
    )
    # Upper bound on the distance, along any axis, between unit vectors that meet the cosine threshold.
    max_distance = math.sqrt(2 - 2 * threshold + _TOLERANCE) + 10**-_LEAD_DECIMALS
    tiles = block_pairs.join(blocks.drop("stop"), ["label", "width", "block"]).filter(
        F.col("start") - F.col("stop") <= max_distance
    )
    tile_key = ("label", "width", "low_block", "high_block")
    tiles = tiles.withColumnRenamed("block", "high_block")
    tile_blocks = tiles.selectExpr(
        *tile_key, "explode(array_distinct(array(low_block, high_block))) AS block"
    )
    tile_vectors = tile_blocks.join(
        indexed.drop("key", "lead"), ["label", "width", "block"]
    )
    results = tile_vectors.groupBy(*tile_key).applyInArrow(
        lambda table: _compare_tile(table, axes_bc.value, threshold),
        "place long, vec_id long, root long, n_links long",
    )
    return indexed, materialize(results)


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least
    ``threshold`` and they have the same value in the ``within`` column. Pass None to compare all rows.

    A row has no links if its id or label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Vectors of different lengths are not compared. Duplicate rows are linked to
    each other, and rows with the same id share a component. A row with a null id has a null
    component and is kept. An empty input gives no rows, and other columns are ignored.
    """
    require_columns(
        vectors, ["vec_id", "embedding", *filter(None, [within])], "the embeddings"
    )
    if not -1 <= threshold <= 1 or block_rows < 1:
        raise ValueError("the threshold must be a cosine, and blocks must not be empty")
    label = F.col(within) if within else F.lit(0)
    df = vectors.select(F.col("vec_id").cast("long"), label.alias("label"), "embedding")
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    key_expr = "concat_ws(' ', hex(xxhash64(0, label, embedding)), hex(xxhash64(1, label, embedding)))"
    df = df.withColumn("key", F.expr(f"if({is_valid}, {key_expr}, NULL)"))
    distinct_vectors = df.filter(is_valid).groupBy(
        "key", "label", "embedding", F.size("embedding").alias("width")
    )
    distinct_vectors = materialize(
        distinct_vectors.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
    )

    indexed, tile_results = _compute_tile_results(
        distinct_vectors, threshold, block_rows
    )
    with_counts = indexed.join(
        tile_results.groupBy("place").agg(F.sum("n_links").alias("n_links")),
        "place",
        "left",
    )
    link_counts = with_counts.selectExpr(
        "key", "vec_id AS original", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    keys = materialize(df.select("vec_id", "key"))
    valid_df = lookup(
        keys.filter("key IS NOT NULL"),
        link_counts.filter("n_links > 0"),
        ["key"],
        salts=compute_salts(keys, ["key"]),
    )
    df = materialize(
        valid_df.unionByName(keys.filter("key IS NULL"), allowMissingColumns=True).drop(
            "key"
        )
    )
    components = connected_components(
        tile_results.select("vec_id", "root").union(df.select("vec_id", "original"))
    )
    df = with_component_ids(
        df.select("vec_id", "n_links").fillna(0, "n_links"), components, "vec_id"
    )
    return df.withColumn("kept", F.expr("vec_id <=> component_id"))
