"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from revisit.llm.embedding_dedup import find_similar_vectors
from revisit.sources.tables import create_small_dataframe
from tests.llm.support import (
    sort_rows,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def table(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def reference_embedding_dedup(rows, threshold):
    def is_valid(vec_id, vector, label):
        return (
            None not in (vec_id, vector, label, *(vector or ()))
            and all(map(math.isfinite, vector))
            and any(vector)
        )

    unit_vectors = {
        n: np.array(row[1]) / math.hypot(*row[1])
        for n, row in enumerate(rows)
        if is_valid(*row)
    }
    pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    pairs = [(a, b) for a, b in pairs if unit_vectors[a] @ unit_vectors[b] >= threshold]
    degrees = Counter(node for pair in pairs for node in pair)
    roots = reference_connected_components((rows[a][0], rows[b][0]) for a, b in pairs)
    return sort_rows(
        (i, degrees[n], roots.get(i, i), roots.get(i, i) == i)
        for n, (i, _, _) in enumerate(rows)
    )


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_degrees_and_components_match_brute_force_reference(
    spark, as_if_large, block_rows
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 16)) * np.geomspace(3, 0.3, 16)
    vectors = (
        centroids[rng.integers(12, size=400)] + rng.normal(size=(400, 16)) * 0.45
    ).tolist()
    rows = [
        (int(i), vector, int(i) % 5 // 4)
        for i, vector in zip(rng.permutation(400), vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [math.nan] * 16,
        [math.inf] * 16,
        [None, *vectors[0][1:]],
        [1.0, 2.0],
        vectors[0],
    ]
    rows += [(500 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)] + [
        (600 + n, vectors[1], 0) for n in range(60)
    ]
    rows += [
        (700, [x * 1e300 for x in vectors[2]], 0),
        (701, [x * 1e-300 for x in vectors[2]], 0),
    ]
    rows += [(702, [2.0, 4.1], 0)]
    rows += [
        rows[3],
        (None, vectors[3], 0),
        (703, vectors[4], None),
        (704, vectors[4], None),
        (705, [1.0] * 5000, 0),
    ]
    assert collect_sorted_rows(
        find_similar_vectors(table(spark, rows), block_rows=block_rows)
    ) == reference_embedding_dedup(rows, 0.93)


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 2), (3, [4.0, -3.0000000001], None)]
    result_df = find_similar_vectors(table(spark, rows), threshold=0.8, within=None)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_table_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, [])).isEmpty()
