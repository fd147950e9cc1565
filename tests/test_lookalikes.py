"""Test lookalike merchants against a brute-force search, and their prospects against hand-computed results."""

import numpy as np
import pytest

from revisit.operators.lookalikes import find_nearest_merchants
from revisit.plans.campaigns import lookalike_prospects
from revisit.schema import InputError, schema_ddl
from revisit.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows, write_tables


def collect_nearest_neighbours(spark, vectors, count, **kwargs):
    neighbours_df = find_nearest_merchants(
        create_small_dataframe(spark, vectors, schema_ddl("merchant_vectors")),
        count,
        **kwargs
    )
    return collect_sorted_rows(
        neighbours_df, "merchant_id", "lookalike_rank", "lookalike_id", "similarity"
    )


def test_blockwise_search_matches_brute_force_and_breaks_scaled_vector_ties_by_id(
    spark,
):
    base_vectors = np.random.default_rng(0).normal(size=(30, 8))
    unit_vectors = base_vectors / np.linalg.norm(base_vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    merchant_ids = range(90)
    vectors = [
        (
            merchant_id,
            (
                base_vectors[merchant_id % 30] * 2.0 ** (600 * (merchant_id // 30 - 1))
            ).tolist(),
        )
        for merchant_id in merchant_ids
    ]
    expected = []
    for merchant_id in merchant_ids:
        ranked = sorted(
            (-similarities[merchant_id % 30, neighbour_id % 30], neighbour_id)
            for neighbour_id in merchant_ids
            if neighbour_id != merchant_id
        )
        expected += [
            (merchant_id, rank, neighbour_id, pytest.approx(-neg_similarity))
            for rank, (neg_similarity, neighbour_id) in enumerate(ranked[:10], 1)
        ]
    assert (
        collect_nearest_neighbours(
            spark, [*vectors, (90, [0.0] * 8), (91, None)], 10, block_rows=16
        )
        == expected
    )


@pytest.mark.parametrize("vectors", [[], [(1, [1.0, 2.0]), (2, [0.0, -0.0])]])
def test_fewer_than_two_nonzero_vectors_yield_no_lookalikes(spark, vectors):
    assert collect_nearest_neighbours(spark, vectors, 10) == []


@pytest.mark.parametrize(
    "broken", [[1.0], [1.0, None], [1.0, float("inf")], [float("nan"), 1.0]]
)
def test_rejects_invalid_embedding(spark, broken):
    with pytest.raises(InputError, match="finite and of one length"):
        collect_nearest_neighbours(spark, [(1, [1.0, 2.0]), (2, broken)], 10)


def test_prospects_purchased_from_lookalikes_and_never_visited_merchant(
    spark, tmp_path
):
    vectors = [(10, [1.0, 0.0]), (20, [4.0, 3.0]), (30, [3.0, 4.0]), (40, [-1.0, 0.0])]
    prospect_actions = [
        (1, 20, 2),
        (1, 30, 2),
        *[(2, 30, 2)] * 3,
        (3, 20, 2),
        (4, 20, 2),
    ]
    non_prospect_actions = [(5, 20, 2), (5, 10, None), (6, 20, 0), (7, 40, 2)]
    log_rows = [
        (log_seq, user_id, 1, 1, merchant_id, 1, None, action_type)
        for log_seq, (user_id, merchant_id, action_type) in enumerate(
            prospect_actions + non_prospect_actions
        )
    ]
    input_dir = write_tables(
        tmp_path / "in", merchant_vectors=vectors, user_log=log_rows
    )
    prospects_df = lookalike_prospects(
        spark, input_dir, str(tmp_path / "out"), lookalikes=2, list_length=3
    )
    assert collect_sorted_rows(prospects_df.filter("merchant_id = 10")) == [
        (10, 1, 1, 2, 2, pytest.approx(0.8), 4),
        (10, 2, 2, 1, 3, pytest.approx(0.6), 4),
        (10, 3, 3, 1, 1, pytest.approx(0.8), 4),
    ]
    lookalikes_df = spark.read.parquet(str(tmp_path / "out" / "lookalikes"))
    nearest_pairs = collect_sorted_rows(
        lookalikes_df.filter("lookalike_rank = 1"), "merchant_id", "lookalike_id"
    )
    assert (
        nearest_pairs == [(10, 20), (20, 30), (30, 20), (40, 30)]
        and lookalikes_df.count() == 8
    )
