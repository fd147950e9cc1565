"""Tests for MinHash deduplication and connected components against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from revisit.llm import near_dedup
from revisit.llm.components import connected_components
from revisit.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from revisit.sources.tables import create_small_dataframe
from revisit.sources.workspace import materialize
from tests.llm.support import (
    make_corpus,
    sort_rows,
    physical_plan,
    reference_connected_components,
    words,
)
from tests.support import collect_sorted_rows


def shingle_set(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def reference_near_dedup(rows, shingle_size):
    doc_shingles = [(doc_id, shingle_set(text, shingle_size)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if doc_id is not None and shingles
    ]
    components = reference_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(valid_docs, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    )
    return sort_rows(
        (i, len(shingles), components.get(i, i), components.get(i, i) == i)
        for i, shingles in doc_shingles
    )


def replace_random_words(rng, base_words, num_edits):
    edit_positions = set(rng.sample(range(len(base_words)), num_edits))
    return [
        f"x{rng.randrange(10**6)}" if i in edit_positions else word
        for i, word in enumerate(base_words)
    ]


def test_connected_components_with_long_path_high_degree_node_and_random_edges(
    spark, as_if_large
):
    rng = Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, node) for node in range(200, 500))]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    result_df = connected_components(
        create_small_dataframe(
            spark, [*edges, *edges[:9], (800, 800), (None, 801)], "a long, b long"
        )
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )


def test_components_near_jaccard_threshold_match_brute_force_reference(
    spark, as_if_large
):
    rng, texts = Random(2), []
    for num_edits in (1, 3, 4, 6):
        base_words = words(rng, 110)
        variant_words = replace_random_words(rng, base_words, 5)
        texts += [
            " ".join(replace_random_words(rng, source, num_edits))
            for source in (base_words, variant_words)
            for _ in range(12)
        ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicates(
        make_corpus(spark, rows), MinHashConfig(shingle_words=2, block_bytes=20_000)
    )
    assert collect_sorted_rows(result_df) == reference_near_dedup(rows, 2)


def test_handles_edge_cases_and_exact_jaccard_threshold(spark):
    rng = Random(3)
    long_doc = words(rng, 60_000)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \t\n",
                None,
                "One",
                "oNE\r\n",
                "É a",
                "é a",
                "a\u00a0b",
                "a b",
                "a  b",
                "b a",
            ]
        ),
        *((20, " ".join(at_threshold)), (21, " ".join(at_threshold[:84]))),
        *((22, " ".join(below_threshold)), (23, " ".join(below_threshold[:83]))),
        *(
            (31, " ".join(long_doc)),
            (30, " ".join(long_doc[3000:])),
            (32, " ".join(long_doc[:30_000] + words(rng, 30_000))),
        ),
        *(
            (40, "twice here"),
            (40, "twice here"),
            (None, "twice here"),
            (41, "a b"),
            (41, "other"),
            (42, "other"),
        ),
    ]
    docs = make_corpus(spark, rows)
    expected = reference_near_dedup(rows, 5)
    assert (21, 80, 20, False) in expected and (23, 79, 23, True) in expected
    assert collect_sorted_rows(find_near_duplicates(docs)) == expected

    deduped_df = drop_near_duplicates(docs)
    retained_ids = {doc_id for doc_id, _, _, is_retained in expected if is_retained}
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        {row for row in rows if row[0] in retained_ids}
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = Random(4)
    tile_row_counts = []
    original_links_in_tiles = near_dedup._links_in_tiles
    base_words = words(rng, 200)

    def spy_links_in_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links_in_tiles(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    result_df = find_near_duplicates(
        make_corpus(
            spark,
            [
                (n, " ".join(replace_random_words(rng, base_words, 1)))
                for n in range(1500)
            ],
        )
    )
    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert sum(tile_row_counts) <= 6 * 1500


def test_lsh_bands_and_texts_are_not_broadcast(spark, monkeypatch):
    plans = []
    original_links_in_tiles = near_dedup._links_in_tiles

    def spy_materialize(df):
        if "leader" in df.columns:
            plans.append(physical_plan(df))
        return materialize(df)

    def spy_links_in_tiles(*args):
        plans.append(physical_plan(edges := original_links_in_tiles(*args)))
        return edges

    monkeypatch.setattr(near_dedup, "materialize", spy_materialize)
    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    rng = Random(5)
    base_words = words(rng, 200)
    rows = [(n, " ".join(replace_random_words(rng, base_words, 1))) for n in range(10)]
    assert collect_sorted_rows(
        find_near_duplicates(make_corpus(spark, rows))
    ) == reference_near_dedup(rows, 5)
    assert len(plans) >= 2 and not any("Broadcast" in plan for plan in plans)


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHashConfig(shingle_words=1)
    base_words = [f"w{n}" for n in range(20_000)]
    starts = [offset + shift for offset in range(0, 19_000, 200) for shift in (0, 20)]
    texts = [" ".join(base_words[start : start + 180]).encode() for start in starts]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    signatures = np.array([list(row[3]) for row in minhash.sketch([batch])])
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() / minhash.hashes == pytest.approx(0.8, abs=0.01)
    assert match_counts.std() < 8 and match_counts.min() >= minhash.least_agreement
