"""Tests for substring deduplication against an in-memory n-gram index."""

from random import Random

import pytest

from revisit.llm.substring_dedup import remove_repeated_passages
from revisit.sources.workspace import materialize
from tests.llm.support import make_corpus, sort_rows, physical_plan, words
from tests.support import collect_sorted_rows


def reference_substring_dedup(rows, width):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(tokens) - width + 1):
            first_doc_by_ngram.setdefault(tuple(tokens[start : start + width]), doc_id)
    for doc_id, tokens in tokenized_docs:
        starts = range(len(tokens) - width + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(tokens[start : start + width])] < doc_id
        ]
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + width)
        }
        yield doc_id, len(tokens), len(removed_positions), [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]


def assert_matches_reference(spark, rows, width, **options):
    deduped_df = remove_repeated_passages(make_corpus(spark, rows), width, **options)
    actual = [
        (*counts, text.encode().split())
        for *counts, text in collect_sorted_rows(deduped_df.drop("spans"))
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, width))


@pytest.mark.parametrize("width", [1, 2, 9, 12])
def test_detects_random_duplicate_ngrams_at_any_offset(spark, width):
    rng = Random(width)
    vocab_size = 2 if width > 2 else 900 // width**4
    rows = [
        (n * 37 % 101, " ".join(words(rng, rng.randrange(40), vocab_size)))
        for n in range(100)
    ]
    assert_matches_reference(spark, rows, width, shelf_bytes=700)


def test_handles_window_size_boundary_frequent_passage_and_edge_cases(spark):
    rng = Random(1)
    source_doc = words(rng, 400)
    common_passage = words(rng, 70)
    long_doc = words(rng, 60_000)
    texts = (
        [source_doc[start : start + 49 + start % 3] for start in range(80)]
        + [common_passage] * 150
        + [long_doc[-55:], long_doc]
    )
    rows = [
        (n, " ".join(words(rng, n % 31) + text + words(rng, n % 7)))
        for n, text in enumerate(texts)
    ]
    self_repeating_text = " ".join(words(rng, 60) * 2)
    shared_text = " ".join(words(rng, 60))
    rows += [
        (-1, " ".join(source_doc)),
        (300, self_repeating_text),
        (301, "a " * 80),
        (302, "a\t" * 51),
    ]
    rows += [(303, None), (304, ""), (305, " ")]
    rows += [
        (310, shared_text),
        (310, shared_text),
        (311, shared_text),
        (311, shared_text),
        (None, shared_text),
        (312, shared_text.upper()),
    ]
    assert_matches_reference(spark, rows, 50, shelf_bytes=30_000)


def test_merges_overlapping_spans_and_preserves_remaining_whitespace(spark):
    docs = materialize(
        make_corpus(
            spark, [(1, "a b c d"), (2, "c d e f"), (3, "x\n\ny a b c d e f z\tb c d")]
        )
    )
    deduped_df = remove_repeated_passages(docs, window_words=3)
    assert collect_sorted_rows(deduped_df.filter("doc_id = 3"), "spans", "text") == [
        ([(2, 8), (9, 12)], "x\n\ny z\t")
    ]
    assert physical_plan(deduped_df).count("FileScan") == 1


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()
