"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from revisit.llm import decontamination
from revisit.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    drop_contaminated,
)
from revisit.sources.tables import create_small_dataframe
from tests.llm.support import make_corpus, sort_rows, with_conflicting_columns, words
from tests.support import collect_sorted_rows


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def reference_decontamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        tokens = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in range(1, 11):
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(tokens), sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(shingle_words=1, block_bytes=9000)]
)
def test_decontamination_matches_brute_force_reference(spark, matching):
    rng = Random(1)
    long_item = words(rng, 4200)
    short_items = [
        words(rng, length, vocabulary=3) for length in (6, 7, 9, 10, 11, 30, 30)
    ]
    items = [
        *enumerate(map(" ".join, [long_item, *short_items])),
        (20, "Éclair"),
        (21, "Two, WORDS!"),
        (22, "two words"),
    ]
    items += [
        (22, "two words"),
        (None, "no id"),
        (23, None),
        (24, " ... "),
        (25, "ends here starts there"),
    ]
    texts = [" ".join(words(rng, 200, vocabulary=3)) for _ in range(30)]
    texts += [
        " ".join(long_item[2040:2062]),
        " ".join(long_item[-10:]),
        " ".join(long_item[:9]),
        "-".join(short_items[5]).upper(),
    ]
    texts += [
        "éclair Éclair_x",
        "two\nwords",
        "no id",
        "it ends here",
        "starts there",
        None,
        "",
        "?!",
    ]
    texts += [" ".join(words(rng, 50_000) + long_item[100:112])]
    rows = [
        *enumerate(texts),
        (30, texts[30]),
        (31, "clean"),
        (None, texts[31]),
        (None, "clean"),
    ]
    docs = make_corpus(spark, rows)
    expected = list(reference_decontamination(rows, items))

    assert collect_sorted_rows(
        detect_contamination(docs, benchmark(spark, items), matching)
    ) == sort_rows(expected)
    clean_df = drop_contaminated(docs, benchmark(spark, items), matching)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row for row, result in zip(rows, expected) if not result[2]
    )


def test_fuzzy_matching_allows_one_substituted_word(spark):
    item = words(Random(2), 10)
    rows = [
        (position, " ".join([*item[:position], "other", *item[position + 1 :]]))
        for position in range(10)
    ]
    rows += [(10, " ".join(["other", *item[1:9], "other"])), (11, " ".join(item[1:]))]
    result_df = detect_contamination(
        make_corpus(spark, rows),
        benchmark(spark, [(1, " ".join(item))]),
        MatchConfig(changed_words=1),
    )
    assert collect_sorted_rows(result_df.filter("size(hit_words) > 0"), "doc_id") == [
        (position,) for position in range(10)
    ]


def test_prefix_filter_selects_rarest_shingle():
    index = decontamination._WindowIndex(
        pa.table({"item_id": [1], "text": [b"a b c d e"]}), MatchConfig()
    )
    assert index.prefixes(np.array([90.0, 2.0, 50.0])).sizes.tolist() == [0, 1, 0]


def test_word_count_is_exact_without_regex(spark, capsys):
    texts = [
        f"{char}a{char}{char}Z {char}"
        for char in map(chr, [*range(256), 0x2003, 0x3000, 0x1F600])
    ]
    rows = list(enumerate([*texts, None, "", "w", "long " * 300_000]))
    result_df = detect_contamination(
        make_corpus(spark, rows), benchmark(spark, [(1, "absent")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words") == [
        (doc_id, len(split(text))) for doc_id, text in rows
    ]
    result_df.explain()
    assert "regexp" not in capsys.readouterr().out


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_sorted_rows(
        detect_contamination(make_corpus(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, [], [])]
    assert detect_contamination(
        make_corpus(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
