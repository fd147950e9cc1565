"""Tests for line deduplication against an in-memory reference, and for the line index lifecycle."""

import re
from collections import defaultdict
from random import Random

import pytest

from revisit.llm.line_dedup import (
    LineIndex,
    drop_indexed_lines,
    drop_repeated_lines,
    hash_lines,
)
from revisit.sources.workspace import materialize
from tests.llm.support import make_corpus, sort_rows, physical_plan, words
from tests.support import SimulatedCrash, fail_once_after, collect_sorted_rows


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line, expected = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 40
            or len(doc_ids_by_line[normalize(x)]) < 5
            or doc_id == max(doc_ids_by_line[normalize(x)])
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
                "mine",
            )
        )
    return sort_rows(expected)


@pytest.mark.parametrize(("batches", "runs_per_level"), [(1, 2), (3, 2), (5, 3)])
def test_line_dedup_matches_reference_regardless_of_batching(
    spark, as_if_large, batches, runs_per_level
):
    rng = Random(1)
    line_pool = [" ".join(words(rng, 9)) for _ in range(40)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "aÉ" * 20,
        "short",
        "",
        " ",
    ]
    formatters = [str, str.upper, " \t{}\r".format, "{}\u00a0".format]
    lines = [
        [
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randrange(12))
        ]
        for _ in range(90)
    ]
    rows = [(3 * n - 50, "\n".join(doc_lines)) for n, doc_lines in enumerate(lines)]
    rows += [
        *rows[:3],
        (rows[4][0], rows[5][1]),
        (None, rows[6][1]),
        (None, rows[7][1]),
        (500, None),
        (501, ""),
    ]
    rows += [(2, "\n".join(rng.choices(line_pool, k=30_000)))]
    deduped_df = drop_repeated_lines(
        make_corpus(spark, rows), batches=batches, runs_per_level=runs_per_level
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped", "lines"
    ) == reference_line_dedup(rows)
    assert not re.search(
        "Python|Arrow|Pandas", physical_plan(deduped_df.select("n_dropped"))
    )


def test_index_appends_batches_compacts_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    batch_rows = [[(7, "a\nb"), (8, "a")], [(9, "a\nc")], [(1, "c\nd\nd")]]
    batches = [make_corpus(spark, rows) for rows in batch_rows]
    hashes = [materialize(hash_lines(docs, min_length=1)) for docs in batches]
    LineIndex(spark, str(tmp_path)).add("monday", hashes[0])
    fail_once_after(monkeypatch, LineIndex, "_write")
    with pytest.raises(SimulatedCrash):
        LineIndex(spark, str(tmp_path)).add("tuesday", hashes[1])

    index = LineIndex(spark, str(tmp_path))
    for batch_name, line_hashes in zip(("monday", "tuesday", "wednesday"), hashes):
        index.add(batch_name, line_hashes)

    assert [run.level for run in LineIndex(spark, str(tmp_path)).runs] == [1, 0]
    assert collect_sorted_rows(index.entries(), "owner", "n_docs") == [
        (1, 1),
        (7, 1),
        (8, 3),
        (9, 2),
    ]
    assert collect_sorted_rows(
        drop_indexed_lines(batches[2], hashes[2], index, min_docs=2), "text"
    ) == [("d\nd",)]
    plan = physical_plan(
        index.unseen(
            materialize(hash_lines(make_corpus(spark, [(2, "e")]), min_length=1))
        )
    )
    assert (
        len(re.findall("SortMergeJoin.*LeftAnti", plan)) == 2
        and plan.count("Exchange") == 1
    )


def test_empty_corpus_and_empty_index_return_no_rows(spark, tmp_path):
    assert LineIndex(spark, str(tmp_path)).entries().isEmpty()
    assert drop_repeated_lines(make_corpus(spark, [])).isEmpty()
