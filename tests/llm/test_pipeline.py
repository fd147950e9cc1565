"""End-to-end tests for the corpus pipeline. The added documents, including the toxic text, are synthetic."""

import hashlib
from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from revisit.llm.queries import read
from revisit.sources.tables import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

FOOTER = "This very same footer ends five of the added documents."
TOXIC, ORIGINAL, NEAR_COPY, LEAK, BLANK, MISSING, LONG, FIRST_WITH_FOOTER = range(
    10_000, 10_008
)


def random_text(rng, count):
    return " ".join(
        rng.choices(
            "the of and to in is that for as with it on by was".split(), k=count
        )
    )


def write_inputs(spark, source_dir, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    for table in ("labels", "benchmark"):
        read(spark, source_dir, table).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, medium_dir, tmp_path):
    rng = Random(1)
    original_text = random_text(rng, 300)
    benchmark_text = read(spark, medium_dir, "benchmark").first().text
    extra_docs = [
        (
            TOXIC,
            f"{random_text(rng, 40)} 1d10t m o r o n stuuupid {random_text(rng, 40)}",
        ),
        *(
            (ORIGINAL, original_text),
            (ORIGINAL, original_text),
            (NEAR_COPY, f"{original_text} and so on"),
        ),
        (LEAK, f"{random_text(rng, 90)} {benchmark_text}"),
        *(
            (BLANK, ""),
            (MISSING, None),
            (None, random_text(rng, 90)),
            (LONG, random_text(rng, 40_000)),
        ),
        *(
            (FIRST_WITH_FOOTER + n, f"{random_text(rng, 90)}\n{FOOTER}")
            for n in range(5)
        ),
    ]
    extra_docs = create_small_dataframe(
        spark, extra_docs, "doc_id long, text string"
    ).withColumn("n_chars", F.length("text"))
    docs = with_conflicting_columns(
        read(spark, medium_dir, "documents").unionByName(
            extra_docs, allowMissingColumns=True
        )
    )

    tokens = corpus_pipeline.run(
        spark, write_inputs(spark, medium_dir, tmp_path, docs), f"{tmp_path}/out"
    )

    tables = [
        docs,
        *(
            spark.read.parquet(f"{tmp_path}/out/{name}")
            for name, _ in corpus_pipeline.STAGES
        ),
    ]
    ids_by_stage = [
        {
            doc_id
            for (doc_id,) in collect_sorted_rows(
                table.filter(f"doc_id >= {TOXIC}"), "doc_id"
            )
        }
        for table in tables
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{TOXIC}, set(), {NEAR_COPY}, {LEAK}, set()]
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])

    clean_df = tables[-2]
    assert collect_sorted_rows(
        clean_df.filter(F.col("text").contains(FOOTER)), "doc_id"
    ) == [(FIRST_WITH_FOOTER + 4,)]
    assert clean_df.filter(
        "n_chars != length(text) OR n_lines != 'mine' OR score != 'mine'"
    ).isEmpty()
    assert (
        clean_df.filter(f"doc_id IS NULL OR doc_id = {ORIGINAL}").count() == 2
        and clean_df.count() > 0.7 * docs.count()
    )
    texts = collect_sorted_rows(clean_df, "doc_id", "text")
    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(tokens, "doc_id", "decoded_sha256") == digests


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    input_dir = write_inputs(
        spark, small_dir, tmp_path, read(spark, small_dir, "documents").limit(0)
    )
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
