"""Corpus pipeline: toxicity filtering, line and near-duplicate removal, benchmark decontamination and tokenisation.

Every stage takes the Spark session, the previous stage's output and the input table directory. All but
the last preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.llm.decontamination import drop_contaminated
from revisit.llm.line_dedup import drop_repeated_lines
from revisit.llm.near_dedup import MinHashConfig, drop_near_duplicates
from revisit.llm.queries import TOXIC_FROM, read, round_trip, get_toxicity_model
from revisit.llm.toxicity import drop_toxic
from revisit.sources.files import join
from revisit.sources.tables import write_table
from revisit.sources.workspace import resolve_output_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(docs, get_toxicity_model(spark, docs, sf_dir), TOXIC_FROM)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that occur in five or more documents, keeping all rows and updating ``n_chars``."""
    row_without_text = F.struct("*").withField("text", F.lit(""))
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", row_without_text.alias("original"))
    )
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(F.col("original.n_chars")),
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Rows with a null id or no words are kept."""
    return drop_near_duplicates(
        docs, MinHashConfig(shingle_words=5, threshold_percent=80)
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` per row, with digests of the ids and decoded text. Null and empty texts have no tokens."""
    return round_trip(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("bpe_encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``. Each writes a table to ``output_dir``, which the next one reads."""
    output_folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), join(output_folder, name))
    return docs
