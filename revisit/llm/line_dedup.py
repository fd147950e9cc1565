"""Cross-document line deduplication using an incrementally built index.

The index stores sorted runs of line hashes in levels, like an LSM tree. Each new batch is anti-joined
against the runs with a sort-merge join to find unseen lines, then written as a new run. When a level is
full, its runs are compacted into one run on the next level. Runs are bucketed by hash, so only the new
batch is shuffled. All processing uses DataFrame or SQL operations.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revisit.llm.corpus import DOCUMENT_KEY, wrap_with_document_key
from revisit.operators.skew import compute_salts, lookup
from revisit.session import shuffle_partitions
from revisit.sources.files import Files, join, unique_name
from revisit.sources.tables import write_table
from revisit.sources.workspace import materialize, scratch_folder

_RUN_SCHEMA = "line_hash binary, n_docs bigint, owner bigint"


def _split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(text_column, F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``line_no`` and a 128-bit ``line_hash`` for each eligible line.

    Lines are normalised by trimming ASCII whitespace and lower-casing A-Z. Normalised lines shorter
    than ``min_length`` code points are skipped.
    """
    lines = wrap_with_document_key(docs).select(
        *DOCUMENT_KEY, F.posexplode(_split_lines("row.text")).alias("line_no", "line")
    )
    trimmed = lines.withColumn(
        "line", F.btrim("line", F.lit(string.whitespace))
    ).filter(F.length("line") >= min_length)
    return trimmed.select(
        *DOCUMENT_KEY,
        "line_no",
        F.unhex(F.md5(_lower_ascii(F.col("line")))).alias("line_hash"),
    )


@dataclass(frozen=True)
class Run:
    level: int
    name: str


def _merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs, summing document counts and preferring the older run's owner."""
    # Use a join instead of aggregating a union: for bucketed scans, Spark 4.1.2 wrongly omits the aggregate's shuffle.
    joined = older.join(
        newer.toDF("line_hash", "more_docs", "new_owner").hint("merge"),
        "line_hash",
        "full",
    )
    n_docs_expr = "coalesce(n_docs, 0) + coalesce(more_docs, 0) AS n_docs"
    return joined.selectExpr(
        "line_hash", n_docs_expr, "coalesce(owner, new_owner) AS owner"
    )


class LineIndex:
    """Persistent index from each line hash to its document count and owning document.

    The owner is the largest ``doc_id`` containing the line in the first batch where it appears. It never
    changes, so previously deduplicated batches stay valid. Each document must belong to only one batch.

    A manifest in ``folder`` lists the active runs and is replaced atomically after they are written, so an
    interrupted job leaves the index unchanged. Compacted runs are retained for readers still using them.
    """

    def __init__(self, spark: SparkSession, folder: str, runs_per_level: int = 2):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        self._files = Files(spark)
        self._manifest = join(folder, "manifest.json")
        manifest = (
            self._files.read_json(self._manifest)
            if self._files.exists(self._manifest)
            else {}
        )
        self._buckets = manifest.get("buckets", shuffle_partitions(spark))
        self.batches: list[str] = manifest.get("batches", [])
        self.runs = [Run(**run) for run in manifest.get("runs", [])]

    def _path(self, run: Run) -> str:
        return self._files.qualified(join(self._folder, run.name))

    def _write(self, entries: DataFrame, level: int) -> Run:
        run = Run(level, unique_name(f"level{level}"))
        table_name = _generate_table_name()
        writer = (
            entries.write.format("parquet")
            .bucketBy(self._buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(table_name, path=self._path(run))
        self._spark.sql(f"DROP TABLE {table_name}")
        return run

    def read(self, run: Run) -> DataFrame:
        """Read a run by temporarily registering it as a table. Spark only gets bucketing metadata from the catalog."""
        table_name = _generate_table_name()
        location = self._path(run).replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        entries = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return entries

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows of ``lines`` whose ``line_hash`` is not yet indexed."""
        for run in self.runs:
            lines = lines.join(self.read(run).hint("merge"), "line_hash", "left_anti")
        return lines

    def entries(self, runs: list[Run] | None = None) -> DataFrame:
        """Return ``line_hash``, ``n_docs`` and ``owner`` merged across ``runs`` (all active runs by default)."""
        if not (runs := runs or self.runs):
            return self._spark.range(0).to(StructType.fromDDL(_RUN_SCHEMA))
        return reduce(_merge_runs, map(self.read, runs))

    def add(self, batch_name: str, lines: DataFrame) -> None:
        """Index a batch of :func:`hash_lines` output. Does nothing if ``batch_name`` is already indexed."""
        if batch_name in self.batches:
            return
        line_doc_pairs = (
            lines.filter("doc_id IS NOT NULL").select("line_hash", "doc_id").distinct()
        )
        batch = line_doc_pairs.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
        )
        batch = batch.repartition(self._buckets, "line_hash")
        # Only the first run containing a line records its owner; later runs just add to its count.
        new_owners = self.unseen(batch.select("line_hash", "owner"))
        entries = batch.drop("owner").join(
            new_owners.hint("merge"), "line_hash", "left"
        )
        runs = [*self.runs, self._write(entries, 0)]
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self._runs_per_level
        ):
            runs = [
                *runs[: -len(level_runs)],
                self._write(self.entries(level_runs), runs[-1].level + 1),
            ]
        batches = [*self.batches, batch_name]
        manifest = {
            "buckets": self._buckets,
            "batches": batches,
            "runs": [vars(run) for run in runs],
        }
        self._files.write_json(self._manifest, manifest, replace=True)
        self.batches, self.runs = batches, runs


def _generate_table_name() -> str:
    return unique_name("line_run").replace("-", "_")


def drop_indexed_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex, min_docs: int = 5
) -> DataFrame:
    """Remove ``lines`` found in at least ``min_docs`` indexed documents from all ``docs`` except their owner.

    Returns the rows with updated ``text``, plus ``n_lines`` (the count before removal) and ``n_dropped``.
    Existing columns with those names are overwritten.
    """
    frequent_lines = index.entries().filter(F.col("n_docs") >= min_docs).drop("n_docs")
    duplicate_lines = lookup(
        lines,
        frequent_lines,
        ["line_hash"],
        "inner",
        compute_salts(lines, ["line_hash"]),
    )
    lines_to_drop = (
        duplicate_lines.filter("NOT doc_id <=> owner")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    df = lookup(
        wrap_with_document_key(docs), materialize(lines_to_drop), DOCUMENT_KEY
    ).withColumn("lines", _split_lines("row.text"))
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    output_exprs = {
        "text": f"if(dropped IS NULL, row.text, array_join({retained_lines_expr}, '\\n'))",
        "n_lines": "bigint(size(lines))",
        "n_dropped": "bigint(coalesce(array_size(dropped), 0))",
    }
    updated_row = reduce(
        lambda acc, name: acc.withField(name, F.col(name)), output_exprs, F.col("row")
    )
    df = df.withColumns({name: F.expr(expr) for name, expr in output_exprs.items()})
    return df.select(updated_row.alias("row")).select("row.*")


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_docs: int = 5,
    batches: int = 4,
    runs_per_level: int = 2,
) -> DataFrame:
    """Deduplicate lines found in at least ``min_docs`` documents, keeping them only in the one with the largest id.

    The corpus is loaded into a new :class:`LineIndex` in ``batches`` id ranges, in descending order.
    The output is as described in :func:`drop_indexed_lines` and does not depend on the number of batches.

    A null or empty text counts as one empty line and is left unchanged. Texts are never truncated. The
    owner keeps every occurrence of its line. Rows with the same id count as one document, but each
    produces an output row. Rows with a null id are not counted and cannot own a line, but still have
    frequent lines removed. An empty corpus gives no rows, and other columns pass through.
    """
    spark = docs.sparkSession
    lines = hash_lines(docs, min_length)
    id_quantiles = wrap_with_document_key(docs).agg(
        F.percentile_approx("doc_id", [i / batches for i in range(batches)], 1000)
    )
    bounds = sorted(set(id_quantiles.first()[0] or [0]))[1:]
    batch_no_expr = sum(
        (F.when(F.col("doc_id") < bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )
    folder = scratch_folder(spark)
    lines = write_table(
        lines.withColumn("batch_no", batch_no_expr), join(folder, "lines"), ["batch_no"]
    )
    index = LineIndex(spark, join(folder, "index"), runs_per_level)
    for batch_no in range(len(bounds) + 1):
        index.add(str(batch_no), lines.filter(F.col("batch_no") == batch_no))
    return drop_indexed_lines(docs, lines.drop("batch_no"), index, min_docs)
