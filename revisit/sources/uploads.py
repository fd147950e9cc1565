"""Ingest raw CSV uploads, where headers may differ between files and any line may be malformed.

Spark's CSV reader applies one header to all files and does not expose the raw lines, so uploads are read
as text and each line is joined to its own file's header. Fields are assumed to contain no commas or quotes.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.text import integer_pattern, parse_integer
from revisit.operators.skew import lookup
from revisit.schema import REQUIRED_COLUMNS, NULLABLE_COLUMNS, TABLE_SCHEMAS, InputError
from revisit.sources.file_order import with_blocks, with_positions
from revisit.sources.files import Files, join
from revisit.sources.store import VersionedStore
from revisit.sources.workspace import materialize

DATASETS = tuple(REQUIRED_COLUMNS)
QUARANTINE = "quarantine"
LEDGER = "files"

_DATASET_EXPR = "substring_index(file_name, '/', 1)"
_SCHEME_AND_HOST = "^[^/:]+:(//[^/]*)?"
# Success markers and checksum files that Hadoop writes alongside data files.
_MARKER_FILE_PATTERN = re.compile(r".*/(_SUCCESS|\..*\.crc)")


def _trim_line(line: str) -> str:
    return f"trim(TRAILING '\\r' FROM {line})"


def _is_non_empty(line: str) -> str:
    return f"{_trim_line(line)} != ''"


def _split_fields(line: str) -> str:
    unquoted = (
        f"""regexp_replace({_trim_line(line)}, '(?<![^,])"([^",]*)"(?![^,])', '$1')"""
    )
    return f"""split(IF(contains({line}, '"'), {unquoted}, {_trim_line(line)}), ',')"""


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``file_name`` with the ID (``header_id``) and field names (``header``) of its first line."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.expr("min(struct(line_id, line_text)) AS line")
    )
    text = r"regexp_replace(line.line_text, '^\ufeff', '')"
    return first_lines_df.selectExpr(
        "file_name",
        "line.line_id AS header_id",
        f"{_split_fields(text)} AS header",
        f"{_is_non_empty(text)} AS has_header",
    )


def _extract_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header, joined to ``headers_df`` and split into ``fields``."""
    joined_df = lookup(
        lines_df.filter(_is_non_empty("line_text")), headers_df, ["file_name"], "inner"
    )
    return joined_df.filter("line_id != header_id").withColumn(
        "fields", F.expr(_split_fields("line_text"))
    )


def _column_types(datasets: Sequence[str]) -> dict[str, str]:
    return {
        column: TABLE_SCHEMAS[dataset][column]
        for dataset in datasets
        for column in REQUIRED_COLUMNS[dataset]
    }


def _validation_error_expr(dataset: str) -> str:
    """Build a SQL expression for the first validation error on a line of ``dataset``, or null if it is valid."""
    required_columns = REQUIRED_COLUMNS[dataset]
    checks = {
        "missing_column": [f"{column}_place = 0" for column in required_columns],
        "field_count": ["size(fields) != width"],
        "bad_number": [
            f"({column}_text IS NOT NULL AND {column} IS NULL)"
            for column in required_columns
        ],
        "missing_id": [
            f"{column} IS NULL"
            for column in required_columns
            if column not in NULLABLE_COLUMNS[dataset]
        ],
    }
    return (
        "CASE "
        + " ".join(
            f"WHEN {' OR '.join(conditions)} THEN '{error}'"
            for error, conditions in checks.items()
        )
        + " END"
    )


def parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Parse and validate the data lines ``(file_name, line_id, line_text)`` whose folder is one of ``datasets``.

    ``headers_df`` comes from :func:`extract_headers`. Adds ``dataset``, ``has_header``, ``problem`` and the
    typed columns of all those datasets, which are null for lines that fail validation.
    """
    column_types = _column_types(datasets)
    layouts_df = headers_df.filter(F.expr(_DATASET_EXPR).isin(*datasets)).selectExpr(
        f"{_DATASET_EXPR} AS dataset",
        "file_name",
        "header_id",
        "has_header",
        "size(header) AS width",
        *(
            f"int(array_position(header, '{column}')) AS {column}_place"
            for column in column_types
        ),
    )
    raw_df = _extract_data_lines(lines_df, layouts_df).selectExpr(
        "*",
        *(
            f"nullif(get(fields, {column}_place - 1), '') AS {column}_text"
            for column in column_types
        ),
    )
    typed_df = raw_df.withColumns(
        {
            column: (
                F.col(f"{column}_text")
                if data_type == "string"
                else parse_integer(f"{column}_text", data_type)
            )
            for column, data_type in column_types.items()
        }
    )
    error_expr = (
        "CASE dataset "
        + " ".join(
            f"WHEN '{dataset}' THEN {_validation_error_expr(dataset)}"
            for dataset in datasets
        )
        + " END"
    )
    value_exprs = [
        f"IF(problem IS NULL, {column}, NULL) AS {column}" for column in column_types
    ]
    validated_df = typed_df.withColumn("problem", F.expr(error_expr))
    return validated_df.selectExpr(
        *lines_df.columns, "dataset", "has_header", "problem", *value_exprs
    )


def infer_types(lines_df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits all its values."""
    headers_df = extract_headers(lines_df)
    data_lines_df = _extract_data_lines(
        lines_df,
        headers_df.selectExpr("file_name", "header_id", "size(header) AS width"),
    )
    values_df = data_lines_df.filter("size(fields) = width").selectExpr(
        "file_name", "posexplode(fields) AS (place, value)"
    )
    type_rank = rf"""CASE WHEN value = '' THEN 0
        WHEN value RLIKE r'^{integer_pattern("bigint")}\z' THEN 1
        WHEN value RLIKE r'^-?[0-9]+(\.[0-9]+)?\z' THEN 2 ELSE 3 END"""
    stats_df = values_df.groupBy("file_name", "place").agg(
        F.expr(f"max({type_rank}) AS rank"),
        F.expr("count_if(value != '') AS filled"),
        F.expr("count(*) AS total"),
    )
    inferred_type = F.expr(
        "array('empty', 'integer', 'float', 'text')[coalesce(rank, 0)]"
    )
    for column, data_type in overrides.items():
        inferred_type = F.when(F.col("column_name") == column, data_type).otherwise(
            inferred_type
        )
    columns_df = headers_df.selectExpr(
        "file_name", "posexplode(header) AS (place, column_name)"
    )
    return columns_df.join(stats_df, ["file_name", "place"], "left").select(
        "file_name",
        F.expr("place + 1 AS column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        F.expr("coalesce(filled, 0) AS filled_values"),
        F.expr("coalesce(total - filled, 0) AS empty_values"),
    )


class UploadLoader:
    """Load ``<upload folder>/<dataset>/<file>`` into typed tables, a quarantine table and a file ledger.

    A streaming checkpoint tracks processed files, and the tables of each batch are committed
    atomically. A rerun therefore reads only files not yet loaded, even after an interruption.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, datasets: Sequence[str] = DATASETS
    ):
        self._spark = spark
        self._checkpoint = join(table_dir, "_checkpoint")
        self._store = VersionedStore(spark, table_dir)
        self._datasets = tuple(datasets)

    def load(self, upload_dir: str, files_per_batch: int = 10_000) -> None:
        """Load every upload that has not been loaded yet.

        Spark skips files and folders whose names start with an underscore or a dot. If any such uploads
        are missing from the ledger after the load, an ``InputError`` listing them is raised.
        """
        root = re.sub(_SCHEME_AND_HOST, "", Files(self._spark).qualified(upload_dir))
        path_expr = f"url_decode(replace(regexp_replace(file_name, '{_SCHEME_AND_HOST}', ''), '+', '%2B'))"
        # By default, the file source ignores files more than a week older than the newest one.
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        dataset_glob = "{" + ",".join(self._datasets) + "}"
        lines_df = with_blocks(
            reader.text(
                join(upload_dir, dataset_glob), lineSep="\n", recursiveFileLookup=True
            )
        ).selectExpr(
            "block_start",
            f"substring({path_expr}, {len(root) + 2}) AS file_name",
            "value AS line_text",
        )
        writer = lines_df.writeStream.foreachBatch(self._load_batch).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=self._checkpoint).awaitTermination()
        if hidden := [
            name
            for name in Files(self._spark).hidden(upload_dir, dataset_glob)
            if not _MARKER_FILE_PATTERN.fullmatch(name)
        ]:
            loaded = {
                row.file_name
                for row in self.table(LEDGER)
                .filter(F.col("file_name").isin(hidden))
                .collect()
            }
            if skipped := sorted(set(hidden) - loaded):
                raise InputError(
                    f"rename these uploads, as Spark hides their names: {', '.join(skipped)}"
                )

    def table(self, name: str) -> DataFrame:
        """Return all loaded rows of a dataset, ``QUARANTINE`` or ``LEDGER``."""
        if self._store.is_empty():
            lines_schema = "block_start bigint, file_name string, line_text string"
            return self._tables(self._spark.createDataFrame([], lines_schema))[name]
        return self._store.rows(name)

    def _load_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        if batch_id not in self._store.batches():
            self._store.commit(self._tables(lines_df), batch=batch_id)

    def _tables(self, lines_df: DataFrame) -> dict[str, DataFrame]:
        first_blocks_df = lines_df.filter("block_start = 0").withColumn(
            "line_id", F.monotonically_increasing_id()
        )
        headers_df = materialize(
            extract_headers(first_blocks_df).withColumn("header_id", F.lit(0))
        )
        numbered_df = with_positions(
            lines_df,
            {"line_id": "true", "filled_before": _is_non_empty("line_text")},
            per_file=True,
        )
        parsed_df = materialize(
            parse_lines(numbered_df, headers_df, self._datasets).selectExpr(
                "dataset",
                "file_name",
                "filled_before - int(has_header) AS row_no",
                "problem",
                "IF(problem IS NULL, NULL, line_text) AS line_text",
                *_column_types(self._datasets),
            )
        )
        tables = {
            dataset: parsed_df.filter(
                f"dataset = '{dataset}' AND problem IS NULL"
            ).select("file_name", "row_no", *REQUIRED_COLUMNS[dataset])
            for dataset in self._datasets
        }
        tables[QUARANTINE] = parsed_df.filter("problem IS NOT NULL").select(
            "file_name", "row_no", "problem", "line_text"
        )
        counts_df = parsed_df.groupBy("file_name").agg(
            F.expr("count_if(problem IS NULL) AS loaded_rows"),
            F.expr("count(problem) AS rejected_rows"),
        )
        files_df = headers_df.selectExpr("file_name", f"{_DATASET_EXPR} AS dataset")
        tables[LEDGER] = files_df.join(counts_df, "file_name", "left").fillna(0)
        return tables
