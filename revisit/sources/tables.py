"""Read Parquet input tables with schema validation, and write result tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revisit.schema import (
    REQUIRED_COLUMNS,
    ORDER_COLUMNS,
    TABLE_SCHEMAS,
    InputError,
    require_columns,
)
from revisit.sources.files import join

# Source types that cast losslessly to each declared type, provided the values are in range.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_CASTABLE_TYPES = {
    "bigint": _INTEGER_TYPES,
    "int": _INTEGER_TYPES,
    "double": ("float",),
    "array<bigint>": ("array<int>",),
    "array<double>": ("array<float>",),
}


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and cast its columns to the declared types."""
    expected_schema = TABLE_SCHEMAS[table]
    order_columns = [ORDER_COLUMNS[table]] if table in ORDER_COLUMNS else []
    require_columns(
        df, [*order_columns, *REQUIRED_COLUMNS.get(table, expected_schema)], table
    )
    casts = {}
    for column, actual_type in df.dtypes:
        expected_type = expected_schema.get(column, actual_type)
        if actual_type != expected_type:
            if actual_type not in _CASTABLE_TYPES.get(expected_type, ()):
                raise InputError(
                    f"{table}.{column} has type {actual_type}, but {expected_type} is needed"
                )
            casts[column] = df[column].cast(expected_type)
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read and validate ``<folder>/<table>.parquet``, which may be one file or a folder of files."""
    return enforce_schema(spark.read.parquet(join(folder, f"{table}.parquet")), table)


class InputTables(Mapping[str, DataFrame]):
    """A folder's input tables, loaded lazily by name. Only the tables a job accesses need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = read_table(self._spark, self._folder, table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back. Fail if the path already exists."""
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as a model or a training report.

    Converting through Arrow avoids starting a Python worker when the DataFrame is read.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
