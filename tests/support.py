"""Helpers for comparing results and for building small input tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revisit.schema import schema_ddl


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor such as 'sf0.001'."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the input table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl(table_name)))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write each input table as a Parquet file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(arrow_table(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: the nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: the lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert (
        actual.type == expected.type
    ), f"{name}: {actual.type} instead of {expected.type}"
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    ]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-10, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def pairwise_auc(
    labels: Sequence[int] | pd.Series, scores: Sequence[float] | pd.Series
) -> float:
    """Compute exact AUC over all positive-negative pairs, counting ties as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive_scores = scores[labels == 1, None]
    negative_scores = scores[labels == 0]
    return float(
        (positive_scores > negative_scores).mean()
        + (positive_scores == negative_scores).mean() / 2
    )


class SimulatedCrash(RuntimeError):
    """Raised to simulate a crash in recovery tests."""


def fail_once_after(
    monkeypatch, target_class: type, method_name: str, calls: int = 1
) -> None:
    """Patch a method to raise :class:`SimulatedCrash` once, right after it completes ``calls`` calls."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise SimulatedCrash
        return result

    monkeypatch.setattr(target_class, method_name, wrapper)
