"""Utilities for processing Arrow batches in Python with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revisit.schema import InputError
from revisit.session import ship_package

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
MAX_VOCABULARY_BYTES = 64 << 20
_ROWS_PER_RESULT = 512
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches and emit the resulting rows of ``schema`` in small batches."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def to_record_batch(rows: list[Sequence]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=output_schema
        )

    def process_partition(batches: Batches) -> Batches:
        rows, buffered_size = [], 0
        for row in func(batches):
            rows.append(row)
            buffered_size += sum(
                len(value)
                for value in row
                if isinstance(value, bytes | str | np.ndarray)
            )
            if len(rows) == _ROWS_PER_RESULT or buffered_size >= SLICE_BYTES:
                yield to_record_batch(rows)
                rows, buffered_size = [], 0
        if rows:
            yield to_record_batch(rows)

    return df.mapInArrow(process_partition, schema)


def slice_by_weight(
    weights: Sequence[int] | np.ndarray, limit: int = SLICE_BYTES
) -> list[slice]:
    """Split a sequence into slices whose total weight, excluding the first element, is below ``limit``."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(weights)])
        if stop > start
    ]


def byte_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting about one megabyte of the ``text`` column at a time."""
    for batch in batches:
        for row_slice in slice_by_weight(byte_sizes(batch["text"])):
            yield from zip(*(column.to_pylist() for column in batch[row_slice].columns))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file from the driver so that executors do not need a local copy."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise InputError(
            f"{path} has more than {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class MemoCache(dict):
    """Memoisation cache for a function of strings. Hits are plain dict lookups; the cache is cleared when full."""

    def __init__(self, func: Callable[[str], object], max_bytes: int = 32 << 20):
        super().__init__()
        self._function = func
        self._max_bytes = self._room = max_bytes

    def __missing__(self, key: str):
        if self._room < 0:
            self.clear()
            self._room = self._max_bytes
        # Approximate size in bytes of a dict slot, its key and its value.
        self._room -= 120 + 4 * len(key)
        self[key] = value = self._function(key)
        return value
