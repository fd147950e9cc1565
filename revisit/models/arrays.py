"""Small NumPy helpers for code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def vector(column: ArrowColumn) -> np.ndarray:
    """A column of scalars as an array."""
    return column.to_numpy(zero_copy_only=False)


def flatten_list_column(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a column of lists, end to end, and each list's length. Nulls read as empty or as 0."""
    return vector(pc.list_flatten(column).fill_null(0)), vector(
        pc.list_value_length(column).fill_null(0)
    )


def matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """A column of lists that are all ``width`` long, with one row per list."""
    return vector(pc.list_flatten(column)).reshape(len(column), width)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def cross_entropy(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each row's log loss, which is finite however sure the prediction is."""
    return np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds))
