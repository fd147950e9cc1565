"""Array expressions for histories and model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from revisit.functions.text import quoted
from revisit.schema import ACTION_TYPES, PADDING


def action_code(action_type: str) -> Column:
    """Encode an action as ``action_type + 1``, reserving 0 for padding. Unknown types map to null."""
    return F.expr(f"IF({action_type} IN {ACTION_TYPES}, {action_type} + 1, NULL)")


def pad_or_truncate(values: str, length: int) -> Column:
    """Right-pad or truncate an integer array to ``length`` elements. A null array is treated as empty."""
    truncated = f"slice(coalesce({values}, array()), 1, {length})"
    return F.expr(
        f"concat({truncated}, array_repeat({PADDING}, {length} - size({truncated})))"
    )


def feature_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into an array of doubles, in the given order."""
    return F.expr(
        f"CAST(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    )
