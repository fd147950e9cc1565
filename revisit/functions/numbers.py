"""Ratios, probabilities and deterministic pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def probability(log_odds: str) -> Column:
    """Convert log-odds to a probability with the logistic (sigmoid) function."""
    return F.expr(f"1 / (1 + exp(-({log_odds})))")


def deterministic_uniform(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash ``key`` and ``seed`` to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries, and a key maps to
    the same value in every table.
    """
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}L, bigint({key})), 11) / {2**53}D"
    )
