"""One-hot encoding into plain 0/1 columns, with no category dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from revisit.functions.text import quoted
from revisit.schema import InputError

MAX_INDICATORS = 10_000


@dataclass(frozen=True)
class OneHotEncoding:
    """The encoding of one integer column as indicator columns named ``<prefix>_<value>``."""

    column: str
    prefix: str
    values: tuple[int, ...]

    @property
    def names(self) -> list[str]:
        return [f"{self.prefix}_{value}" for value in self.values]

    @property
    def expressions(self) -> list[str]:
        column = quoted(self.column)
        return [
            f"int({column} <=> {value}) AS {quoted(name)}"
            for value, name in zip(self.values, self.names)
        ]


def fit_one_hot_encodings(
    df: DataFrame, prefixes: Mapping[str, str]
) -> list[OneHotEncoding]:
    """Fit an encoding for each column in ``prefixes`` from its distinct non-null values in ``df``, in numeric order."""
    categories = (
        df.unpivot([], list(prefixes), "source", "value")
        .dropna()
        .distinct()
        .take(MAX_INDICATORS + 1)
    )
    if len(categories) > MAX_INDICATORS:
        raise InputError(
            f"{', '.join(prefixes)} would need more than {MAX_INDICATORS} indicator columns"
        )
    return [
        OneHotEncoding(
            column,
            prefix,
            tuple(sorted(value for source, value in categories if source == column)),
        )
        for column, prefix in prefixes.items()
    ]


def one_hot_encode(df: DataFrame, encodings: Sequence[OneHotEncoding]) -> DataFrame:
    """Replace each encoded column with its indicator columns."""
    indicator_exprs = [expr for encoding in encodings for expr in encoding.expressions]
    return df.selectExpr("*", *indicator_exprs).drop(
        *(encoding.column for encoding in encodings)
    )
