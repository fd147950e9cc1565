"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.sources.tables import create_small_dataframe

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "text_key",
    "key",
    "label",
    "bucket",
    "shelf",
    "size",
    "lines",
    "original",
    "_salt",
    "a.b c",
    "component_id",
    "ids",
    "n_lines",
    "n_tokens",
    "score",
    "shard",
)


def words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort expected rows in the same order as :func:`tests.support.collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node ID in its connected component by merging sets."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
