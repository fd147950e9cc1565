"""Skew-tolerant joins and top-N per key."""

from __future__ import annotations

import json
import math
from base64 import b64encode
from collections.abc import Hashable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.session import bounded_partitions, shuffle_partitions

# Approximate number of log rows at which a key becomes too large for one task.
HOT_KEY_ROWS = 100_000
# Joins make candidate rows hundreds of times wider, so their threshold is much lower.
HOT_JOIN_ROWS = 10_000
# Each join task sorts its rows, which grow to several times their shuffle size once features are attached.
JOIN_ROWS_PER_TASK = 2**18
_PROBES_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 10_000
# Salt a key once it would fill this fraction of an average shuffle partition.
_CROWDING_SHARE = 0.1
_TRIM_GROUPS = 1024

# Column name -> hot value -> number of salt buckets.
Salts = Mapping[str, Mapping[Hashable, int]]


def _sample_for_hot_keys(
    rows: DataFrame, hot_key_threshold: int
) -> tuple[DataFrame, str]:
    """Return a small sample and a SQL predicate on its per-key ``count`` that identifies hot keys.

    Sampling only affects how a key's rows are processed, never the result.
    """
    fraction = min(1.0, _PROBES_PER_HOT_KEY / hot_key_threshold)
    return rows.sample(fraction, seed=0), f"count >= {fraction * hot_key_threshold}"


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular-key and hot-key DataFrames. The second is None if no key is hot.

    Every row is in exactly one of the two. A null ``key`` is never treated as hot.
    """
    sample_df, hot_filter = _sample_for_hot_keys(rows.select(key), HOT_KEY_ROWS)
    hot_keys = (
        sample_df.groupBy(key)
        .count()
        .filter(hot_filter)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return rows, None
    is_hot = F.col(key).isin([row[key] for row in hot_keys]).eqNullSafe(True)
    return rows.filter(~is_hot), rows.filter(is_hot)


def compute_salts(rows: DataFrame, columns: Sequence[str]) -> Salts:
    """Find values that would skew a shuffle and assign each a salt bucket count proportional to its frequency.

    The columns must share one integer, string or binary type. Each has at most ten hot values per
    shuffle partition, regardless of row count, and all of them are found.
    """
    partitions = shuffle_partitions(rows.sparkSession)
    sample_df, hot_filter = _sample_for_hot_keys(rows.select(*columns), HOT_JOIN_ROWS)
    counts_df = (
        sample_df.unpivot([], list(columns), "source", "id")
        .dropna()
        .rollup("source", "id")
        .count()
    )
    # Rows with a null id are rollup totals and sort before the values they include.
    max_rows = len(columns) * (math.ceil(partitions / _CROWDING_SHARE) + 1) + 1
    top_counts = (
        counts_df.filter(hot_filter).orderBy(F.desc("count"), "id").take(max_rows)
    )
    totals = {source: count for source, value, count in top_counts if value is None}
    salts: dict[str, dict[Hashable, int]] = {column: {} for column in columns}
    for source, value, count in top_counts:
        partition_load = partitions * count / totals[source]
        if value is not None and partition_load >= _CROWDING_SHARE:
            # Salt buckets are hash-partitioned, so they must be small to distribute evenly.
            salts[source][value] = math.ceil(32 * partition_load)
    return salts


def _with_salt_counts(df: DataFrame, salts: Salts) -> DataFrame:
    """Add ``_parts``, the salt bucket count of each row's key. A composite key uses the minimum across its columns."""
    for key, bucket_counts in salts.items():
        entries = [
            {"_hot": value, f"_parts_{key}": count}
            for value, count in bucket_counts.items()
        ]
        literal = F.lit(
            json.dumps(entries, default=lambda binary: b64encode(binary).decode())
        )
        schema = f"array<struct<_hot: {df.schema[key].dataType.simpleString()}, _parts_{key}: int>>"
        hot_df = F.broadcast(
            df.sparkSession.range(1, numPartitions=1).select(
                F.inline(F.from_json(literal, schema))
            )
        )
        df = df.join(hot_df, F.expr(f"{key} = _hot"), "left").drop("_hot")
    count_cols = [f"_parts_{key}" for key in salts]
    return df.withColumn(
        "_parts", F.array_min(F.array(*(F.coalesce(c, F.lit(1)) for c in count_cols)))
    ).drop(*count_cols)


def estimate_join_partitions(rows: DataFrame) -> int | None:
    """Return a ``partitions`` value for :func:`lookup` that bounds the rows per task, or None for small inputs."""
    return bounded_partitions(
        rows.sparkSession, math.ceil(rows.count() / JOIN_ROWS_PER_TASK)
    )


def _repartition_for_join(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    """Repartition to match a null-safe join on ``keys``, avoiding a second shuffle in the join."""
    defaults = {
        key: date(1970, 1, 1) if dict(rows.dtypes)[key] == "date" else 0 for key in keys
    }
    exprs = (
        expr
        for key, default in defaults.items()
        for expr in (F.coalesce(key, F.lit(default)), F.isnull(key))
    )
    return rows.repartition(partitions, *exprs)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salts: Salts | None = None,
    may_broadcast: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows`` on ``keys``, handling join key skew in ``rows``.

    Hot keys in ``salts`` (see :func:`compute_salts`) are spread over salt buckets, and the matching
    ``table`` rows are replicated to each bucket. Other skew is left to adaptive query execution (AQE).
    AQE only splits a join of two plain shuffles whose partitioning no later step relies on, so it never
    splits a regular join that shares a stage with an aggregation on the same keys. Null-safe equality
    partitions on different expressions, which isolates the join in its own stage and gives Spark the
    actual size of ``table`` before it decides whether to broadcast. If ``may_broadcast`` is False,
    both sides are always shuffled.

    For integer or date keys, ``partitions`` sets the partition count. These partitions are neither
    coalesced nor split afterwards, so pass ``salts`` as well.
    """
    key_salts = {key: salts[key] for key in keys if key in (salts or {})}
    if key_salts and all(key_salts.values()):
        rows = (
            _with_salt_counts(rows, key_salts)
            .withColumn("_salt", F.expr("pmod(hash(*), _parts)"))
            .drop("_parts")
        )
        table = _with_salt_counts(table, key_salts).selectExpr(
            "* EXCEPT (_parts)", "explode(sequence(0, _parts - 1)) AS _salt"
        )
        keys = [*keys, "_salt"]
    if partitions:
        rows = _repartition_for_join(rows, keys, partitions)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    table = table if may_broadcast else table.hint("merge")
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        "_salt", *aliases.values()
    )


def top_n_per_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str | Column],
    limit: int,
    place: str,
    may_be_hot: bool = True,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based row number in the column ``place``.

    Spark limits each input partition to ``limit`` rows per key before the shuffle. A hot key appears in
    every partition, so it gets an extra top-N pass over salted groups before its rows reach one task.
    Set ``may_be_hot`` to False to skip hot key detection when the keys are known not to be skewed.
    """

    def get_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(place, row_number).filter(f"{place} <= {limit}")

    regular_df, hot_df = split_hot_keys(rows, key) if may_be_hot else (rows, None)
    if hot_df is None:
        return get_top_n(regular_df, key)
    salted_df = hot_df.withColumn("_salt", F.spark_partition_id() % _TRIM_GROUPS)
    return get_top_n(
        regular_df.unionByName(get_top_n(salted_df, key, "_salt").drop("_salt", place)),
        key,
    )
