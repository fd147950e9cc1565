"""Incremental Parquet storage that lets an interrupted run be retried. Supports one writer at a time.

Data files are never rewritten or deleted: new files are staged under a hidden name and published by renaming.
Each update writes only its own rows and pushes its keys down into the scan to limit reads: hash buckets
prune partitions, and key ranges skip row groups and pages in files sorted by key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revisit.session import run_concurrently
from revisit.sources.files import Files, join

# Number of incremental batch folders at which a table is compacted.
COMPACT_AFTER = 32
_MERGED = ".merged"
# Number of hash buckets for tables with a lookup key. The layout of existing tables depends on this value.
_BUCKETS = 16
# Lookup keys are grouped into equal-width bins, which are merged into a limited number of range predicates.
_PROBE_CELLS = 4096
_MAX_RANGES = 32
# With this many keys, range predicates stop being selective, so a size-capped Bloom filter is applied as well.
SIEVE_FROM_ROWS = 10_000
_ROWS_PER_WORD = 3
_MAX_WORDS = 2**21


def _bucket(key: str, count: int = _BUCKETS) -> str:
    return f"int(pmod(xxhash64(bigint({key})), {count}))"


def repartition_by_bucket(
    rows: DataFrame, key: str, min_partitions: int, partition_column: str
) -> DataFrame:
    """Hash-partition rows by ``key`` into at least ``min_partitions`` partitions, each within one bucket.

    The partition ID is added as ``partition_column``.
    """
    num_partitions = _BUCKETS * math.ceil(min_partitions / _BUCKETS)
    return rows.withColumn(
        partition_column, F.expr(_bucket(key, num_partitions))
    ).repartitionById(num_partitions, partition_column)


def _prefilter_by_keys(
    stored_df: DataFrame, rows: DataFrame, keys: Sequence[str], num_words: int
) -> DataFrame:
    """Filter ``stored_df`` with a single-hash Bloom filter built from the ``keys`` of ``rows``.

    The result contains every match and may contain false positives. ``stored_df`` is not shuffled.
    """
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * num_words})"
    word_index = f"{bit_index} DIV 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    keys_df = rows.select(
        *(rows[key].try_cast(stored_df.schema[key].dataType).alias(key) for key in keys)
    )
    bitmap_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return stored_df.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0"),
        "left_semi",
    )


@dataclass(frozen=True)
class AffectedKeys:
    """Lookup ``rows``, with the hash buckets and a SQL range predicate covering their integer key values."""

    rows: DataFrame
    buckets: tuple[int, ...]
    condition: str
    row_count: int = 0

    @classmethod
    def by(cls, rows: DataFrame, key: str) -> AffectedKeys:
        min_key, max_key, row_count = rows.agg(
            F.min(key), F.max(key), F.count(key)
        ).first()
        if min_key is None:
            return cls(rows, (), "false")
        bin_id = F.expr(f"{key} DIV {(max_key - min_key) // _PROBE_CELLS + 1}")
        bucket_mask = F.expr(f"bit_or(shiftleft(1, {_bucket(key)}))")
        bins_df = (
            rows.dropna(subset=key)
            .groupBy(bin_id)
            .agg(F.min(key), F.max(key), bucket_mask)
        )
        _, mins, maxes, masks = zip(*sorted(bins_df.collect()))
        # Split at the largest gaps so that a single outlier key does not widen a range.
        splits = sorted(range(1, len(mins)), key=lambda i: maxes[i - 1] - mins[i])[
            : _MAX_RANGES - 1
        ]
        ranges = (
            (mins[start], maxes[stop - 1])
            for start, stop in pairwise([0, *sorted(splits), len(mins)])
        )
        condition = " OR ".join(
            f"({key} >= {lower} AND {key} <= {upper})" for lower, upper in ranges
        )
        buckets = tuple(
            bit for bit in range(_BUCKETS) if any(mask >> bit & 1 for mask in masks)
        )
        return cls(rows, buckets, condition, row_count)

    def matching(self, stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``stored_df`` that match a lookup row on ``keys``."""
        pruned_df = stored_df.filter(self.condition)
        if self.row_count >= SIEVE_FROM_ROWS:
            pruned_df = _prefilter_by_keys(
                pruned_df,
                self.rows,
                keys,
                min(math.ceil(self.row_count / _ROWS_PER_WORD), _MAX_WORDS),
            )
        return pruned_df.join(
            self.rows.select(*keys).distinct(), list(keys), "left_semi"
        )


def deduplicate_against_stored(
    rows: DataFrame, key: str, *stored_dfs: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate ``rows`` by ``key`` and drop keys that already exist in any of ``stored_dfs``.

    Keys increase as a log grows, so filtering on the incoming key ranges lets Parquet skip most stored
    data. Duplicates must have the same ``partition_by`` values, which are used for partition pruning.
    """
    new_df = rows.dropDuplicates([key])
    if stored_dfs:
        predicate = F.expr(AffectedKeys.by(rows, key).condition)
        for column in partition_by:
            predicate &= F.col(column).isin(
                [value for (value,) in rows.select(column).distinct().collect()]
            )
        for stored_df in stored_dfs:
            new_df = new_df.join(
                stored_df.filter(predicate).select(key), key, "left_anti"
            )
    return new_df.select(*rows.columns)


class AppendTable:
    """An append-only Parquet table with idempotent inserts, deduplicated by key."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._files = Files(spark)
        self._path = path
        self._key = key
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(self._path)

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the deduplicated ``rows`` whose keys are not in the table."""
        lookup_schema = StructType(
            [rows.schema[column] for column in (self._key, *self._partition_by)]
        )
        stored_dfs = [self.read(lookup_schema)] if self.exists() else []
        return deduplicate_against_stored(
            rows, self._key, *stored_dfs, partition_by=self._partition_by
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows whose keys are known to be new. The write that creates the table is atomic."""
        with self._files.draft(self._files.parent(self._path)) as staging_dir:
            rows.write.parquet(staging_dir, partitionBy=self._partition_by or None)
            if not self.exists():
                self._files.move(staging_dir, self._path)
                return
            for name in self._files.matching(
                staging_dir, "*/" * len(self._partition_by) + "part-*"
            ):
                self._files.move(join(staging_dir, name), join(self._path, name))

    def insert(self, rows: DataFrame) -> None:
        """Insert the rows whose keys are not in the table."""
        self.append(self.missing(rows))


class VersionedStore:
    """Tables committed together in numbered, atomic batches: ``<root>/batch=<n>/<table>``.

    Use :meth:`rows` to read append-only tables and :meth:`current` to read upserted tables.
    ``probed_by`` maps table names to integer lookup keys. These tables are sorted by their key,
    and their large batches (the initial and compacted ones) are also partitioned by hash bucket.
    """

    def __init__(
        self, spark: SparkSession, root: str, probed_by: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._files = Files(spark)
        self._root = str(root)
        self._probed_by = probed_by or {}
        self._schemas: dict[str, StructType] = {}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            map(_parse_batch_number, self._files.matching(self._root, "batch=*"))
        )

    def is_empty(self) -> bool:
        return not self.batches()

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        batch: int | None = None,
        dealt: bool = False,
    ) -> None:
        """Commit one batch, using the next batch ID by default.

        Set ``dealt`` to skip the shuffle for tables still partitioned by :func:`repartition_by_bucket`.
        """
        with self._files.draft(self._root) as staging_dir:
            self._write(tables, staging_dir, dealt=dealt)
            self._publish(staging_dir, batch)

    def commit_each(self, tables: Mapping[str, DataFrame], column: str) -> None:
        """Commit one batch per value of ``column``, in lexicographic order, writing each table only once."""
        with self._files.draft(self._root) as staging_dir:
            self._write(tables, staging_dir, partition_by=column)
            table_partitions = [
                name.split("/")
                for name in self._files.matching(staging_dir, f"*/{column}=*")
            ]
            for table, partition in table_partitions:
                self._files.move(
                    join(staging_dir, table, partition),
                    join(staging_dir, partition, table),
                )
            for partition in sorted({partition for _, partition in table_partitions}):
                self._publish(join(staging_dir, partition))

    def rows(self, table: str, affected_keys: AffectedKeys | None = None) -> DataFrame:
        """Read the rows appended to ``table``, pruning bucketed batches by ``affected_keys`` if given."""
        return self._read(table, self._folders(table), affected_keys).drop("batch")

    def current(
        self, table: str, keys: Sequence[str], among: AffectedKeys | None = None
    ) -> DataFrame:
        """Return the latest record for each key, optionally restricted to the keys in ``among``."""
        base_folder, *upsert_folders = self._folders(table)
        if among:
            return _get_latest_records(
                among.matching(
                    self._read(table, [base_folder, *upsert_folders], among), keys
                ),
                keys,
            )
        base_df = self._read(table, [base_folder]).drop("batch")
        if not upsert_folders:
            return base_df
        changes_df = self._read(table, upsert_folders)
        return _get_latest_records(changes_df, keys).unionByName(
            base_df.join(changes_df, list(keys), "left_anti")
        )

    def compact(
        self, table: str, keys: Sequence[str] = (), after: int = COMPACT_AFTER
    ) -> None:
        """Compact a table's incremental batches once there are at least ``after`` of them.

        If ``keys`` is given, only the latest record per key is kept. Compaction limits the number of
        folders a reader opens. The initial batch, usually most of the table, is not rewritten.
        """
        _, *folders = self._folders(table)
        if len(folders) >= after:
            changes_df = self._read(table, folders)
            compacted_df = (
                _get_latest_records(changes_df, keys)
                if keys
                else changes_df.drop("batch").hint("rebalance")
            )
            self.commit({table + _MERGED: compacted_df})

    def _write(
        self,
        tables: Mapping[str, DataFrame],
        staging_dir: str,
        partition_by: str | None = None,
        dealt: bool = False,
    ) -> None:
        is_first_batch = self.is_empty()

        def stage_table(name: str, rows: DataFrame) -> None:
            path = join(staging_dir, name)
            key = self._probed_by.get(name.removesuffix(_MERGED))
            if key and not partition_by and (is_first_batch or name.endswith(_MERGED)):
                bucketed_df = rows.withColumn("_bucket", F.expr(_bucket(key)))
                bucketed_df = (
                    bucketed_df if dealt else bucketed_df.hint("rebalance", "_bucket")
                )
                bucketed_df.sortWithinPartitions("_bucket", key).write.parquet(
                    path, partitionBy="_bucket"
                )
                # An empty partitioned write produces no data files, so write one to preserve the schema.
                if not self._files.matching(path, "_bucket=*"):
                    rows.limit(0).write.parquet(path, mode="append")
            else:
                sorted_df = (
                    rows.sortWithinPartitions(*filter(None, [partition_by, key]))
                    if key
                    else rows
                )
                sorted_df.write.parquet(path, partitionBy=partition_by)
            self._schemas[name] = StructType(
                [field for field in rows.schema if field.name != partition_by]
            )

        run_concurrently(
            self._spark,
            *(partial(stage_table, name, df) for name, df in tables.items()),
        )

    def _publish(self, staging_dir: str, batch: int | None = None) -> None:
        batch_id = max(self.batches(), default=-1) + 1 if batch is None else batch
        self._files.move(staging_dir, join(self._root, f"batch={batch_id}"))

    def _folders(self, table: str) -> list[str]:
        """List a table's folders, oldest first, excluding those superseded by compaction."""
        folders = sorted(
            self._files.matching(self._root, f"batch=*/{table}{{,{_MERGED}}}"),
            key=_parse_batch_number,
        )
        if not folders:
            raise FileNotFoundError(f"{self._root} holds no table {table}")
        compacted_indices = [
            i for i, folder in enumerate(folders) if folder.endswith(_MERGED)
        ]
        return [folders[0], *folders[max(compacted_indices, default=1) :]]

    def _read(
        self,
        table: str,
        folders: Sequence[str],
        affected_keys: AffectedKeys | None = None,
    ) -> DataFrame:
        paths = [join(self._root, folder) for folder in folders]
        if table not in self._schemas:
            self._schemas[table] = (
                self._spark.read.parquet(paths[0]).drop("_bucket").schema
            )
        schema, dfs = self._schemas[table], []
        if unbucketed_paths := [
            path for path in paths if not self._files.matching(path, "_bucket=*")
        ]:
            dfs.append(
                self._spark.read.schema(schema)
                .option("basePath", self._root)
                .parquet(*unbucketed_paths)
            )
        for folder, path in zip(folders, paths):
            if path not in unbucketed_paths:
                df = self._spark.read.schema(schema).parquet(path)
                df = (
                    df.filter(F.col("_bucket").isin(*affected_keys.buckets))
                    if affected_keys
                    else df
                )
                dfs.append(
                    df.drop("_bucket").withColumn(
                        "batch", F.lit(_parse_batch_number(folder))
                    )
                )
        return reduce(DataFrame.unionByName, dfs)


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY batch DESC)"
    )
    return df.withColumn("_age", row_number).filter("_age = 1").drop("_age", "batch")


def _parse_batch_number(folder: str) -> int:
    return int(folder.split("/")[0].removeprefix("batch="))
