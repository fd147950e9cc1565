"""Global row numbers and running sums without a single-partition window.

Rows are range-partitioned and materialized with their partition id, so that a retried task cannot
see different ranges. Each partition is processed independently, then offset by the totals of all preceding
partitions. Partitioning on the full sort key also splits long runs of ties in its first column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.sources.workspace import materialize


def _preceding_ranges_window(*group_keys: str):
    return (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_range_values(
    df: DataFrame, range_values: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    # Small enough to broadcast: one row per shuffle partition, plus one per additional group.
    return df.join(F.broadcast(range_values), list(join_keys))


def with_row_index(
    df: DataFrame,
    order: Sequence[str | Column],
    index_column: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row index sorted by ``order``, which must have no ties.

    The index restarts for each group defined by ``group_keys``. Groups may be of any size, but must form a small
    fixed set, such as vocabulary names.
    """
    partitioned = df.repartitionByRange(*group_keys, *order).sortWithinPartitions(
        *group_keys, *order
    )
    materialized_df = materialize(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    range_stats = materialized_df.groupBy(*group_keys, "_range").agg(
        F.expr("count(*) AS _size"), F.expr("min(_serial) AS _first")
    )
    preceding_count = F.coalesce(
        F.sum("_size").over(_preceding_ranges_window(*group_keys)), F.lit(0)
    )
    offsets = range_stats.select(
        *group_keys, "_range", (preceding_count - F.col("_first")).alias("_shift")
    )
    with_offsets = _with_range_values(materialized_df, offsets, [*group_keys, "_range"])
    return with_offsets.select(
        *df.columns, F.expr("_serial + _shift").alias(index_column)
    )


def with_running_sums(
    df: DataFrame, order: Sequence[str | Column], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Add running sums, including the current row, sorted by ``order``, which must have no ties.

    ``sum_exprs`` maps each output column name to the expression to sum. A ``<name>_total`` column
    is also added, holding the sum over all rows.
    """
    materialized_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    range_totals = materialized_df.groupBy("_range").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    offsets = range_totals.select(
        "_range",
        *(
            F.coalesce(F.sum(name).over(_preceding_ranges_window()), F.lit(0)).alias(
                name
            )
            for name in sum_exprs
        ),
        *(F.expr(f"sum({name}) OVER () AS {name}_total") for name in sum_exprs),
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.col(name) + F.sum(F.expr(expr)).over(window)
        for name, expr in sum_exprs.items()
    }
    return (
        _with_range_values(materialized_df, offsets, ["_range"])
        .withColumns(running_sums)
        .drop("_range")
    )
