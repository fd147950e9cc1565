"""Partition an ordered table into shards, minimizing the largest shard without splitting any group.

Spark computes a running sum of row sizes and stores each group's end offset. A binary search then finds
the minimum shard capacity at which greedy packing of whole groups fits all rows.
The packing does not need every offset. It uses a coarse grid of offsets and queries Spark to refine it only
where the result is ambiguous, so driver memory scales with the number of shards rather than rows.
Rows are processed only by DataFrame operations.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.operators.ordering import with_running_sums
from revisit.sources.tables import write_table
from revisit.sources.workspace import materialize

_CELLS_PER_SHARD = 64
_MAX_FIRST_CELLS = 1 << 17
# Maximum number of cells split per refinement, each into 2 ** _ZOOM_BITS subcells.
_CELLS_PER_ZOOM = 512
_ZOOM_BITS = 7
_MAX_KNOWN_ENDS = 1 << 20


class _GroupBoundaryGrid:
    """Sparse index of group end offsets that stores the first and last offset in each grid cell."""

    def __init__(self, ends: DataFrame, total: int, num_shards: int):
        self._ends = ends
        self.total = total
        self.known = [0]
        # Maps each known offset that is followed by uncollected offsets to the log2 of its cell width.
        self._open: dict[int, int] = {}
        num_cells = min(num_shards * _CELLS_PER_SHARD, _MAX_FIRST_CELLS)
        self._learn(F.lit((total // num_cells).bit_length()))
        self._coarse = self.known, dict(self._open)

    def _learn(self, bits: Column) -> None:
        ends = self._ends.withColumn("bits", bits).filter("bits IS NOT NULL")
        cells = ends.groupBy("bits", F.expr("shiftright(end, bits)")).agg(
            F.min("end"), F.max("end"), F.count("*")
        )
        known = set(self.known)
        for width_bits, _, first, last, count in cells.collect():
            known.update((first, last))
            if count > 2:
                self._open[first] = width_bits
        self.known = sorted(known)

    def walk(
        self, start: int, capacity: int, steps: int, optimistic: bool
    ) -> list[int]:
        """Return lower or upper bounds on the greedy shard boundaries after ``start``.

        Using only known offsets gives lower bounds. If ``optimistic`` is set, a group is assumed to end
        wherever an uncollected offset could be, which gives upper bounds.
        """
        boundaries = []
        for _ in range(steps):
            end = self.known[bisect_right(self.known, start + capacity) - 1]
            start = start + capacity if optimistic and end in self._open else end
            boundaries.append(start)
        return boundaries

    def _open_cells(self, offset_ranges: Iterable[tuple[int, int]]) -> Iterator[int]:
        stop = 0
        for low, high in offset_ranges:
            start, stop = max(stop, bisect_left(self.known, low)), bisect_right(
                self.known, high
            )
            yield from (end for end in self.known[start:stop] if end in self._open)

    def zoom(self, offset_ranges: Iterable[tuple[int, int]]) -> None:
        """Refine the first cells with uncollected offsets in ``offset_ranges``, which must be in ascending order."""
        cells_by_bits = defaultdict(list)
        for end in list(islice(self._open_cells(offset_ranges), _CELLS_PER_ZOOM)):
            bits = self._open.pop(end)
            cells_by_bits[bits].append(f"{end >> bits}L")
        cases = (
            f"WHEN shiftright(end, {bits}) IN ({', '.join(cell_ids)}) THEN {max(bits - _ZOOM_BITS, 0)}"
            for bits, cell_ids in cells_by_bits.items()
        )
        self._learn(F.expr(f"CASE {' '.join(cases)} END"))

    def forget_if_full(self) -> None:
        if len(self.known) > _MAX_KNOWN_ENDS:
            self.known, self._open = self._coarse[0], dict(self._coarse[1])


def _find_greedy_boundaries(
    grid: _GroupBoundaryGrid, capacity: int, num_shards: int
) -> list[int] | None:
    """Return end offsets that fit all groups into shards of at most ``capacity``, or None if that is infeasible."""
    boundaries = [0]
    while True:
        lower, upper = (
            grid.walk(
                boundaries[-1], capacity, num_shards + 1 - len(boundaries), optimistic
            )
            for optimistic in (False, True)
        )
        if upper[-1] < grid.total:
            return None
        if lower[-1] == grid.total:
            return boundaries[1:] + lower
        num_resolved = next(
            step for step, (low, high) in enumerate(zip(lower, upper)) if low != high
        )
        if num_resolved:
            boundaries += lower[:num_resolved]
            grid.forget_if_full()
        grid.zoom(zip(lower[num_resolved:], upper[num_resolved:]))


def _rebalance_boundaries(ends: list[int], capacity: int, num_shards: int) -> list[int]:
    """Choose boundaries from ``ends`` that balance shard sizes without exceeding ``capacity``.

    Greedy packing alone leaves the spare capacity in the last shards.
    """
    earliest = [ends[-1]]
    for _ in range(num_shards - 1):
        earliest.append(ends[bisect_left(ends, earliest[-1] - capacity)])
    boundaries = [0]
    for remaining in range(num_shards, 0, -1):
        target = boundaries[-1] + (ends[-1] - boundaries[-1]) // remaining
        last = bisect_right(ends, boundaries[-1] + capacity) - 1
        first = min(
            last, bisect_left(ends, max(earliest[remaining - 1], boundaries[-1] + 1))
        )
        target_idx = bisect_left(ends, target, first, last)
        boundaries.append(
            min(
                ends[max(target_idx - 1, first) : target_idx + 1],
                key=lambda end: abs(end - target),
            )
        )
    return boundaries[1:]


def _find_minimax_boundaries(groups: DataFrame, num_shards: int) -> list[int]:
    """Return the shard end offsets that minimize the largest shard, given each group's ``end`` and ``size``."""
    total, max_group_size = (
        value or 0 for value in groups.agg(F.max("end"), F.max("size")).first()
    )
    grid = _GroupBoundaryGrid(
        groups.filter("size > 0").select("end"), total, num_shards
    )
    mean = -(-total // num_shards)
    capacities = range(max(mean, max_group_size), mean + max_group_size + 1)
    min_capacity = capacities[
        bisect_left(
            capacities,
            True,
            key=lambda size: bool(_find_greedy_boundaries(grid, size, num_shards)),
        )
    ]
    greedy_boundaries = _find_greedy_boundaries(grid, min_capacity, num_shards)
    return _rebalance_boundaries(
        sorted({*grid.known, *greedy_boundaries}), min_capacity, num_shards
    )


def _bigint_array_sql(values: Sequence[int]) -> str:
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<bigint>)"


def assign_shards(
    rows: DataFrame, num_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add or replace the zero-based columns ``shard`` and ``slot`` (the row's position within its shard).

    Rows are sorted by ``group`` and then ``order``, and each shard is a contiguous range of whole groups.
    The split minimizes the largest shard by total ``size``; that shard exceeds the mean by less than the
    largest group. Grouping by a text digest co-locates duplicates and orders the groups pseudo-randomly.

    Nulls in ``group`` form one group, and nulls sort first. Null or negative sizes count as 0. Tied and duplicate
    rows get consecutive slots. Rows are numbered in parallel regardless of group size. Some shards stay empty if
    there are fewer groups than shards or one group is larger than several shards. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_size = F.greatest(size.cast("long"), F.lit(0))
    keyed = rows.select(
        F.struct("*").alias("row"),
        group.alias("grp"),
        order.alias("ord"),
        row_size.alias("size"),
    )
    with_offsets = with_running_sums(
        materialize(keyed), ["grp", "ord", "size"], {"end": "size", "serial": "1L"}
    )
    groups = with_offsets.groupBy("grp").agg(
        *map(F.expr, ("max(end) end", "max(serial) serial", "sum(size) size"))
    )
    groups = materialize(groups.drop("grp"))

    boundaries = _find_minimax_boundaries(groups, num_shards)
    boundary_groups = groups.filter(
        f"end IN ({', '.join(f'{boundary}L' for boundary in boundaries)})"
    )
    last_row_numbers = dict(boundary_groups.groupBy("end").max("serial").collect())
    row_offsets = _bigint_array_sql(
        [0, *(last_row_numbers.get(boundary, 0) for boundary in boundaries[:-1])]
    )
    # Binary search for the last shard that starts before the row.
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(num_shards.bit_length()))
    )
    shard_sql = f"aggregate(array({strides}), 0, (at, step) -> if(get({row_offsets}, at + step) < serial, at + step, at))"
    sharded = with_offsets.withColumn("shard", F.expr(shard_sql))
    slot = F.expr(f"serial - 1 - get({row_offsets}, shard)")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(rows: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` as a new Parquet table, partitioned by shard and sorted by slot."""
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(ordered, path, ["shard"])
