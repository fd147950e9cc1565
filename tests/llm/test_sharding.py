"""Tests for minimax sharding against a brute-force search for the minimum shard capacity."""

import re
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revisit.llm import sharding
from revisit.llm.sharding import assign_shards, write_shards
from revisit.sources.tables import create_small_dataframe
from tests.llm.support import physical_plan, with_conflicting_columns
from tests.support import collect_sorted_rows


def run_sharding(spark, rows, num_shards):
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "grp int, id int, size long")
    )
    return assign_shards(df, num_shards, F.col("size"), F.col("grp"), F.col("id"))


def shards_needed(sizes, capacity):
    num_shards, remaining = 1, capacity
    for size in sizes:
        num_shards, remaining = (
            (num_shards, remaining - size)
            if size <= remaining
            else (num_shards + 1, capacity - size)
        )
    return num_shards


def assert_minimax(sharded_df, num_shards):
    pdf = sharded_df.toPandas().fillna(-1).sort_values(["shard", "slot"])
    pdf["size"] = pdf["size"].clip(lower=0)
    sizes = pdf.groupby("grp")["size"].sum().astype(int).tolist()
    min_capacity = next(
        size
        for size in count(max(*sizes, sum(sizes) // num_shards))
        if shards_needed(sizes, size) <= num_shards
    )
    assert pdf.groupby("shard")["size"].sum().max() == min_capacity
    assert (
        pdf.shard.between(0, num_shards - 1).all()
        and (pdf.groupby("grp").shard.nunique() == 1).all()
    )
    assert pdf.set_index(["grp", "id"]).index.is_monotonic_increasing
    assert (pdf.slot == pdf.groupby("shard").cumcount()).all()
    return pdf


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_minimizes_max_shard_size(spark, shards):
    rng = Random(shards)
    rows = [
        (rng.randrange(6000), n, int(rng.lognormvariate(5, 1))) for n in range(9000)
    ]
    shard_sizes = (
        assert_minimax(run_sharding(spark, rows, shards), shards)
        .groupby("shard")["size"]
        .sum()
    )
    assert len(shard_sizes) == shards and shard_sizes.min() > 0.9 * shard_sizes.max()


def test_sharding_is_optimal_under_tight_memory_limits(spark, monkeypatch):
    for name, value in {
        "_CELLS_PER_SHARD": 1,
        "_CELLS_PER_ZOOM": 3,
        "_ZOOM_BITS": 4,
        "_MAX_KNOWN_ENDS": 150,
    }.items():
        monkeypatch.setattr(sharding, name, value)
    rng = Random(1)
    assert_minimax(
        run_sharding(spark, [(n, n, rng.randrange(1, 30)) for n in range(800)], 5), 5
    )


def test_skewed_group_is_not_split_and_all_shards_are_used(
    spark, as_if_large, tmp_path
):
    rows = [(50, n, 10) for n in range(1000)] + [(n % 400, n, 10) for n in range(2000)]
    rows += [
        (None, 1, 5),
        (None, None, 5),
        (7, 7, None),
        (8, 8, -3),
        (9, 9, 10),
        (9, 9, 10),
    ]
    sharded_df = run_sharding(spark, rows, 10)
    assert assert_minimax(
        sharded_df, 10
    ).shard.nunique() == 10 and sharded_df.count() == len(rows)
    assert not re.search("Python|Arrow|Pandas", physical_plan(sharded_df))

    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = pq.read_table(sorted(shard_dir.glob("part-*")), columns=["slot"])[
            "slot"
        ].to_pylist()
        assert slots == list(range(len(slots)))


def test_handles_few_groups_zero_or_null_sizes_and_empty_input(spark):
    sharded_df = run_sharding(spark, [(1, 1, 3 * 2**31), (2, 2, 1)], 4)
    assert collect_sorted_rows(sharded_df, "id", "shard", "slot") == [
        (1, 0, 0),
        (2, 1, 0),
    ]
    assert collect_sorted_rows(
        run_sharding(spark, [(1, 1, 0), (2, 2, None)], 4), "shard", "slot"
    ) == [(0, 0), (0, 1)]
    assert run_sharding(spark, [], 4).isEmpty()
