"""Activity profiles: exact row counts, distinct counts, action counts and time spans at any grain of the log.

Each action is exploded into *facts*: one for its action type and one for each column whose distinct
values are counted. Aggregation runs in two stages: first by key and value, which distributes hot keys
across the cluster, then by key, which combines on the map side. No sets are collected in memory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.functions.numbers import safe_divide
from revisit.functions.times import hours_between
from revisit.operators.skew import compute_salts, lookup, split_hot_keys
from revisit.schema import ACTION_TYPES, CLICK, PAIR_KEYS, PURCHASE
from revisit.session import bounded_partitions

# The `kind` of the action-type fact. Distinct-count columns are numbered from 1.
ACTION_FACT = 0
# Each task holds its distinct facts in memory, where they take over ten times the shuffled size of its actions.
ACTIONS_PER_TASK = 2**19


@dataclass(frozen=True)
class Grain:
    """The grouping keys and output column names of an activity profile.

    With ``cutoffs``, measures are computed per ``cutoff`` from a log prepared by :func:`filter_before_cutoffs`.
    """

    keys: tuple[str, ...]
    distinct: Mapping[str, str]
    rows: str = "row_count"
    actions: tuple[str, ...] = tuple(f"action_{action}" for action in ACTION_TYPES)
    buy_click_ratio: str | None = None
    span: str | None = None
    time: str = "action_time"
    cutoffs: tuple[date, ...] | None = None

    @property
    def counts(self) -> tuple[str, ...]:
        """The names of all count columns."""
        return (self.rows, *self.distinct, *self.actions)

    def within(self, *keys: str) -> Grain:
        """Return a copy of this grain with ``keys`` prepended to its grouping keys."""
        return replace(self, keys=(*keys, *self.keys))


USER = Grain(
    keys=("user_id",),
    rows="u1",
    distinct={"u2": "item_id", "u3": "cat_id", "u4": "merchant_id", "u5": "brand_id"},
    span="u6",
    actions=("u7", "u8", "u9", "u10"),
    buy_click_ratio="r1",
)
MERCHANT = Grain(
    keys=("merchant_id",),
    rows="m1",
    distinct={"m2": "user_id", "m3": "item_id", "m4": "cat_id", "m5": "brand_id"},
    actions=("m6", "m7", "m8", "m9"),
    buy_click_ratio="r2",
)
PAIR = Grain(
    keys=PAIR_KEYS,
    rows="um1",
    distinct={"um2": "item_id", "um3": "cat_id", "um4": "brand_id"},
    actions=("um5", "um6", "um7", "um8"),
    span="um9",
    buy_click_ratio="r3",
)


def extract_facts(log: DataFrame, grain: Grain, *extra_columns: str) -> DataFrame:
    """Explode each action into one row per fact, with the grain's keys, ``kind``, ``value`` and ``extra_columns``."""
    values_sql = ", ".join(["bigint(action_type)", *grain.distinct.values()])
    time_exprs = [f"{grain.time} AS time"] if grain.span else []
    return log.selectExpr(
        *grain.keys,
        f"posexplode(array({values_sql})) AS (kind, value)",
        *time_exprs,
        *extra_columns,
    )


def extract_distinct_facts(log: DataFrame, grain: Grain) -> DataFrame:
    """Return distinct facts with their ``occurrences`` and, if the grain has a span, their first and last times."""
    return _aggregate_facts(extract_facts(log, grain), grain)


def _aggregate_facts(facts: DataFrame, grain: Grain) -> DataFrame:
    agg_exprs = ["count(*) AS occurrences"]
    if grain.span:
        agg_exprs += ["min(time) AS first_time", "max(time) AS last_time"]
    return facts.groupBy(*grain.keys, "kind", "value").agg(*map(F.expr, agg_exprs))


def filter_before_cutoffs(log: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Keep actions dated strictly before the latest cutoff and add ``first_cutoff``, the earliest cutoff after each."""
    day = F.col("action_day")
    first_cutoff = F.coalesce(
        *(F.when(day < cutoff, cutoff) for cutoff in sorted(cutoffs)),
        F.lit(None).cast("date"),
    )
    return log.filter(day < max(cutoffs, default=None)).withColumn(
        "first_cutoff", first_cutoff
    )


def _get_facts_at_cutoffs(facts: DataFrame, grain: Grain) -> DataFrame:
    """Return the facts as of each ``cutoff``, aggregating once before exploding to the applicable cutoffs.

    A distinct value counts from its first occurrence onwards. Action counts and times accumulate per period.
    """

    def action_only_sql(column: str) -> str:
        return f"IF(kind = {ACTION_FACT}, {column}, NULL)"

    agg_exprs = ["count(*) AS occurrences", "min(first_cutoff) AS first_cutoff"]
    if grain.span:
        agg_exprs += [
            f"min({action_only_sql('time')}) AS first_time",
            f"max({action_only_sql('time')}) AS last_time",
        ]
    period = F.expr(f"{action_only_sql('first_cutoff')} AS period")
    aggregated = facts.groupBy(*grain.keys, "kind", "value", period).agg(
        *map(F.expr, agg_exprs)
    )
    return aggregated.withColumn(
        "cutoff", F.explode(F.lit(sorted(set(grain.cutoffs))))
    ).filter("first_cutoff <= cutoff")


def fact_aggregate_exprs(grain: Grain) -> list[Column]:
    """Return expressions that aggregate a key's distinct facts into counts and first and last times."""
    is_action = f"kind = {ACTION_FACT}"
    agg_exprs = [f"sum(IF({is_action}, occurrences, 0)) AS {grain.rows}"]
    agg_exprs += [
        f"count_if(kind = {kind}) AS {name}"
        for kind, name in enumerate(grain.distinct, ACTION_FACT + 1)
    ]
    agg_exprs += [
        f"sum(IF({is_action} AND value = {action}, occurrences, 0)) AS {name}"
        for action, name in zip(ACTION_TYPES, grain.actions)
    ]
    if grain.span:
        agg_exprs += ["min(first_time) AS first_time", "max(last_time) AS last_time"]
    return [F.expr(expr) for expr in agg_exprs]


def with_derived_measures(totals: DataFrame, grain: Grain) -> DataFrame:
    """Replace the first and last times with the span in hours, and add the purchase-to-click ratio."""
    derived = {}
    if grain.span:
        derived[grain.span] = hours_between("first_time", "last_time")
    if grain.buy_click_ratio:
        derived[grain.buy_click_ratio] = safe_divide(
            grain.actions[PURCHASE], grain.actions[CLICK]
        )
    return totals.withColumns(derived).drop("first_time", "last_time")


def estimate_profile_tasks(log: DataFrame) -> int:
    """Estimate the number of tasks needed to keep per-task memory bounded as the log grows."""
    return max(1, math.ceil(log.count() / ACTIONS_PER_TASK))


def _estimate_shuffle_partitions(log: DataFrame) -> int | None:
    """Return the shuffle partition count for a large log, or ``None`` if it is small enough to let Spark decide."""
    return bounded_partitions(log.sparkSession, estimate_profile_tasks(log))


def user_routes(log: DataFrame) -> list[DataFrame]:
    """Split the log into regular users, repartitioned by ``user_id``, and hot users, if any.

    A user's rows are scattered across the input, so map-side aggregation would barely reduce their
    facts. One shuffle by user is several times cheaper and is reused by every grain keyed by ``user_id``.
    Hot users are excluded from that shuffle, and their facts are distributed by value as usual.
    """
    regular, hot = split_hot_keys(log, "user_id")
    num_partitions = _estimate_shuffle_partitions(log)
    by_user = (
        regular.repartition(num_partitions, "user_id")
        if num_partitions
        else regular.repartition("user_id")
    )
    return [by_user] if hot is None else [by_user, hot]


def partition_facts(
    log: DataFrame, grain: Grain, *extra_columns: str
) -> list[DataFrame]:
    """Return the output of :func:`extract_facts` as disjoint splits, so that no task holds many of a key's users.

    Users rarely repeat within a key and input partition, so map-side aggregation needs memory proportional to
    the partition size. For large logs, user facts are shuffled directly to bounded partitions, except for hot users.
    """
    distinct_columns = list(grain.distinct.values())
    if "user_id" not in distinct_columns or not (
        num_partitions := _estimate_shuffle_partitions(log)
    ):
        return [extract_facts(log, grain, *extra_columns)]
    is_user = F.col("kind") == ACTION_FACT + 1 + distinct_columns.index("user_id")
    splits = (split for split in split_hot_keys(log, "user_id") if split is not None)
    regular, *hot = (
        extract_facts(split, grain, *extra_columns).filter(is_user) for split in splits
    )
    return [
        regular.repartition(num_partitions, *grain.keys, "value"),
        *hot,
        extract_facts(log, grain, *extra_columns).filter(~is_user),
    ]


def build_activity_profile(log: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate a cleaned log into one row of measures per key of ``grain``."""
    if grain.cutoffs is None:
        keys = grain.keys
        fact_splits = [
            _aggregate_facts(split, grain) for split in partition_facts(log, grain)
        ]
    else:
        keys = ("cutoff", *grain.keys)
        fact_splits = [
            _get_facts_at_cutoffs(split, grain)
            for split in partition_facts(log, grain, "first_cutoff")
        ]
    return with_derived_measures(
        reduce(DataFrame.unionByName, fact_splits)
        .groupBy(*keys)
        .agg(*fact_aggregate_exprs(grain)),
        grain,
    )


def build_user_and_pair_profiles(
    log: DataFrame, user_grain: Grain, pair_grain: Grain, candidates: DataFrame
) -> list[DataFrame]:
    """Build profiles as in :func:`build_shopper_profiles`, for all users but only the pairs in ``candidates``."""
    by_user, *hot = user_routes(log.filter("user_id IS NOT NULL"))
    candidate_pairs = candidates.selectExpr(
        "user_id AS wanted_user", "merchant_id AS wanted_merchant"
    ).distinct()
    # A plain equality would make merchant_id a join key and shuffle the log again.
    join_condition = "user_id = wanted_user AND (merchant_id ^ wanted_merchant) <=> 0"
    pair_splits = [by_user.join(candidate_pairs, F.expr(join_condition))]
    for split in hot:
        pair_splits.append(
            lookup(
                split,
                candidate_pairs.toDF(*PAIR_KEYS),
                PAIR_KEYS,
                "left_semi",
                compute_salts(split, PAIR_KEYS),
            )
        )
    return [
        _build_profile_from_splits([by_user, *hot], user_grain),
        _build_profile_from_splits(pair_splits, pair_grain),
    ]


def _build_profile_from_splits(splits: Sequence[DataFrame], grain: Grain) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (build_activity_profile(split, grain) for split in splits),
    )


def build_shopper_profiles(log: DataFrame, *grains: Grain) -> list[DataFrame]:
    """Run :func:`build_activity_profile` for grains keyed by ``user_id``, reusing one shuffle of the log."""
    splits = user_routes(log)
    return [_build_profile_from_splits(splits, grain) for grain in grains]
