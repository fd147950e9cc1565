"""Persisted activity profiles with exact incremental updates."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.operators.activity import (
    ACTION_FACT,
    Grain,
    extract_distinct_facts,
    fact_aggregate_exprs,
    estimate_profile_tasks,
    user_routes,
    with_derived_measures,
)
from revisit.operators.skew import split_hot_keys
from revisit.sources.store import (
    VersionedStore,
    AffectedKeys,
    repartition_by_bucket,
    deduplicate_against_stored,
)
from revisit.sources.workspace import materialized

_PART = "_part"


class IncrementalProfileStore:
    """The activity profile of one grain, seeded from the batch log and updated from incremental deliveries.

    Three tables are committed together. ``profiles`` holds each key's running totals, ``members`` the
    distinct values already counted for each key, and ``counted`` the delivered actions already processed.
    An update shuffles only data related to the incoming actions, and reads only the parts of the stored tables
    that contain the affected keys.
    """

    def __init__(self, spark: SparkSession, folder: str, grain: Grain, log: DataFrame):
        """Open the store in ``folder``, seeding it from the cleaned batch ``log`` if it is empty."""
        self._store = VersionedStore(
            spark,
            folder,
            {"profiles": grain.keys[0], "members": grain.keys[0], "counted": "log_seq"},
        )
        self._grain = grain
        self._log = log
        self._member_columns = [*grain.keys, "kind", "value"]
        if self._store.is_empty():
            self._seed()

    def current(self) -> DataFrame:
        """Return the current measures per key, with the number of actions from deliveries in ``added_rows``."""
        return with_derived_measures(
            self._store.current("profiles", self._grain.keys), self._grain
        )

    def fold_in(self, actions: DataFrame, delivery: Column | None = None) -> None:
        """Merge cleaned ``actions`` into the profiles. Idempotent: previously seen ``log_seq`` values are skipped.

        Each value of ``delivery``, such as a date, is committed separately and in order, with the
        profiles as of that delivery. A backlog of deliveries shares one lookup against the stored tables.
        """
        deduplicated = deduplicate_against_stored(
            actions, "log_seq", self._log, self._store.rows("counted")
        )
        with materialized(
            deduplicated.withColumn(
                "delivery", F.lit(0) if delivery is None else delivery
            )
        ) as new_actions:
            if new_actions.isEmpty():
                return
            affected_keys = AffectedKeys.by(new_actions, self._grain.keys[0])
            with materialized(
                self._uncounted(
                    extract_distinct_facts(new_actions, self._grain.within("delivery")),
                    affected_keys,
                )
            ) as new_facts:
                tables = {
                    "profiles": self._profiles_after(new_facts, affected_keys),
                    "members": new_facts.filter(f"kind != {ACTION_FACT}").select(
                        "delivery", *self._member_columns
                    ),
                    "counted": new_actions.select("delivery", "log_seq"),
                }
                self._store.commit_each(tables, "delivery")
        self._store.compact("profiles", self._grain.keys)
        self._store.compact("members")
        self._store.compact("counted")

    def _seed(self) -> None:
        grain = self._grain
        if grain.keys[0] != "user_id":
            splits = user_routes(self._log) if "user_id" in grain.keys else [self._log]
            with materialized(
                reduce(
                    DataFrame.unionByName,
                    (extract_distinct_facts(split, grain) for split in splits),
                )
            ) as facts:
                self._store.commit(self._first_tables(facts, grain))
            return
        # Each task aggregates and writes users from one hash bucket, which avoids shuffling or materializing facts.
        regular, hot = split_hot_keys(self._log, "user_id")
        by_user = repartition_by_bucket(
            regular, "user_id", estimate_profile_tasks(self._log), _PART
        )
        partition_grain = grain.within(_PART)
        tables = self._first_tables(
            extract_distinct_facts(by_user, partition_grain), partition_grain
        )
        if hot is not None:
            hot_tables = self._first_tables(extract_distinct_facts(hot, grain), grain)
            tables = {
                name: df.unionByName(hot_tables[name]) for name, df in tables.items()
            }
        self._store.commit(tables, dealt=True)

    def _first_tables(self, facts: DataFrame, grain: Grain) -> dict[str, DataFrame]:
        return {
            "profiles": facts.groupBy(*grain.keys)
            .agg(*fact_aggregate_exprs(grain), F.expr("0L AS added_rows"))
            .drop(_PART),
            "members": facts.filter(f"kind != {ACTION_FACT}").select(
                *self._member_columns
            ),
            "counted": self._log.select("log_seq").filter("false"),
        }

    def _profiles_after(
        self, new_facts: DataFrame, affected_keys: AffectedKeys
    ) -> DataFrame:
        """Compute each affected key's running totals after each delivery, starting from its stored totals."""
        grain, keys = self._grain, self._grain.keys
        deltas = (
            new_facts.groupBy("delivery", *keys)
            .agg(*fact_aggregate_exprs(grain))
            .withColumn("added_rows", F.col(grain.rows))
        )
        window_sql = (
            f"OVER (PARTITION BY {', '.join(keys)} ORDER BY delivery NULLS FIRST)"
        )
        agg_funcs = dict.fromkeys([*grain.counts, "added_rows"], "sum")
        if grain.span:
            agg_funcs.update(first_time="min", last_time="max")
        return (
            self._store.current("profiles", keys, among=affected_keys)
            .unionByName(deltas, allowMissingColumns=True)
            .withColumns(
                {
                    name: F.expr(f"{agg_func}({name}) {window_sql}")
                    for name, agg_func in agg_funcs.items()
                }
            )
            .filter("delivery IS NOT NULL")
        )

    def _uncounted(self, facts: DataFrame, affected_keys: AffectedKeys) -> DataFrame:
        """Return all action facts, plus each distinct value not yet stored, assigned to its earliest delivery."""
        members = facts.filter(f"kind != {ACTION_FACT}")
        # Filter the large stored table first so that both sides of the anti-join are small.
        existing_members = replace(affected_keys, rows=members).matching(
            self._store.rows("members", affected_keys), self._member_columns
        )
        new_members = members.groupBy(*self._member_columns).agg(
            F.expr("min(delivery) AS delivery")
        )
        new_members = new_members.join(
            existing_members, self._member_columns, "left_anti"
        )
        return facts.filter(f"kind = {ACTION_FACT}").unionByName(
            new_members, allowMissingColumns=True
        )
