"""Activity profiles updated from the feed. All counts are exact, and no action is dropped for being processed late."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.operators.activity import (
    ACTION_FACT,
    PAIR,
    USER,
    Grain,
    fact_aggregate_exprs,
    extract_facts,
    with_derived_measures,
)
from revisit.operators.cleaning import clean_log
from revisit.operators.incremental import IncrementalProfileStore
from revisit.schema import PAIR_FEATURES, PAIR_KEYS, USER_FEATURES, schema_ddl
from revisit.sources.files import join
from revisit.sources.store import AppendTable, VersionedStore
from revisit.streaming.feed import FeedJob, Flow

MAX_LATENESS = "INTERVAL 24 HOURS"


def aggregate_running_profile(actions_df: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate activity profiles from a stream of cleaned actions that may contain duplicates.

    A single deduplication handles both redeliveries (by ``log_seq``) and distinct counts (by value
    per key). State holds one small entry per fact rather than a full set per key, so a hot key's
    state is spread across all partitions. No watermark is set, because it would drop late rows.
    """
    dedup_key = F.expr(f"IF(kind = {ACTION_FACT}, log_seq, value)")
    unique_facts_df = (
        extract_facts(actions_df, grain, "log_seq", "1L AS occurrences")
        .withColumn("identity", dedup_key)
        .dropDuplicates([*grain.keys, "kind", "identity"])
    )
    if grain.span:
        unique_facts_df = unique_facts_df.selectExpr(
            "*", "time AS first_time", "time AS last_time"
        )
    return with_derived_measures(
        unique_facts_df.groupBy(*grain.keys).agg(*fact_aggregate_exprs(grain)), grain
    )


class _RunningProfiles(FeedJob):
    """Base class for jobs that upsert each micro-batch's updated rows into the ``profiles`` table."""

    grain: Grain

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._store = VersionedStore(spark, folder)

    @abstractmethod
    def _counted(self, feed_df: DataFrame) -> DataFrame:
        """Return the cleaned actions to aggregate, including the grain's key columns."""

    def flows(self, feed_df: DataFrame) -> list[Flow]:
        return [
            Flow(
                "profiles",
                aggregate_running_profile(self._counted(feed_df), self.grain),
                self._upsert,
            )
        ]

    def result(self) -> DataFrame:
        if self._store.is_empty():
            return aggregate_running_profile(
                self._counted(self.spark.createDataFrame([], schema_ddl("log_feed"))),
                self.grain,
            )
        return self._store.current("profiles", self.grain.keys)

    def _upsert(self, updates_df: DataFrame) -> None:
        self._store.commit({"profiles": updates_df})
        self._store.compact("profiles", self.grain.keys)


class UserFeatures(_RunningProfiles):
    """Maintain each user's activity profile, with the time span measured in event time."""

    grain = replace(USER, time="event_time")

    def _counted(self, feed_df: DataFrame) -> DataFrame:
        return clean_log(feed_df)

    def result(self) -> DataFrame:
        return super().result().select("user_id", *USER_FEATURES, "r1")


class MerchantHourly(_RunningProfiles):
    """Compute action counts, distinct users and purchase-to-click ratio per merchant and event-time hour.

    Actions with no event time, or received more than a day after it, are quarantined in the
    ``set_aside`` table. This depends only on the action, not on the micro-batch that contains it.
    """

    grain = Grain(
        ("merchant_id", "hour_start"),
        {"user_count": "user_id"},
        buy_click_ratio="buy_click_ratio",
    )
    _reason = f"""CASE WHEN event_time IS NULL THEN 'no_event_time'
        WHEN received_at > event_time + {MAX_LATENESS} THEN 'too_late' END"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._set_aside = AppendTable(spark, join(folder, "set_aside"), "log_seq")

    def _counted(self, feed_df: DataFrame) -> DataFrame:
        # Avoid date_trunc, which would convert through the session time zone.
        hour_start = F.expr(
            "CAST(date(event_time) AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour(event_time)"
        )
        return clean_log(feed_df.filter(f"{self._reason} IS NULL")).withColumn(
            "hour_start", hour_start
        )

    def flows(self, feed_df: DataFrame) -> list[Flow]:
        quarantined_df = feed_df.withColumn("reason", F.expr(self._reason)).filter(
            "reason IS NOT NULL"
        )
        return [
            *super().flows(feed_df),
            Flow("set_aside", quarantined_df, self._set_aside.insert),
        ]

    def set_aside(self) -> DataFrame:
        """Return the quarantined actions, deduplicated, with the ``reason`` each was excluded."""
        return self._set_aside.read(f"{schema_ddl('log_feed')}, reason string")


class PairFeatures(FeedJob):
    """Incrementally update user-merchant features from the feed, seeded from the batch log."""

    def __init__(self, spark: SparkSession, folder: str, user_log: DataFrame):
        super().__init__(spark, folder)
        self._pairs = IncrementalProfileStore(spark, folder, PAIR, clean_log(user_log))

    def flows(self, feed_df: DataFrame) -> list[Flow]:
        return [Flow("profiles", clean_log(feed_df), self._pairs.fold_in)]

    def result(self) -> DataFrame:
        return self._pairs.current().select(
            *PAIR_KEYS, *PAIR_FEATURES, "r3", "added_rows"
        )
