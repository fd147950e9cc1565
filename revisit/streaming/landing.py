"""Ingest the feed into a landing table with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.operators.cleaning import clean_log
from revisit.schema import schema_ddl
from revisit.sources.files import join
from revisit.sources.store import AppendTable
from revisit.streaming.feed import FeedJob, Flow

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"


def _to_landing_rows(feed_df: DataFrame) -> DataFrame:
    id_columns = ["log_seq", "user_id", "item_id", "cat_id", "merchant_id", "brand_id"]
    return clean_log(feed_df).selectExpr(
        *id_columns,
        "time_stamp",
        "action_type",
        "event_time",
        "received_at",
        "date(coalesce(event_time, received_at)) AS action_day",
        f"coalesce(received_at > event_time + {LATE_ARRIVAL_THRESHOLD}, false) AS is_late",
    )


class LogLanding(FeedJob):
    """Write each action exactly once to the ``actions`` table, partitioned by day, and flag late arrivals.

    Rows are deduplicated against the target table, so no streaming state accumulates
    and there is no watermark after which duplicates would go undetected.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = AppendTable(
            spark, join(folder, "actions"), "log_seq", partition_by=["action_day"]
        )

    def flows(self, feed_df: DataFrame) -> list[Flow]:
        return [Flow("actions", _to_landing_rows(feed_df), self._land)]

    def result(self) -> DataFrame:
        empty_df = _to_landing_rows(
            self.spark.createDataFrame([], schema_ddl("log_feed"))
        )
        return self._table.read(empty_df.schema).select(*empty_df.columns)

    def _land(self, actions_df: DataFrame) -> None:
        # Rebalancing writes one file for a low-volume day while splitting a peak sales day across many tasks.
        self._table.append(
            self._table.missing(actions_df).hint("rebalance", "action_day")
        )
