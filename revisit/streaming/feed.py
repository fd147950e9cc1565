"""Streaming source for the live action feed, and the base class for jobs that consume it."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revisit.schema import schema_ddl
from revisit.sources.files import join

# Late actions must not be dropped, so streaming state is unbounded and has to be stored on disk, not on the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, and restore the session config on exit."""
    with _query_start_lock:
        original_conf = {key: spark.conf.get(key, None) for key in _ROCKSDB_SETTINGS}
        try:
            for key, value in _ROCKSDB_SETTINGS.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that are delivered to ``folder``, with the feed's declared schema."""
    # By default, the file source ignores files more than a week older than the newest one.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(schema_ddl("log_feed"))
        .options(**options)
        .parquet(str(folder))
    )


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and the function that writes each of its micro-batches."""

    name: str
    stream: DataFrame
    store: Callable[[DataFrame], None]


class FeedJob(ABC):
    """Base class for jobs that incrementally update tables in ``folder`` from the feed.

    Checkpoints are stored in the same folder. Spark replays an unfinished micro-batch
    after a restart, so every job's writes must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def flows(self, feed_df: DataFrame) -> list[Flow]:
        """Return the streams derived from the feed, each with its micro-batch writer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as '1 minute'. By default, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _use_rocksdb_state_store(feed_df.sparkSession):
            return [
                flow.stream.writeStream.foreachBatch(
                    lambda batch_df, _, write_batch=flow.store: write_batch(batch_df)
                )
                .outputMode("update")
                .trigger(**trigger)
                .start(checkpointLocation=join(self.folder, "_checkpoints", flow.name))
                for flow in self.flows(feed_df)
            ]

    def run(self, feed_df: DataFrame, trigger_interval: str | None = None) -> DataFrame:
        """Call :meth:`start`, wait for the queries to terminate, and return :meth:`result`."""
        queries = self.start(feed_df, trigger_interval)
        try:
            # Poll every query so that a failure in any of them fails the job.
            while sum(query.awaitTermination(1) for query in queries) < len(queries):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()
