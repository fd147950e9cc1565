"""Entry points for running the streaming jobs on a directory of incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.schema import InputError
from revisit.sources.tables import read_table
from revisit.streaming.feed import FeedJob, read_feed
from revisit.streaming.histories import LatestHistories
from revisit.streaming.landing import LogLanding
from revisit.streaming.profiles import MerchantHourly, PairFeatures, UserFeatures
from revisit.streaming.scoring import PurchaseScores

# Maps each streaming job name to its class and the batch tables that initialize it.
FEED_JOBS = {
    "log_landing": (LogLanding, ()),
    "user_features": (UserFeatures, ()),
    "merchant_hourly": (MerchantHourly, ()),
    "pair_features": (PairFeatures, ("user_log",)),
    "histories": (LatestHistories, ("user_log",)),
    "purchase_scores": (
        PurchaseScores,
        ("user_log", "user_info", "aux_labels", "tree_model"),
    ),
}


def open_feed_job(
    spark: SparkSession, name: str, output_dir: str, data_dir: str | None = None
) -> FeedJob:
    """Create the streaming job ``name`` on the tables in ``output_dir``, seeding new tables from ``data_dir``."""
    if name not in FEED_JOBS:
        raise InputError(
            f"unknown streaming job {name!r}; choose from {', '.join(FEED_JOBS)}"
        )
    job_class, required_tables = FEED_JOBS[name]
    if required_tables and not data_dir:
        raise InputError(
            f"the streaming job {name} needs a data folder with {', '.join(required_tables)}"
        )
    return job_class(
        spark,
        output_dir,
        *(read_table(spark, data_dir, table) for table in required_tables),
    )


def follow_feed(
    spark: SparkSession,
    name: str,
    feed_dir: str,
    output_dir: str,
    data_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Run a streaming job on the Parquet files arriving in a directory, resuming from its last checkpoint.

    ``name`` is log_landing, user_features, merchant_hourly, pair_features, histories or
    purchase_scores. The job stops after processing all available files, unless ``every`` sets a
    trigger interval such as '1 minute'.
    """
    return open_feed_job(spark, name, output_dir, data_dir).run(
        read_feed(spark, feed_dir, files_per_batch), every
    )
