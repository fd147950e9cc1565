"""Clean the raw activity log for feature computation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.functions.times import parse_month_day, clock_time_status, parse_clock_time
from revisit.schema import UNKNOWN_BRAND, InputError

logger = logging.getLogger(__name__)


def clean_log(log: DataFrame) -> DataFrame:
    """Rename ``seller_id`` to ``merchant_id``, fill missing brands with the default, and parse the timestamp.

    The default brand is filled in here so that downstream brand counts include it. The timestamp is parsed both
    as a clock time (``action_time``, ``time_status``) and as a date (``action_day``); Spark prunes
    whichever columns a job does not use.
    """
    return log.withColumnRenamed("seller_id", "merchant_id").withColumns(
        {
            "brand_id": F.expr(f"coalesce(brand_id, {UNKNOWN_BRAND})"),
            "action_time": parse_clock_time("time_stamp"),
            "time_status": clock_time_status("time_stamp"),
            "action_day": parse_month_day("time_stamp"),
        }
    )


def report_malformed_times(log: DataFrame, strict: bool = False) -> int:
    """Count timestamps that are present but not valid clock times. If any exist, warn, or raise when ``strict``."""
    malformed = log.filter(clock_time_status("time_stamp") == "malformed")
    count, example = malformed.agg(F.count("*"), F.max("time_stamp")).first()
    if count:
        message = f"user_log has {count} malformed time stamp(s), such as {example!r}"
        if strict:
            raise InputError(message)
        logger.warning("%s; their rows count, but not towards time spans", message)
    return count
