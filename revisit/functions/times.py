"""Expressions for parsing the log's four-digit timestamp as HHmm or MMdd, and for computing durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revisit.schema import LOG_YEAR

# HHmm and MMdd formats. The leading zero is optional.
_CLOCK_TIME_PATTERN = r"^([01]?[0-9]|2[0-3])[0-5][0-9]\z"
_MONTH_DAY_PATTERN = r"^(0?[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])\z"


def parse_clock_time(column: str) -> Column:
    """Parse ``column`` as HHmm into a timezone-naive timestamp on 1900-01-01, or null if the time is invalid."""
    minutes = f"int({column}) div 100 * 60 + int({column}) % 100"
    return F.expr(
        f"IF({column} RLIKE r'{_CLOCK_TIME_PATTERN}', TIMESTAMP_NTZ '1900-01-01' + INTERVAL 1 MINUTE * ({minutes}), NULL)"
    )


def clock_time_status(column: str) -> Column:
    """Return 'ok' if :func:`parse_clock_time` can parse ``column``, 'missing' if it is null, else 'malformed'."""
    return F.expr(
        f"CASE WHEN {column} IS NULL THEN 'missing' WHEN {column} RLIKE r'{_CLOCK_TIME_PATTERN}' THEN 'ok' ELSE 'malformed' END"
    )


def parse_month_day(column: str, year: int = LOG_YEAR) -> Column:
    """Parse ``column`` as an MMdd date in ``year``, or null if the date is invalid."""
    month_start = f"make_date({year}, int({column}) div 100, 1)"
    day = f"int({column}) % 100"
    valid_date = f"IF({day} <= 28 OR {day} <= day(last_day({month_start})), {month_start} + ({day} - 1), NULL)"
    return F.expr(f"IF({column} RLIKE r'{_MONTH_DAY_PATTERN}', {valid_date}, NULL)")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, including whole days, or 0 if either is null."""
    return F.expr(
        f"coalesce(double(CAST({end} - {start} AS DECIMAL(18, 6))) / 3600, 0D)"
    )
