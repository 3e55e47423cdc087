"""Arithmetic on timestamp_ntz values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
_EPOCH = datetime(1970, 1, 1)


def naive_utc(moment: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive inputs are assumed to be UTC."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp_ntz literal in UTC."""
    return F.lit(naive_utc(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to timestamp_ntz in UTC."""
    return instant(_EPOCH) + F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(moment: Column) -> Column:
    """Return the exact number of microseconds since the Unix epoch."""
    seconds = (moment - instant(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return (end - start).cast("decimal(18,6)").cast("double") / 86_400


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(column).cast("date")


def week_start(column: str) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(column), "month")


def format_to_minute(moment: Column) -> Column:
    """Format a timestamp to minute precision, e.g. 2024-03-09 17:05.

    Avoids date_format, which would shift times that fall in a daylight saving time gap.
    """
    return F.substring_index(moment.cast("string"), ":", 2)
