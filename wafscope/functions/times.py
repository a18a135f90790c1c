"""Epoch-millisecond time arithmetic, independent of the session time zone.

All buckets are computed with exact integer floor division on epoch values,
so a request's second, five-minute bucket, hour and date are the same in
every session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def floor_div(value: Column, divisor: int) -> Column:
    """Integer ``floor(value / divisor)``, exact also for negative values."""
    d = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, d), d)


def epoch_seconds(ms: Column) -> Column:
    """Whole epoch seconds of an epoch-millisecond value (milliseconds cut off)."""
    return floor_div(ms, MS_PER_SECOND)


def event_time(ms: Column) -> Column:
    """Event instant cut to whole seconds."""
    return F.timestamp_seconds(epoch_seconds(ms))


def time_bucket(ms: Column, seconds: int = 300) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ms``."""
    return F.timestamp_seconds(floor_div(ms, seconds * MS_PER_SECOND) * F.lit(seconds))


def utc_hour(ms: Column) -> Column:
    """Start of the UTC hour that holds ``ms``."""
    return time_bucket(ms, 3600)


def hour_of_day(ms: Column) -> Column:
    """UTC hour of day, 0-23, as a long."""
    return F.pmod(floor_div(ms, MS_PER_HOUR), F.lit(24)).cast("long")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of ``ms``."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def partition_date(day: Column) -> Column:
    """A ``yyyy/MM/dd`` day partition read as a date; NULL if malformed."""
    return F.try_to_date(day, "yyyy/MM/dd")
