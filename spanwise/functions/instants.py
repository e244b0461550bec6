"""Type-preserving date and timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    lit,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

ONE_DAY = timedelta(days=1)
ZERO_DURATION = timedelta(0)
OPEN_END = date(9999, 12, 31)
TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def get_time_resolution(dtype: DataType) -> timedelta:
    """Return the resolution of a time type: a day for dates, a microsecond for timestamps."""
    return ONE_DAY if isinstance(dtype, DateType) else timedelta.resolution


def shift(instant: Column, dtype: DataType, delta: timedelta) -> Column:
    """Shift a date or timestamp by an exact duration. Dates can only be shifted by whole days."""
    if not delta:
        return instant
    if isinstance(dtype, DateType):
        if delta % ONE_DAY:
            raise ValueError(
                f"cannot move dates by {delta}, which is not a whole number of days"
            )
        return date_add(instant, delta.days)
    if isinstance(dtype, TimestampType):
        return timestamp_micros(unix_micros(instant) + delta // timedelta.resolution)
    return instant + lit(delta)


def millis_between(start: Column, end: Column) -> Column:
    """Return whole milliseconds from ``start`` to ``end``. For dates, a day is 86,400,000 ms."""
    seconds = (end - start).cast("interval day to second").cast("decimal(18,6)")
    return (seconds * 1000).cast("bigint")


def time_literal(value: date, dtype: DataType) -> Column:
    """Convert a date or datetime to a ``dtype`` literal, independent of the system time zone."""
    return lit(value.isoformat()).cast(dtype)


def day(value: date) -> Column:
    """Return a date literal."""
    return time_literal(value, DateType())


def to_ticks(instant: Column, dtype: DataType) -> Column:
    """Convert a date to days, or a timestamp to microseconds, since the Unix epoch."""
    if isinstance(dtype, DateType):
        return unix_date(instant).cast("bigint")
    if isinstance(dtype, TimestampType):
        return unix_micros(instant)
    seconds = (instant - lit("1970-01-01").cast(dtype)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_ticks(ticks: Column, dtype: DataType) -> Column:
    """Convert ticks since the Unix epoch back to ``dtype``; the inverse of ``to_ticks``."""
    if isinstance(dtype, DateType):
        return date_from_unix_date(ticks.cast("int"))
    if isinstance(dtype, TimestampType):
        return timestamp_micros(ticks)
    return timestamp_add("MICROSECOND", ticks, lit("1970-01-01").cast(dtype))
