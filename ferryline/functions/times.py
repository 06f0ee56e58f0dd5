"""Arithmetic, comparison and formatting for timestamps, which are stored without a time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, lit, timestamp_add

# Named timestamp formats, as Spark datetime patterns.
TIME_FORMATS = {
    "iso": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "plain": "yyyy-MM-dd HH:mm:ss",
    "stamp": "yyyyMMdd_HHmm",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Jobs use this unless given a timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def moment(time: datetime) -> Column:
    """Convert a naive datetime to a ``TIMESTAMP_NTZ`` literal."""
    if time.tzinfo is not None:
        raise ValueError(f"stored times have no zone, but {time} has one")
    return expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def shift_timestamp(time: Column | str, unit: str, amount: Column | int) -> Column:
    """Add whole minutes, days or calendar years. Days and years preserve the time of day."""
    return timestamp_add(unit, lit(amount), time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def format_time(time: Column | str, format_name: str) -> Column:
    """Format a timestamp using one of the ``TIME_FORMATS``."""
    return date_format(time, TIME_FORMATS[format_name])


def is_later(time: str, other: str) -> Column:
    """Check whether ``time`` is strictly later than ``other``, treating null as the earliest."""
    return expr(f"{time} IS NOT NULL AND ({other} IS NULL OR {time} > {other})")
