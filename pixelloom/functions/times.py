"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp; a cast would use the session time zone."""
    day_micros = to_micros(timedelta(days=1))
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, day_micros)) / day_micros).cast("int")
    )
