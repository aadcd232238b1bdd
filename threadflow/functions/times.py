"""Epoch conversions and calendar periods in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
END_OF_YEAR_9999 = 253_402_300_800


def is_valid_epoch(epoch: Column) -> Column:
    """Check whether epoch seconds fall within the years 1970 to 9999; null for a null epoch."""
    return (epoch >= 0) & (epoch < END_OF_YEAR_9999)


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds to a whole-second timestamp; null if out of range (e.g. millis)."""
    return when(is_valid_epoch(epoch), timestamp_seconds(floor(epoch)))


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its period of length ``seconds``."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
