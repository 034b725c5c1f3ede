"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``timestampdiff``, ``date_trunc`` and ``unix_timestamp`` all convert through the session time zone, giving
incorrect results around daylight-saving transitions. These functions are independent of the time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, substring_index, trunc, weekday

# Earlier than any trip, so offsets from it are positive and truncation always rounds down.
_ORIGIN = "0001-01-01"


def timestamp_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal. A date without a time is read as midnight."""
    return lit(text).cast("timestamp_ntz")


def in_time_range(timestamp: Column, start: str, end: str) -> Column:
    """Check whether ``timestamp`` is in the half-open range ``[start, end)``."""
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def day_of(timestamp: Column) -> Column:
    return timestamp.cast("date")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than ``month_label``."""
    return trunc(day_of(timestamp), "month")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return substring_index(day_of(timestamp).cast("string"), "-", 2)


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day_of(timestamp)) + 1


def whole_seconds(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, truncated to an integer."""
    return (end - start).cast("bigint")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def elapsed_minutes(start: Column, end: Column) -> Column:
    return elapsed_seconds(start, end) / 60


def minute_index(timestamp: Column) -> Column:
    """Return the number of whole minutes from a fixed origin to ``timestamp``."""
    return floor(whole_seconds(timestamp_literal(_ORIGIN), timestamp) / 60)


def minutes_crossed(start: Column, end: Column) -> Column:
    """Return the signed number of minute boundaries between two timestamps: 10:00:59 to 10:01:01 is 1."""
    return minute_index(end) - minute_index(start)


def ends_within_a_day(start: Column, end: Column) -> Column:
    """Check for a plausible trip duration: ``end`` is after ``start`` by at most 24 hours."""
    return (end > start) & (end - start <= expr("INTERVAL 1 DAY"))
