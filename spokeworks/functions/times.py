"""Column expressions for timestamps without a time zone (``timestamp_ntz``).

Several built-in functions (``date_trunc``, ``timestamp_diff``, ``unix_seconds``) first convert to the
session time zone, where daylight saving time can shift values. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year/month/day-hour:minute:second, with optional zero padding. Must match the entire string.
TIME_PATTERN = (
    r"\A[1-9][0-9]{3}/[0-9]{1,2}/[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)

Hours = tuple[int, int]


def parse_timestamp(text: Column) -> Column:
    """Parse a string such as ``2024/3/5-08:07:09``, returning null for other formats or invalid timestamps."""
    normalized = F.replace(
        F.replace(text, F.lit("-"), F.lit(" ")), F.lit("/"), F.lit("-")
    )
    return F.when(text.rlike(TIME_PATTERN), normalized.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the duration in whole seconds, or null if ``end`` precedes ``start``, even by less than a second."""
    return F.when(end >= start, seconds_between(start, end))


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Return the duration in whole minutes, or null if ``end`` precedes ``start``."""
    return F.floor(elapsed_seconds(start, end) / 60)


def epoch_seconds(ts: Column) -> Column:
    """Return the whole wall-clock seconds since 0001-01-01, an epoch that keeps the result non-negative."""
    return seconds_between(F.lit("0001-01-01").cast("timestamp_ntz"), ts)


def in_hours(ts: Column, hours: Hours) -> Column:
    """Return whether the hour of day is in an inclusive range; ``(18, 23)`` covers 18:00 until midnight."""
    return F.hour(ts).between(*hours)


def truncate_to_day(ts: Column) -> Column:
    return ts.cast("date")


def truncate_to_week(ts: Column) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(truncate_to_day(ts), "week")


def truncate_to_month(ts: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(ts), "month")


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def truncate_to_hour(ts: Column) -> Column:
    return at_hour(truncate_to_day(ts), F.hour(ts))


def is_weekend(ts: Column) -> Column:
    return F.weekday(truncate_to_day(ts)) >= 5
