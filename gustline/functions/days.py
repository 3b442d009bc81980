"""Day arithmetic between issue times (instants) and valid times (zoneless).

Issue days are UTC calendar dates computed from epoch milliseconds, so no
result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.columns import MS_PER_DAY


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant; NULL if no timestamp can hold it."""
    day = F.date_from_unix_date(F.floor(epoch_ms / F.lit(MS_PER_DAY)).try_cast("int"))
    return F.when(instant(epoch_ms).isNotNull(), day)


def instant(epoch_ms: Column) -> Column:
    """The timestamp of epoch milliseconds; NULL, not an error, if none can hold it."""
    return F.timestamp_micros(F.try_multiply(epoch_ms, F.lit(1000)))


def clock_seconds(clock: str) -> int:
    """Seconds from midnight to a clock time (``HH:MM``)."""
    hours, minutes = map(int, clock.split(":"))
    return hours * 3600 + minutes * 60


def lead_days(valid_at: Column, issue_day: Column) -> Column:
    """Whole days from the issue day to the valid hour's date."""
    return F.datediff(F.to_date(valid_at), issue_day)


def squared_error(forecast: Column, actual: Column) -> Column:
    """``(forecast - actual)^2``; NULL when either side is NULL."""
    return F.pow(forecast - actual, F.lit(2.0))


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as a zoneless timestamp.

    Built by adding microseconds to the zoneless epoch, so formatting it
    gives UTC text in any session time zone.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
