"""Calendar expressions over epoch seconds.

Event times are BIGINT epoch seconds. Every expression here is independent of
the session time zone: UTC calendars are computed on dates or on
TIMESTAMP_NTZ values, and a named zone is applied explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.columns import as_column

# Epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC, the
# range of times whose calendar year is representable.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

SECONDS_PER_DAY = 86400


def in_calendar_range(ts: Column | str) -> Column:
    """True when ``ts`` is non-null and falls in UTC years 1 to 9999."""
    c = as_column(ts)
    return c.isNotNull() & c.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an epoch second (null outside years 1..9999)."""
    c = as_column(ts)
    days = F.floor(c / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(in_calendar_range(c), F.date_from_unix_date(days))


def utc_year(ts: Column | str) -> Column:
    """The UTC calendar year of an epoch second (null outside years 1..9999)."""
    return F.year(utc_day(ts))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of an epoch second."""
    return F.trunc(utc_day(ts), "month")


def wall_clock(ts: Column | str, tz: str = "UTC") -> Column:
    """Local wall-clock time of an epoch second in ``tz`` as TIMESTAMP_NTZ."""
    c = as_column(ts)
    utc = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ntz = F.timestamp_add("SECOND", c, utc)
    if tz.upper() == "UTC":
        return F.when(in_calendar_range(c), ntz)
    return F.when(
        in_calendar_range(c), F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz)
    )


def event_year(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar year of an event in ``tz`` (daylight saving applied), proleptic
    Gregorian. Null for times outside UTC years 1 to 9999."""
    if tz.upper() == "UTC":
        return utc_year(ts)
    return F.year(wall_clock(ts, tz))
