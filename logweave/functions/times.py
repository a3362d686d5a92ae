"""Minute-resolution log times.

Log times are written ``yyyy-MM-dd HH:mm``, but writers are sloppy: fields may
be unpadded (``2026-3-5 9:04``) and seconds may follow the minute.  Parsing
takes the five leading numbers and ignores the rest.  Strict parsing rejects
impossible dates and times; lenient parsing rolls them over the way a lenient
calendar does (February 30 becomes March 2, month 13 the next January).

All values are ``timestamp_ntz``: log times carry no zone, and keeping them
zone-free means no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# year-month-day hour:minute at the start of the text, numbers of any width.
LOG_TIME_PATTERN = "^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)"


def _part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, LOG_TIME_PATTERN, group).try_cast("int")


def parse_log_time(text: Column, lenient: bool = False) -> Column:
    """timestamp_ntz of a log time text, or null when it cannot be read."""
    year, month, day, hour, minute = (_part(text, i) for i in range(1, 6))
    matched = text.rlike(LOG_TIME_PATTERN)
    if not lenient:
        value = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    else:
        start = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        offset = F.try_make_interval(
            F.lit(0), month - 1, F.lit(0), day - 1, hour, minute, F.lit(0).cast("decimal(18,6)")
        )
        value = F.try_add(start, offset)
    return F.when(matched, value).cast("timestamp_ntz")


def normalize_log_times(df: DataFrame, columns: list[str], lenient: bool = False) -> DataFrame:
    """Replace each text column in ``columns`` by its parsed timestamp_ntz.

    Unreadable text becomes null; see :func:`parse_log_time`.
    """
    return df.withColumns({c: parse_log_time(F.col(c), lenient) for c in columns})


def format_minute(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` text of a timestamp_ntz.

    Taken from the canonical string form rather than ``date_format`` so the
    value is never converted through the session time zone.
    """
    return F.substring(ts.cast("string"), 1, 16)


def time_bin(ts: Column, hours: int = 1) -> Column:
    """Monotone bucket number of width ``hours``, computed without time zones."""
    day = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.floor((day * 24 + F.hour(ts)) / F.lit(hours)).cast("bigint")


def start_of_hour(ts: Column) -> Column:
    """The full hour at or before a timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from one timestamp_ntz to another, with microseconds."""
    return (end - start).cast("interval second").cast("decimal(20,6)")
