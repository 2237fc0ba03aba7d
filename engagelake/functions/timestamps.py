"""Time text parsing and UTC calendar parts.

Tracker and dump times are text meant as ``yyyy-MM-dd HH:mm:ss`` in UTC. Some values
carry a fraction of one to six digits, which is dropped. Everything else (ISO ``T``
forms, bare dates, impossible calendar times, junk, empty text) reads as NULL
instead of failing the job. All calendar parts are computed from epoch seconds,
so they are the UTC parts whatever the session time zone is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagelake.functions import as_column

# The accepted shape of time text: date (year 0001 or later), space, time, optional 1-6 digit fraction.
DEFAULT_TIME_TEXT = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_timestamp(c: Column | str, pattern: str | None = None) -> Column:
    """Parse time text as a UTC timestamp, NULL when it cannot be read.

    With no ``pattern`` the strict default rule applies: the whole text must be
    ``yyyy-MM-dd HH:mm:ss`` plus an optional fraction of one to six digits, which
    is truncated to the second, and it must name a real calendar time (the
    Gregorian calendar has no year 0). A custom
    Spark datetime ``pattern`` is read as UTC too, unless it has a zone of its own.
    """
    text = as_column(c)
    if pattern is None:
        # The shape check fixes the exact layout, so Spark's own timestamp cast (much cheaper
        # than a pattern formatter) reads the first 19 characters, as UTC by the "Z" suffix; it
        # yields NULL for impossible dates and times.
        seconds = F.concat(F.substring(text, 1, 19), F.lit("Z"))
        return F.when(text.rlike(DEFAULT_TIME_TEXT), seconds.try_cast("timestamp"))
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text, pattern = F.concat(text, F.lit(" +00:00")), f"{pattern} xxx"
    return F.try_to_timestamp(text, F.lit(pattern))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    seconds = F.unix_seconds(as_column(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    seconds = F.unix_seconds(as_column(ts))
    return F.floor(F.pmod(seconds, F.lit(86400)) / F.lit(3600)).cast("int")


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def date_part_columns(ts: Column | str) -> dict[str, Column]:
    """``year``, ``month`` and ``day`` integers of a timestamp in UTC; NULL in, NULL out."""
    day = utc_date(ts)
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "day": F.dayofmonth(day).cast("int"),
    }


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week of a date."""
    d = as_column(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))
