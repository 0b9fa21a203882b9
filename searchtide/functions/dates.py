"""Date and time expressions. Only the load timestamp depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    dayofweek,
    floor,
    lit,
    make_date,
    month,
    when,
)

DateLike = dt.date | str

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for anything else.

    A plain cast would also accept ``2026``, ``2026-1-5`` and dates with trailing text.
    """
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(date)


def month_number(date: Column) -> Column:
    """Return the month of the year, from 1 (January) to 12 (December)."""
    return month(date)


def load_timestamp(loaded_at: dt.datetime | None = None) -> Column:
    """Return one timestamp for all rows of a write: ``loaded_at``, or the write's start time."""
    return current_timestamp() if loaded_at is None else lit(loaded_at)


def date_bound(day: DateLike) -> Column:
    """Return a date filter bound as a literal that supports predicate pushdown."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return make_date(lit(day.year), lit(day.month), lit(day.day))


def start_of_day(date: Column) -> Column:
    """Return midnight on the given date, for comparison with stored timestamps."""
    return date.cast("timestamp_ntz")


def time_bucket(timestamp: Column, length: dt.timedelta) -> Column:
    """Return the index of the fixed-length time bucket that contains a ``timestamp_ntz``."""
    seconds = (timestamp - lit("0001-01-01").cast("timestamp_ntz")).cast("bigint")
    return floor(seconds / length.total_seconds())
