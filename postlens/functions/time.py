"""Post time parsing and account activity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted time form, e.g. `Sun Mar 01 06:33:35 +0000 2020`: weekday and
# month abbreviations in English, two-digit day, 24-hour time, offset +0000, year.
POST_TIME_SHAPE = (
    "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    "[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\+0000 [0-9]{4}$"
)
# Spark 4 rejects the weekday letter when parsing, so the weekday is cut off first.
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_post_time(c: Column | str) -> Column:
    """Timestamp of a post or account time string; null for any other form, never an error.

    The offset is parsed, so the instant is right whatever the session time zone.
    """
    c = _col(c)
    return F.when(
        c.rlike(POST_TIME_SHAPE),
        F.try_to_timestamp(F.substring(c, 5, 100), F.lit(POST_TIME_FORMAT)),
    )


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date, independent of the session zone."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(utc_day(ts).cast("int"))


def days_between(start_ts: Column, end_ts: Column) -> Column:
    """Calendar days from the UTC date of ``start_ts`` to that of ``end_ts`` (can be negative)."""
    return (utc_day(end_ts) - utc_day(start_ts)).cast("int")


def minute_text(created_at: Column | str) -> Column:
    """Characters 12-16 of the raw time string (`HH:mm` in the usual form)."""
    return F.substring(_col(created_at), 12, 5)


def hour_fraction(created_at: Column | str) -> Column:
    """Hour plus minute / 60 from characters 12-13 and 15-16; null when not integers."""
    c = _col(created_at)
    hh = F.substring(c, 12, 2).try_cast("int")
    mm = F.substring(c, 15, 2).try_cast("int")
    return hh + mm / F.lit(60.0)
