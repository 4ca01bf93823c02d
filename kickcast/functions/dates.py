"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Seasons start on 1 July, encoded as the mmdd part of a date key.
SEASON_START = 701


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` as a UTC datetime."""
    return datetime.combine(day, time(), UTC)


def from_unix_micros(microseconds: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime.

    Collecting a timestamp column directly would return it in the process's local time zone.
    """
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=microseconds)


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def to_date_key(day: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(day).cast("long") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def from_date_key(key: str = "date_key") -> Column:
    """Convert the yyyymmdd integer in column ``key`` to a date."""
    return F.expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def season_of(key: str = "date_key") -> Column:
    """Return the season's start year for the yyyymmdd integer in column ``key``."""
    return F.expr(f"({key} - {SEASON_START}) div 10000").cast("int")


def current_season(day: date) -> int:
    return (date_key_of(day) - SEASON_START) // 10_000


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def monday_of(day: date) -> date:
    return day - timedelta(days=day.weekday())


def date_key_of(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def kicks_off_between(start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter on ``date_time`` that supports Parquet pushdown."""
    start = F.lit(start_date.isoformat()).cast("timestamp_ntz")
    end = F.lit((end_date + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (F.col("date_time") >= start) & (F.col("date_time") < end)
