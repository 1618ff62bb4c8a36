"""Event-time expressions. Event times are epoch milliseconds without a time zone, so
everything here is pure arithmetic on TIMESTAMP_NTZ / DATE and ignores the session zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``ts`` milliseconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", _c(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """The calendar date (UTC) of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ts) / MS_PER_DAY).cast("int"))


def weekday_sunday0(t: Column) -> Column:
    """Weekday of a timestamp or date, 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(t) - 1


def week_start(d: Column) -> Column:
    """The Monday starting the (Monday to Monday) week of a date."""
    return F.date_sub(d, F.weekday(d))


def calendar_columns(start_time: Column | str) -> list[Column]:
    """hour, day, ISO week, month, calendar year and Sunday-0 weekday of a TIMESTAMP_NTZ."""
    t = _c(start_time)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_sunday0(t).alias("weekday"),
    ]
