"""Clocks and calendars.

Three clocks meet here: the stored clock (zone-less arrival time), the report
clock (stored time plus a fixed offset, +05:30 by default) and the visitor's
own clock (text sent by the browser).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLIENT_TIME = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
_OFFSET = r"^([+-])(\d{2}):(\d{2})$"


def ntz(text: str) -> Column:
    """A zone-less timestamp literal (constant-folded, so it reaches the scan)."""
    return F.lit(text).cast("timestamp_ntz")


def parse_client_time(text: Column) -> Column:
    """Parse 'Y/n/j H:i:s' or 'Y-m-d H:i:s' text; anything else is NULL.

    Slashes are read as dashes, one- or two-digit fields are accepted and an
    impossible date such as 0000-00-00 gives NULL.
    """
    s = F.regexp_replace(text, "/", "-")
    return F.when(s.rlike(_CLIENT_TIME), s.try_cast("timestamp_ntz"))


def shift_minutes(ts: Column, minutes: int | Column) -> Column:
    """Add a number of minutes (negative allowed) to a timestamp."""
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), m)


def to_local(ts: Column, offset_minutes: int) -> Column:
    """Stored time on the report clock."""
    return shift_minutes(ts, offset_minutes)


def local_day(ts: Column, offset_minutes: int) -> Column:
    return F.to_date(to_local(ts, offset_minutes))


def local_month(ts: Column, offset_minutes: int) -> Column:
    return F.trunc(to_local(ts, offset_minutes), "month")


def week_of_month(day: Column) -> Column:
    """Week 1 is days 1-7, week 5 is day 29 to the month's end."""
    return (F.floor((F.dayofmonth(day) - 1) / 7) + 1).cast("int")


def _day_start(day: str | dt.date) -> dt.datetime:
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return dt.datetime(d.year, d.month, d.day)


def local_period_bounds(start: str | dt.date, end: str | dt.date, offset_minutes: int) -> tuple[str, str]:
    """Stored-clock half-open bounds [lo, hi) of an inclusive local date range."""
    lo = _day_start(start) - dt.timedelta(minutes=offset_minutes)
    hi = _day_start(end) + dt.timedelta(days=1) - dt.timedelta(minutes=offset_minutes)
    return lo.isoformat(sep=" "), hi.isoformat(sep=" ")


def in_local_period(ts: Column, start: str | dt.date, end: str | dt.date, offset_minutes: int) -> Column:
    """Rows whose report-clock day lies in [start, end].

    The offset is moved onto the bounds rather than the column, so the
    comparison is pushed down to the Parquet scan.
    """
    lo, hi = local_period_bounds(start, end, offset_minutes)
    return (ts >= ntz(lo)) & (ts < ntz(hi))


def in_stored_days(ts: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Rows whose stored date lies in [start, end]."""
    return in_local_period(ts, start, end, 0)


def offset_minutes(offset: Column) -> Column:
    """Signed minutes of '+HH:MM' / '-HH:MM' text; NULL for anything else."""
    sign = F.when(F.regexp_extract(offset, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.regexp_extract(offset, _OFFSET, 2).cast("int")
    mm = F.regexp_extract(offset, _OFFSET, 3).cast("int")
    return F.when(offset.rlike(_OFFSET), sign * (hh * 60 + mm))


def visitor_to_utc(ts: Column, offset: Column) -> Column:
    """Visitor-clock time minus the visitor's own UTC offset; NULL if unknown."""
    m = offset_minutes(offset)
    return F.when(m.isNotNull(), shift_minutes(ts, -m))


def calendar(spark, start: str | dt.date, end: str | dt.date, step: str = "day", name: str = "day"):
    """One row per day (or month start) of an inclusive range."""
    s = _day_start(start).date()
    e = _day_start(end).date()
    if e < s:
        raise ValueError(f"period ends before it starts: {s} > {e}")
    interval = "1 day" if step == "day" else "1 month"
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr(f"interval {interval}"))).alias(name))


def months(spark, first_month: str, last_month: str, name: str = "month"):
    """One row per month start from first_month to last_month ('YYYY-MM')."""
    return calendar(spark, f"{first_month}-01", f"{last_month}-01", step="month", name=name)
