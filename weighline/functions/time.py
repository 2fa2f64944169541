"""Time handling for reports that run "as of" an instant of plant-local time.

All timestamps are ``TIMESTAMP_NTZ`` (local plant time without zone). Report
bounds are computed once on the driver from the run instant and enter the plan
as literals, so Spark folds them and pushes them into the Parquet scan; where
the table is landed partitioned by ``created_date`` the same bounds also prune
partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_PARTITION = "created_date"


def instant(value) -> dt.datetime:
    """Parse a run instant given as ``datetime``, ``date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def day_of(value) -> dt.date:
    """Parse a calendar day given as ``date``, ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; built from text so no session time zone applies."""
    return F.lit(instant(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(day_of(value).isoformat()).cast("date")


def report_day(as_of) -> dt.date:
    """The day a daily report covers: the calendar day before the run instant."""
    return instant(as_of).date() - dt.timedelta(days=1)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def in_days(df: DataFrame, first_day, last_day, ts: str = "created_at") -> DataFrame:
    """Rows with ``first_day 00:00 <= ts < midnight after last_day``.

    This is a calendar-day test, not a rolling 24 hours: a reading at 23:59:59
    belongs to its own day only. A NULL time never matches.
    """
    lo = midnight(day_of(first_day))
    hi = midnight(day_of(last_day) + dt.timedelta(days=1))
    out = df.where((F.col(ts) >= ntz(lo)) & (F.col(ts) < ntz(hi)))
    if DATE_PARTITION in df.columns and ts == "created_at":
        out = out.where(F.col(DATE_PARTITION).between(date_lit(first_day), date_lit(last_day)))
    return out


def on_day(df: DataFrame, day, ts: str = "created_at") -> DataFrame:
    """Rows whose ``ts`` falls on the calendar day ``day``."""
    return in_days(df, day, day, ts)


def at_or_before(df: DataFrame, as_of, ts: str = "created_at") -> DataFrame:
    """Rows stamped at or before the run instant (later rows are not yet visible)."""
    bound = instant(as_of)
    out = df.where(F.col(ts) <= ntz(bound))
    if DATE_PARTITION in df.columns and ts == "created_at":
        out = out.where(F.col(DATE_PARTITION) <= date_lit(bound.date()))
    return out


def in_trailing_minutes(df: DataFrame, as_of, minutes: int = 30, ts: str = "created_at") -> DataFrame:
    """Rows with ``as_of - minutes <= ts <= as_of``, both bounds inclusive."""
    hi = instant(as_of)
    lo = hi - dt.timedelta(minutes=minutes)
    out = df.where((F.col(ts) >= ntz(lo)) & (F.col(ts) <= ntz(hi)))
    if DATE_PARTITION in df.columns and ts == "created_at":
        out = out.where(F.col(DATE_PARTITION).between(date_lit(lo.date()), date_lit(hi.date())))
    return out


def half_hour_start(ts: Column, minutes: int = 30) -> Column:
    """Start of the tumbling window of ``minutes`` that holds ``ts`` (same type as ``ts``)."""
    return F.window(ts, f"{minutes} minutes").start


def local_micros(column: str = "created_at") -> Column:
    """Microseconds of a ``TIMESTAMP_NTZ`` since 1970-01-01 on the plant's own clock, whatever the session's time zone."""
    seconds = f"bigint(datediff({column}, date'1970-01-01')) * 86400 + hour({column}) * 3600 + minute({column}) * 60"
    return F.expr(f"({seconds}) * 1000000 + bigint(extract(SECOND FROM {column}) * 1000000)")
