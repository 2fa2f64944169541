"""Run instants for reports over a landed copy of the history.

A scheduled run passes its own instant. A replay over a landed copy has no
"now" that means anything, so it runs as of the copy's clock: the newest
``created_at`` in the table it reports on. That is the instant right after
the last landed reading, and the daily reports then describe the copy's last
full day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def history_span(df: DataFrame, ts: str = "created_at") -> tuple[dt.datetime | None, dt.datetime | None]:
    """Oldest and newest time stamp of a table.

    A raw table is read in one pass over that column only. A table landed by
    ``created_date`` is first narrowed to its oldest and newest date
    partitions, so only those two partitions are read however long the
    history is.
    """
    if ts == "created_at" and "created_date" in df.columns:
        days = df.agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi")).first()
        if days["lo"] is None:
            return None, None
        edge = df.where(F.col("created_date").isin(days["lo"], days["hi"]))
        row = edge.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
        return row["lo"], row["hi"]
    row = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    return row["lo"], row["hi"]


def history_clock(df: DataFrame, ts: str = "created_at") -> dt.datetime:
    """The newest time stamp of a table, or the current time for an empty one."""
    return history_span(df, ts)[1] or dt.datetime.now()


def daily_runs(df: DataFrame, scale: int | None = None, hours=(6, 18), ts: str = "created_at") -> list[dt.datetime]:
    """Run instants of a daily job replayed over the history: the given hours after each day with readings.

    The list has one entry per day and hour, so it is as long as the history
    is in days, not in rows.
    """
    rows = df.where(F.col(ts).isNotNull())
    if scale is not None:
        rows = rows.where(F.col("scale_id") == scale)
    days = sorted(x[0] for x in rows.select(F.to_date(ts).alias("d")).distinct().collect())
    return [dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1, hours=h) for d in days for h in hours]
