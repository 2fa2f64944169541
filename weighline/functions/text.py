"""Formatting of report values for dashboards and printed report lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ymd(col: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(col, "yyyy-MM-dd")


def timestamp_text(col: Column) -> Column:
    """A timestamp as database text, ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss")


def joined_line(values: Sequence[Column], sep: str = " | ") -> Column:
    """Values as text joined by ``sep``; a NULL value is written ``null``.

    ``concat_ws`` alone would skip NULLs and shift the fields, so each value is
    coalesced first.
    """
    return F.concat_ws(sep, *[F.coalesce(v.cast("string"), F.lit("null")) for v in values])
