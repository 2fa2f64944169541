"""Exact percentages and means.

Spark's decimal division keeps a limited number of places and rounds, so a
later ``round(x, 2)`` can round twice (0.004999996 -> 0.005000 -> 0.01). The
dashboards need "round half away from zero" and "truncate toward zero" of an
exact ratio, so both are computed here with integer division on
``DECIMAL(38,0)`` operands, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_ratio(num: Column, den: Column, places: int = 2, precision: int = 10) -> Column:
    """``num / den`` rounded half away from zero to ``places`` as ``DECIMAL(precision, places)``.

    ``num`` and ``den`` must hold whole numbers. NULL when ``den`` is 0 or NULL,
    and where the type can't hold the result.
    """
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    unit = F.lit(10**places).cast(WHOLE)
    two = F.lit(2).cast(WHOLE)
    steps = _div(F.abs(n) * unit * two + d, two * d)
    signed = F.when(n < 0, -steps).otherwise(steps)
    value = signed.cast(WHOLE) / unit
    return F.when(d != 0, value.try_cast(f"decimal({precision},{places})"))


def truncated_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` truncated toward zero to an ``INT``; NULL when ``whole`` is 0."""
    p = part.cast(WHOLE)
    w = whole.cast(WHOLE)
    return F.when(w != 0, _div(p * F.lit(100).cast(WHOLE), w).cast("int"))


def unscaled(value: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as the whole number of its smallest unit."""
    return (value * F.lit(10**scale).cast(WHOLE)).cast(WHOLE)
