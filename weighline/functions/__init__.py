"""Column-level building blocks: time predicates, exact percentages, formatting."""

from weighline.functions.numeric import rounded_ratio, truncated_percent
from weighline.functions.text import joined_line, timestamp_text, ymd
from weighline.functions.time import (
    half_hour_start,
    in_days,
    in_trailing_minutes,
    instant,
    ntz,
    on_day,
    report_day,
)

__all__ = [
    "half_hour_start",
    "in_days",
    "in_trailing_minutes",
    "instant",
    "joined_line",
    "ntz",
    "on_day",
    "report_day",
    "rounded_ratio",
    "timestamp_text",
    "truncated_percent",
    "ymd",
]
