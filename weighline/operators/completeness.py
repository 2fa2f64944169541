"""Row and NULL counts that show whether a result is complete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_count(cols: Sequence[str]) -> Column:
    """Number of NULL values among ``cols`` in one row."""
    if not cols:
        return F.lit(0).cast("bigint")
    return sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """One row: report name, its row count, its NULL values and whether it is complete."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(null_count(df.columns)), F.lit(0)).cast("bigint").alias("null_values"),
    ).select(
        F.lit(name).alias("report"),
        "row_count",
        "null_values",
        ((F.col("row_count") > 0) & (F.col("null_values") == 0)).alias("complete"),
    )
