"""Share of a group within its partition, e.g. a mode's share of its scale's readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighline.functions.numeric import WHOLE, rounded_ratio


def share_of_partition(
    counts: DataFrame, count_col: str, partition: Sequence[str], out: str = "share_pct"
) -> DataFrame:
    """Add ``out`` = 100 * count / (sum of counts in its partition), half away from zero to 2 places.

    Runs after the grouping, so the window sees one row per group, not per reading.
    """
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    return counts.withColumn(out, rounded_ratio(F.col(count_col).cast(WHOLE) * 100, total))
