"""Round-robin top N: the first N rows when every lane's rows are dealt in turn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def round_robin(
    rows: DataFrame,
    groups: Sequence[str],
    lane: str,
    order: str,
    n: int,
    position: str = "position",
) -> DataFrame:
    """Per group, rank each lane's rows by ``order``, deal them by (rank, lane) and keep the first ``n``.

    A lane contributes at most ``n`` rows to a group's result, so the per-lane
    ranking is cut at ``n``. Spark plans that cut as a ``WindowGroupLimit``
    which it also applies before the shuffle: every task forwards at most
    ``n`` rows per (group, lane), however large a window or lane is.
    """
    rank = F.row_number().over(Window.partitionBy(*groups, lane).orderBy(F.col(order)))
    ranked = rows.withColumn("_rank", rank).where(F.col("_rank") <= n)
    deal = Window.partitionBy(*groups).orderBy(F.col("_rank"), F.col(lane))
    return (
        ranked.withColumn(position, F.row_number().over(deal))
        .where(F.col(position) <= n)
        .drop("_rank")
    )
