"""Agreement of two scales, computed per element instead of per reading pair.

The report's definition pairs every reading of an element on scale A with
every reading of it on scale B. Forming those pairs is quadratic per element,
and the untagged element 0 alone can hold a tenth of all readings, so the pair
join would explode on exactly the hottest key. Every figure the report needs
is a sum over pairs that factors per element:

* pairs of element e            = nA * nB
* sum of (a - b) over its pairs = sA * cB - sB * cA   (NULL weights skipped)
* pairs with both weights set   = cA * cB

where n counts readings, c non-NULL weights and s sums weights on one side.
So each side is reduced to one row per element by an aggregation that Spark
combines map-side before the shuffle (the hot key costs one row per task),
and the two sides are joined one row to one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighline.functions.numeric import WHOLE, rounded_ratio, unscaled

STATS = ("n", "c", "s", "m")


def element_stats(readings: DataFrame, keys: Sequence[str] = (), mode: int = 3) -> DataFrame:
    """One row per (keys, element_id): n readings, c weights, s weight sum, m max weight in ``mode``.

    NULL element ids are dropped: they never pair.
    """
    return (
        readings.where(F.col("element_id").isNotNull())
        .groupBy(*keys, "element_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("net_weight").alias("c"),
            F.sum("net_weight").alias("s"),
            F.max(F.when(F.col("mode") == F.lit(mode), F.col("net_weight"))).alias("m"),
        )
    )


def _side(stats: DataFrame, prefix: str, keep: Sequence[str]) -> DataFrame:
    return stats.select(*keep, *[F.col(c).alias(f"{prefix}_{c}") for c in STATS])


def joined_stats(
    a_stats: DataFrame,
    b_stats: DataFrame,
    on: Sequence[str] = ("element_id",),
    how: str = "inner",
) -> DataFrame:
    """Side A and side B statistics side by side, one row per element (and shared keys)."""
    a_keys = [c for c in a_stats.columns if c not in STATS]
    b_keys = [c for c in b_stats.columns if c not in STATS]
    return _side(a_stats, "a", a_keys).join(_side(b_stats, "b", b_keys), list(on), how)


def tolerance_lit(tolerance) -> Column:
    return F.lit(Decimal(str(tolerance)))


def max_diff(a: str = "a_m", b: str = "b_m") -> Column:
    return F.col(a) - F.col(b)


def qualifies(tolerance) -> Column:
    """Both mode maxima set and their difference within ``[-tolerance, tolerance]``."""
    t = tolerance_lit(tolerance)
    return F.coalesce(max_diff().between(-t, t), F.lit(False))


def pair_sums(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair count and the exact sums behind the mean difference, per ``keys``.

    Sums run in ``DECIMAL(38, .)`` so products of large reading counts cannot
    overflow a ``BIGINT`` before the total is known.
    """
    a_n, b_n = F.col("a_n").cast(WHOLE), F.col("b_n").cast(WHOLE)
    a_c, b_c = F.col("a_c").cast(WHOLE), F.col("b_c").cast(WHOLE)
    a_s = F.coalesce(F.col("a_s"), F.lit(0)).cast("decimal(32,3)")
    b_s = F.coalesce(F.col("b_s"), F.lit(0)).cast("decimal(32,3)")
    return joined.groupBy(*keys).agg(
        F.sum(a_n * b_n).alias("pairs"),
        F.sum(unscaled(a_s * b_c.cast("decimal(20,0)") - b_s * a_c.cast("decimal(20,0)"), 3)).alias(
            "diff_sum_milli"
        ),
        F.sum(a_c * b_c).alias("weighed_pairs"),
    )


def agreement_figures(
    sums: DataFrame, element_counts: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """The report row per ``keys`` (and ``extra`` keys of the sums) from pair sums and element counts.

    ``pair_pct`` and ``avg_diff`` are rounded half away from zero to two places
    from the exact ratios. A figure too large for its column's type is NULL; the
    row and its other figures stay.
    """
    joined = sums.join(element_counts, list(keys), "inner")
    return joined.select(
        *extra,
        *keys,
        F.col("pairs").try_cast("bigint").alias("pair_count"),
        F.col("element_count").cast("bigint").alias("element_count"),
        rounded_ratio(F.col("pairs") * F.lit(100).cast(WHOLE), F.col("element_count")).alias("pair_pct"),
        rounded_ratio(
            F.col("diff_sum_milli"), F.col("weighed_pairs") * F.lit(1000).cast(WHOLE)
        ).alias("avg_diff"),
    )


def distinct_elements(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL element ids per ``keys`` (an exact count)."""
    return (
        readings.where(F.col("element_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("element_id").alias("element_count"))
    )
