"""Stored totals per carcass, scale and day, and stored sets of carcasses per day.

Both are kept current by every load of readings (:mod:`weighline.sources.daily`), so
that reports over long histories need not read the readings again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType, IntegerType, LongType, StructType

from weighline.functions.time import DATE_PARTITION, at_or_before, date_lit, instant, on_day, report_day
from weighline.operators.agreement import agreement_figures, distinct_elements, element_stats, joined_stats, pair_sums, qualifies
from weighline.plans import reports as r
from weighline.schemas import WEIGHT
from weighline.sources.daily import read_daily, update_daily

TOTALS = (
    StructType().add("element_id", LongType()).add("scale_id", IntegerType()).add("readings", LongType())
    .add("weighed_readings", LongType()).add("weight_sum", DecimalType(22, 3)).add("max_weight", WEIGHT)
)
TOTALS_KEY = ["element_id", "scale_id", DATE_PARTITION]
ELEMENTS = StructType().add("scale_id", IntegerType()).add("bucket", LongType()).add("elements", BinaryType())


def _carcass_totals(readings: DataFrame) -> DataFrame:
    rows = readings.where(F.col("scale_id").isNotNull())
    stats = element_stats(rows, ["scale_id", DATE_PARTITION], r.AUTOMATIC_MODE)
    return stats.select(*TOTALS_KEY, F.col("n").alias("readings"), F.col("c").alias("weighed_readings"), F.col("s").cast("decimal(22,3)").alias("weight_sum"), F.col("m").alias("max_weight"))


def _added_totals(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(TOTALS[c].dataType).alias(c) for c in ("readings", "weighed_readings", "weight_sum")]
    return rows.groupBy(*TOTALS_KEY).agg(*sums, F.max("max_weight").alias("max_weight"))


def carcass_totals_update(weighings: DataFrame, path: str) -> DataFrame:
    """Add readings not counted yet to the totals at ``path``; returns all totals.

    One row per element, scale and date of ``created_at``, the untagged element 0
    included: its readings, those with a weight, the exact sum of their weights
    and the largest one in automatic mode. Readings that lack one of the three count nowhere.
    """
    update_daily(weighings, path, TOTALS, _carcass_totals, _added_totals)
    return read_totals(weighings.sparkSession, path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    names = TOTALS.fieldNames()
    return read_daily(spark, path, TOTALS).select(*names[:2], DATE_PARTITION, *names[2:])


def scale_agreement_from_totals(
    weighings: DataFrame,
    totals: DataFrame,
    as_of,
    scale_a: int = r.CHECK_SCALE_A,
    scale_b: int = r.CHECK_SCALE_B,
    tolerance=r.TOLERANCE_KG,
) -> DataFrame:
    """The daily agreement report with all days before the run's own taken from stored totals.

    Only the readings between midnight and the run instant are read. Files of the totals
    are sorted by element and ids rise with time, so of the older days little more than the untagged
    element is read.
    """
    day = report_day(as_of)
    stats = [F.col(c).alias(n) for c, n in (("readings", "n"), ("weighed_readings", "c"), ("weight_sum", "s"), ("max_weight", "m"))]
    on_the_day = totals.where(F.col(DATE_PARTITION) == date_lit(day))
    a_rows = r.on_scale(on_the_day, scale_a)
    earlier = r.on_scale(totals, scale_b).where((F.col(DATE_PARTITION) <= date_lit(day)) & r.among_elements(a_rows))
    today = at_or_before(on_day(r.on_scale(weighings, scale_b), instant(as_of)), as_of)
    b = earlier.select("element_id", *stats).unionByName(element_stats(today)).groupBy("element_id")
    b = b.agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("s").alias("s"), F.max("m").alias("m"))
    pairs = joined_stats(a_rows.select("element_id", *stats), b).where(qualifies(tolerance)).withColumn("report_date", date_lit(day))
    seen = r.on_scales(on_the_day, [scale_a, scale_b]).withColumn("report_date", date_lit(day))
    return agreement_figures(pair_sums(pairs, ["report_date"]), distinct_elements(seen, ["report_date"]), ["report_date"])


def _element_sets(readings: DataFrame) -> DataFrame:
    rows = readings.where(F.col("scale_id").isNotNull() & F.col("element_id").isNotNull())
    return rows.groupBy("scale_id", DATE_PARTITION, F.expr("bitmap_bucket_number(element_id)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(element_id))").alias("elements")
    )


def _joined_sets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("scale_id", DATE_PARTITION, "bucket").agg(F.expr("bitmap_or_agg(elements)").alias("elements"))


def update_element_sets(weighings: DataFrame, path: str) -> int:
    """Add new readings to the stored sets of carcasses per scale and date; returns how many days changed.

    A set is a bitmap for each range of 32,768 ids, so it merges exactly with those of other days.
    """
    return update_daily(weighings, path, ELEMENTS, _element_sets, _joined_sets)


def weeks_and_months(days: DataFrame) -> DataFrame:
    """Every whole week from Monday to Sunday and every calendar month that holds a ``created_date``."""
    monday = F.trunc(DATE_PARTITION, "week")
    month = F.trunc(DATE_PARTITION, "month")
    kinds = F.array(
        F.struct(monday.alias("first_day"), F.date_add(monday, 6).alias("last_day")),
        F.struct(month.alias("first_day"), F.last_day(DATE_PARTITION).alias("last_day")),
    )
    return days.select(F.explode(kinds).alias("range")).select("range.*").distinct()


def element_counts_for_ranges(
    spark: SparkSession, path: str, ranges: DataFrame | None = None, scales: Sequence[int] = (r.CHECK_SCALE_A, r.CHECK_SCALE_B)
) -> DataFrame:
    """Exact number of distinct carcasses on ``scales`` in each range (first_day, last_day), both included.

    Counted from the stored sets alone. Ranges may overlap and reach beyond the history; by
    default they are the weeks and months with readings. A range is listed day by day to
    find its sets, which are then united id range by id range.
    """
    sets = r.on_scales(read_daily(spark, path, ELEMENTS), scales)
    days = sets.select(DATE_PARTITION).distinct()
    ranges = weeks_and_months(days) if ranges is None else ranges.select("first_day", "last_day").distinct()
    covered = ranges.where("first_day <= last_day").withColumn(DATE_PARTITION, F.explode(F.expr("sequence(first_day, last_day)")))
    united = sets.join(covered, DATE_PARTITION).groupBy("first_day", "last_day", "bucket").agg(F.expr("bitmap_or_agg(elements)").alias("elements"))
    counts = united.groupBy("first_day", "last_day").agg(F.sum(F.expr("bitmap_count(elements)")).alias("found"))
    return ranges.join(counts, ["first_day", "last_day"], "left").select("first_day", "last_day", F.coalesce("found", F.lit(0)).cast("bigint").alias("element_count"))
