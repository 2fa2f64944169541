"""Landing the source history into date-partitioned Parquet, once and incrementally.

Layout of a landed table::

    <table>/created_date=<d>/load_id=<k>/part-*.parquet

Every run is a *load* and writes under a ``load_id`` of its own, so it never
touches what earlier loads wrote. What is missing is found by comparing the
rows themselves, not by file names, time stamps or a high-water mark: source
and table are first counted per group (dates for the exports, id ranges for the
readings), and only the groups of which the source holds more are compared row by
row. Rows that arrive late, in a file that grew or in one that was renamed land
once, and a run that was stopped is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from weighline.functions.time import date_lit
from weighline.schemas import CARCASS_EXPORTS, WEIGHINGS, conform
from weighline.sources.sinks import read_folder

#: Consecutive ids that are counted together when readings are compared.
ID_RANGE = 1 << 20

#: Rows per landed file; keeps files near a few hundred MB however large a day is.
MAX_ROWS_PER_FILE = 5_000_000


def _landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    partitions = [StructField("created_date", DateType()), StructField("load_id", IntegerType())]
    return read_folder(spark, path, StructType([*schema.fields, *partitions]))


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A landed table with its declared columns plus ``created_date``."""
    return _landed(spark, path, schema).select(*schema.fieldNames(), "created_date")


def _dated(df: DataFrame, schema: StructType) -> DataFrame:
    return conform(df, schema).withColumn("created_date", F.to_date("created_at"))


def _write_load(df: DataFrame, path: str, load_id: int, overwrite_all: bool = False) -> None:
    """Write one load, each task's rows sorted by time within its date.

    Sorting by ``created_at`` inside each date gives every Parquet row group a
    narrow time range, so the reports' time filters skip most row groups of a
    day (the trailing-minutes sample reads a sliver of it). The sort is local
    to each task: the load adds no shuffle.
    """
    ordered = df.withColumn("load_id", F.lit(load_id)).sortWithinPartitions("created_date", "created_at")
    writer = ordered.write.partitionBy("created_date", "load_id").mode("overwrite").option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )
    writer.option("partitionOverwriteMode", "static" if overwrite_all else "dynamic").parquet(path)


def _lacking_groups(source: DataFrame, landed: DataFrame, group: Column) -> DataFrame:
    """The values (part) of ``group`` of which the source holds more rows."""
    rows = source.select(group.alias("part"), F.lit(1).alias("n")).unionByName(
        landed.select(group.alias("part"), F.lit(-1).alias("n"))
    )
    return rows.groupBy("part").agg(F.sum("n").alias("n")).where("n > 0").select("part")


def _span(lacking: DataFrame):
    """Lowest and highest of the groups, for a filter that reaches the scan, and whether the NULL group is among them."""
    return lacking.agg(
        F.min("part").alias("lo"), F.max("part").alias("hi"), F.count_if(F.col("part").isNull()).alias("nulls")
    ).first()


def _next_load(landed: DataFrame) -> int:
    return (landed.agg(F.max("load_id")).first()[0] or 0) + 1


def land_weighings(source: DataFrame, path: str) -> DataFrame:
    """Land every reading once, typed as declared, partitioned by date; a rerun replaces the table."""
    _write_load(_dated(source, WEIGHINGS), path, 0, overwrite_all=True)
    return read_landed(source.sparkSession, path, WEIGHINGS)


def weighings_incremental_load(source: DataFrame, path: str) -> DataFrame:
    """Land the readings whose ids are not landed yet; safe to rerun at any point.

    Readings stored late under an id below those already landed arrive too.
    """
    spark = source.sparkSession
    landed = _landed(spark, path, WEIGHINGS)
    group = F.floor(F.col("weighing_id") / F.lit(ID_RANGE))
    lacking = _lacking_groups(source, landed, group).persist()
    span = _span(lacking)
    if span.lo is not None:
        within = F.col("weighing_id").between(F.lit(span.lo * ID_RANGE), F.lit((span.hi + 1) * ID_RANGE - 1))
        wanted, known = (df.where(within).join(lacking, group == F.col("part"), "left_semi") for df in (_dated(source, WEIGHINGS), landed))
        _write_load(wanted.join(known.select("weighing_id"), "weighing_id", "left_anti"), path, _next_load(landed))
    lacking.unpersist()
    return read_landed(spark, path, WEIGHINGS)


def land_carcass_exports(source: DataFrame, path: str) -> DataFrame:
    """Land every export record as often as it occurs, partitioned by date; a rerun replaces the table."""
    _write_load(_dated(source, CARCASS_EXPORTS), path, 0, overwrite_all=True)
    return read_landed(source.sparkSession, path, CARCASS_EXPORTS)


def carcass_exports_incremental_load(source: DataFrame, path: str) -> DataFrame:
    """Land each export record as often as the table lacks it; safe to rerun at any point.

    Export records have no key and may repeat, so the table is made equal to the
    source as a multiset.
    """
    spark = source.sparkSession
    landed = _landed(spark, path, CARCASS_EXPORTS)
    wanted = _dated(source, CARCASS_EXPORTS)
    lacking = _lacking_groups(wanted, landed, F.col("created_date")).persist()
    span = _span(lacking)
    within = F.lit(False)
    if span.lo is not None:
        within = within | F.col("created_date").between(date_lit(span.lo), date_lit(span.hi))
    if span.nulls:
        within = within | F.col("created_date").isNull()
    if span.lo is not None or span.nulls:
        same_day = F.col("created_date").eqNullSafe(F.col("part"))
        more, known = (df.select(wanted.columns).where(within).join(lacking, same_day, "left_semi") for df in (wanted, landed))
        _write_load(more.exceptAll(known), path, _next_load(landed))
    lacking.unpersist()
    return read_landed(spark, path, CARCASS_EXPORTS)
