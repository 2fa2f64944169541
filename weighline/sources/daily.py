"""Summaries kept per day of the readings, brought up to date without reading counted readings again.

Next to each day's summary lies a record of the readings in it, a bit for each id.
An update first counts the source's readings per day. Only days that have more of
them than were counted go on, and of those only the readings whose bit is not set.

A day that changes is written beside its present version, and one small list of
dates and versions, replaced in one step, makes all new versions current together
(:mod:`weighline.sources.slots`). An update that is stopped changes nothing, so every
reading is counted exactly once, in whatever loads and order it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, LongType, StructField, StructType

from weighline.functions.time import DATE_PARTITION, date_lit
from weighline.sources.sinks import read_folder
from weighline.sources.slots import current, publish

VERSIONS = StructType([StructField(DATE_PARTITION, DateType()), StructField("version", IntegerType()), StructField("counted", LongType())])
_PARTITION = [StructField(DATE_PARTITION, DateType()), StructField("version", IntegerType())]
#: Readings of a day whose summary goes to one file; longer days are spread over several files and tasks.
ROWS_PER_FILE = 1_000_000
SEEN = StructType([StructField("bucket", LongType()), StructField("bits", BinaryType())])


def versions(spark: SparkSession, path: str) -> DataFrame:
    """The dates held, with the current version of each and how many readings it counts."""
    held = current(spark, path)
    return spark.read.schema(VERSIONS).parquet(held.folder) if held else spark.createDataFrame([], VERSIONS)


def _read(spark: SparkSession, folder: str, schema: StructType, held: Iterable) -> DataFrame:
    """The rows of the given dates and versions; the filter prunes the folders of all others."""
    wanted = F.lit(False)
    for version in (0, 1):
        dates = [date_lit(x.created_date) for x in held if x.version == version]
        if dates:
            wanted = wanted | ((F.col("version") == version) & F.col(DATE_PARTITION).isin(dates))
    rows = read_folder(spark, folder, StructType([*schema.fields, *_PARTITION]))
    return rows.where(wanted).drop("version")


def read_daily(spark: SparkSession, path: str, schema: StructType, days: Column | None = None) -> DataFrame:
    """The current summary rows with their ``created_date``, of all dates or of those that ``days`` admits."""
    held = versions(spark, path)
    return _read(spark, f"{path}/rows", schema, (held if days is None else held.where(days)).collect())


def is_set(bits: str, value: str) -> Column:
    """Whether a bitmap of Spark's bitmap functions holds ``value``; NULL bitmaps hold nothing."""
    at = f"bitmap_bit_position({value})"
    byte = f"int(conv(hex(substring({bits}, int({at} div 8) + 1, 1)), 16, 10))"
    return F.coalesce(F.expr(f"getbit({byte}, int({at} % 8)) = 1"), F.lit(False))


def _write(df: DataFrame, folder: str, files: int, *order: str) -> None:
    """Write each date's rows in at most ``files`` files, each in ``order``, so that filters skip most of it."""
    part = F.pmod(F.xxhash64(order[0]), F.lit(files))
    rows = df.repartition(DATE_PARTITION, part).sortWithinPartitions(DATE_PARTITION, *order)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE_PARTITION, "version").parquet(folder)


def update_daily(
    readings: DataFrame,
    path: str,
    schema: StructType,
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> int:
    """Add the readings not counted yet to the summaries at ``path``; returns how many days changed.

    ``summarise`` turns readings that carry ``created_date`` into rows of ``schema`` and
    ``created_date``; ``merge`` combines such rows of several updates into one set. Readings without
    an id or a time count nowhere.
    """
    spark = readings.sparkSession
    dated = readings.where(F.col("weighing_id").isNotNull() & F.col("created_at").isNotNull()).withColumn(DATE_PARTITION, F.to_date("created_at"))
    held = versions(spark, path).collect()  # a row per day of the history
    before = {x.created_date: x for x in held}
    now = {x[0]: x[1] for x in dated.groupBy(DATE_PARTITION).count().collect()}
    lacking = [day for day, count in now.items() if day not in before or count > before[day].counted]
    if not lacking:
        return 0
    old = [before[day] for day in lacking if day in before]
    new_version = F.when(F.col(DATE_PARTITION).isin([date_lit(x.created_date) for x in old if x.version == 0]), 1).otherwise(0)
    names = [*schema.fieldNames(), DATE_PARTITION]

    seen = _read(spark, f"{path}/seen", SEEN, old)
    bucket = F.expr("bitmap_bucket_number(weighing_id)")
    rows = dated.where(F.col(DATE_PARTITION).isin([date_lit(day) for day in lacking])).withColumn("bucket", bucket)
    new = rows.join(seen, [DATE_PARTITION, "bucket"], "left").where(~is_set("bits", "weighing_id")).drop("bits")
    added = new.groupBy(DATE_PARTITION, "bucket").agg(F.expr("bitmap_construct_agg(bitmap_bit_position(weighing_id))").alias("bits"))
    both = seen.select(DATE_PARTITION, "bucket", "bits").union(added)
    both = both.groupBy(DATE_PARTITION, "bucket").agg(F.expr("bitmap_or_agg(bits)").alias("bits"))
    summary = summarise(new.drop("bucket")).select(names)
    if old:
        summary = merge(_read(spark, f"{path}/rows", schema, old).select(names).union(summary)).select(names)
    files = -(-max(now[day] for day in lacking) // ROWS_PER_FILE)
    _write(summary.withColumn("version", new_version), f"{path}/rows", files, *schema.fieldNames()[:2])
    _write(both.withColumn("version", new_version), f"{path}/seen", files, "bucket")

    changed = [(day, 1 - before[day].version if day in before else 0, now[day]) for day in lacking]
    kept = [tuple(x) for x in held if x.created_date not in set(lacking)]
    listed = spark.createDataFrame(kept + changed, VERSIONS).coalesce(1)
    publish(spark, path, lambda folder: listed.write.mode("overwrite").parquet(folder))
    return len(lacking)
