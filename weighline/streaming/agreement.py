"""Check-scale agreement per date, kept current as readings arrive.

A reading can change the figures of any date on which its carcass crossed the first
scale, so the job keeps totals per carcass, scale and date. They lie in blocks of
neighbouring carcass ids. Tags are given out in order, so a batch touches few blocks
however long the history is; the untagged element 0 has a block of its own, with one row per
scale and date. Each batch is first reduced to such totals, which Spark combines before its
shuffle, then the touched blocks are written anew beside their present version.

The pair sums of each block and date form one small table. Replacing it in one step
(:mod:`weighline.sources.slots`) makes the new blocks current and records the batch, so a batch that is
replayed after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StructType

from weighline.functions.numeric import WHOLE
from weighline.operators.agreement import agreement_figures, distinct_elements, element_stats, joined_stats, pair_sums, qualifies
from weighline.plans import reports as r
from weighline.schemas import WEIGHT
from weighline.sources.sinks import read_folder
from weighline.sources.slots import current, publish
from weighline.streaming.jobs import start

#: Ids of a block; plants leave gaps between them, so a block holds far fewer carcasses.
IDS_PER_BLOCK = 10_000_000

TOTALS = (
    StructType().add("element_id", LongType()).add("scale_id", IntegerType()).add("report_date", DateType())
    .add("n", LongType()).add("c", LongType()).add("s", DecimalType(22, 3)).add("m", WEIGHT)
)
BLOCK = StructType().add("block", LongType()).add("version", IntegerType())
SUMS = ("pairs", "diff_sum_milli", "weighed_pairs")
FIGURES = StructType([*BLOCK.fields]).add("report_date", DateType()).add("element_count", LongType())
for _name in SUMS:
    FIGURES.add(_name, DecimalType(38, 0))


def scale_agreement_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    scale_a: int = r.CHECK_SCALE_A,
    scale_b: int = r.CHECK_SCALE_B,
    mode: int = r.AUTOMATIC_MODE,
    tolerance=r.TOLERANCE_KG,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep every date's agreement row current as readings arrive, partners days later included."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_readings(batch, path, batch_id, scale_a, scale_b, mode, tolerance)

    return start(stream.writeStream.foreachBatch(add), checkpoint, once, interval)


def _in_versions(versions: dict[int, int]) -> Column:
    """Rows of the given version of each block; prunes the folders of all others."""
    wanted = F.lit(False)
    for version in (0, 1):
        blocks = [b for b, v in versions.items() if v == version]
        if blocks:
            wanted = wanted | ((F.col("version") == version) & F.col("block").isin(blocks))
    return wanted


def add_readings(
    readings: DataFrame,
    path: str,
    batch_id: int,
    scale_a: int = r.CHECK_SCALE_A,
    scale_b: int = r.CHECK_SCALE_B,
    mode: int = r.AUTOMATIC_MODE,
    tolerance=r.TOLERANCE_KG,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Add a batch to the stored totals; does nothing if they include it already.

    The ``batch_id`` must rise from batch to batch, and the other parameters stay as they were at the first one.
    """
    spark = readings.sparkSession
    held = current(spark, path)
    if held and int(held.note) >= batch_id:
        return
    dated = r.on_scales(readings.where(F.col("created_at").isNotNull()), [scale_a, scale_b]).withColumn("report_date", F.to_date("created_at"))
    block = F.when(F.col("element_id") == 0, -1).otherwise(F.floor(F.col("element_id") / ids_per_block)).cast("bigint")
    stats = element_stats(dated, ["scale_id", "report_date"], mode).withColumn("s", F.col("s").cast("decimal(22,3)"))
    arrived_schema = StructType([*TOTALS.fields, BLOCK["block"]])
    stats.withColumn("block", block).select(arrived_schema.fieldNames()).write.mode("overwrite").parquet(f"{path}/arrived")
    arrived = spark.read.schema(arrived_schema).parquet(f"{path}/arrived")

    figures = read_figures(spark, path)
    versions = figures.select("block", "version").distinct()
    touched = arrived.select("block").distinct().join(versions, "block", "left").collect()  # a number per block
    if not touched:
        return
    old = {x.block: x.version for x in touched if x.version is not None}
    new = {x.block: 1 - old.get(x.block, 1) for x in touched}
    new_version = F.when(F.col("block").isin([b for b, v in new.items() if v == 1]), 1).otherwise(0)

    stored = StructType([*TOTALS.fields, *BLOCK.fields])
    before = read_folder(spark, f"{path}/totals", stored).where(_in_versions(old)).drop("version")
    sums = [F.sum(c).cast(TOTALS[c].dataType).alias(c) for c in ("n", "c", "s")]
    merged = before.unionByName(arrived).groupBy("block", "element_id", "scale_id", "report_date").agg(*sums, F.max("m").alias("m"))
    rows = merged.withColumn("version", new_version).select(stored.fieldNames()).repartition("block")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "version").parquet(f"{path}/totals")

    totals = read_folder(spark, f"{path}/totals", stored).where(_in_versions(new))
    changed = _block_figures(totals, scale_a, scale_b, tolerance).withColumn("version", new_version)
    kept = figures.where(~F.col("block").isin(list(new)))
    listed = kept.unionByName(changed.select(FIGURES.fieldNames()))
    publish(spark, path, lambda folder: listed.coalesce(1).write.mode("overwrite").parquet(folder), str(batch_id))


def _block_figures(totals: DataFrame, scale_a: int, scale_b: int, tolerance) -> DataFrame:
    """Pair sums and carcasses of each block and date."""
    keys = ["block", "report_date"]
    a = r.on_scale(totals, scale_a).select(*keys, "element_id", "n", "c", "s", "m")
    b = r.on_scale(totals, scale_b).groupBy("block", "element_id").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("s").alias("s"), F.max("m").alias("m")
    )
    pairs = pair_sums(joined_stats(a, b, ["block", "element_id"]).where(qualifies(tolerance)), keys)
    return distinct_elements(totals, keys).join(pairs, keys, "left")


def read_figures(spark: SparkSession, path: str) -> DataFrame:
    held = current(spark, path)
    return spark.read.schema(FIGURES).parquet(held.folder) if held else spark.createDataFrame([], FIGURES)


def read_agreement(spark: SparkSession, path: str) -> DataFrame:
    """The agreement row of each date with a pair of a qualifying carcass."""
    totals = read_figures(spark, path).groupBy("report_date").agg(
        *[F.sum(c).cast(WHOLE).alias(c) for c in SUMS], F.sum("element_count").alias("element_count")
    )
    sums = totals.where("pairs > 0").drop("element_count")
    return agreement_figures(sums, totals.select("report_date", "element_count"), ["report_date"])
