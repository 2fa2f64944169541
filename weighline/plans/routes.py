"""The ways carcasses take along the line, and the carcasses behind readings without a tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighline.functions.time import local_micros
from weighline.plans import reports as r
from weighline.plans.carcasses import tagged

MINUTE = 60_000_000  # microseconds
RECOVERY_MINUTES = 15
PASSAGE_HOURS = 12


def carcass_routes_daily(weighings: DataFrame, carcass_exports: DataFrame, hours: int = PASSAGE_HOURS) -> DataFrame:
    """Passages per day and route, such as ``22>48>49>export``, and their mean minutes from first to last stop.

    The stops of a carcass are ordered by their time. Tags are used again, so a stop more than
    ``hours`` after the one before starts a new passage, counted on the date of its first stop. Stops at
    one time go by scale number, the export last; equal stops in a row are written once. All steps up to
    the passages work on one shuffle by carcass, and only stops that change the route are gathered.
    """
    stops = tagged(weighings).where("scale_id is not null").select("element_id", "created_at", F.col("scale_id").alias("scale"))
    exported = tagged(carcass_exports).select("element_id", "created_at", F.lit(None).cast("int").alias("scale"))
    timed = stops.union(exported).where("created_at is not null").withColumn("at", local_micros())
    by_time = Window.partitionBy("element_id").orderBy("at", F.col("scale").asc_nulls_last())
    before = F.lag("at").over(by_time)
    starts = before.isNull() | (F.col("at") - before > hours * 60 * MINUTE)
    placed = timed.withColumn("starts", starts).withColumn("changes", starts | ~F.lag("scale").over(by_time).eqNullSafe(F.col("scale")))
    placed = placed.withColumn("passage", F.sum(F.col("starts").cast("bigint")).over(by_time))
    stop = F.struct("at", F.col("scale").isNull().alias("last"), "scale")
    passages = placed.groupBy("element_id", "passage").agg(
        F.to_date(F.min("created_at")).alias("report_date"),
        (F.max("at") - F.min("at")).alias("micros"),
        F.array_sort(F.collect_list(F.when(F.col("changes"), stop))).alias("stops"),
    )
    route = F.array_join(F.transform("stops", lambda s: F.coalesce(s["scale"].cast("string"), F.lit("export"))), ">")
    return passages.groupBy("report_date", route.alias("route")).agg(
        F.count("*").alias("passages"),
        (F.sum("micros").cast("double") / (F.count("*") * MINUTE)).alias("mean_minutes"),
    )


def unread_tag_recovery(weighings: DataFrame, tolerance: int = r.TOLERANCE_KG, minutes: int = RECOVERY_MINUTES) -> DataFrame:
    """Check-scale readings without a tag that only one carcass can have caused, with that carcass.

    A carcass fits if it was never read on the reading's scale but on the other one, at most ``tolerance``
    kg off and within ``minutes``, on the first scale first. A reading is left out if several carcasses fit
    it, or if its carcass fits another one too. Readings meet only within the same slots of time and weight.
    """
    rows = r.on_scales(weighings, [r.CHECK_SCALE_A, r.CHECK_SCALE_B]).select("weighing_id", "element_id", "scale_id", "net_weight", "created_at")
    of_carcass = Window.partitionBy("element_id")
    one_scale = tagged(rows).withColumn("lowest", F.min("scale_id").over(of_carcass)).withColumn("highest", F.max("scale_id").over(of_carcass))

    def measured(df: DataFrame) -> DataFrame:
        df = df.where("net_weight is not null and created_at is not null").withColumn("at", local_micros())
        return df.withColumn("time_slot", F.floor(F.col("at") / (minutes * MINUTE))).withColumn("weight_slot", F.floor(F.col("net_weight") / tolerance))

    known = measured(one_scale.where("lowest = highest")).select(
        "element_id", "time_slot", "weight_slot", F.col("at").alias("known_at"), F.col("net_weight").alias("known_weight"),
        # The scale on which the carcass lacks a reading.
        F.when(F.col("scale_id") == r.CHECK_SCALE_A, r.CHECK_SCALE_B).otherwise(r.CHECK_SCALE_A).alias("scale_id"),
    )
    on_a = F.col("scale_id") == r.CHECK_SCALE_A
    unread = measured(rows.where("element_id = 0")).drop("element_id", "created_at")
    # The partner is in the same or the next slot of time, and at most one slot of weight away.
    near = unread.withColumn("time_slot", F.explode(F.array("time_slot", F.col("time_slot") + F.when(on_a, 1).otherwise(-1))))
    near = near.withColumn("weight_slot", F.explode(F.array(*[F.col("weight_slot") + k for k in (-1, 0, 1)])))
    later = F.when(on_a, F.col("known_at") - F.col("at")).otherwise(F.col("at") - F.col("known_at"))
    fits = near.join(known, ["scale_id", "time_slot", "weight_slot"]).where(
        later.between(0, minutes * MINUTE) & (F.abs(F.col("known_weight") - F.col("net_weight")) <= tolerance)
    )

    def only(key: str, other: str, *more: str) -> DataFrame:
        """The keys that fit a single other side."""
        ends = fits.groupBy(key, *more).agg(F.min(other).alias(other), F.max(other).alias("highest"))
        return ends.where(F.col(other) == F.col("highest")).drop("highest")

    single = only("weighing_id", "element_id", "scale_id").join(only("element_id", "weighing_id"), ["weighing_id", "element_id"])
    return single.select("weighing_id", "scale_id", "element_id")


def write_recovered(weighings: DataFrame, path: str, **options) -> DataFrame:
    """Write the recovered tags and a copy of the readings that carries them below ``path``; returns the tags.

    Reports read the copy when ``path`` is given as their folder. All but the recovered tags is as it was.
    """
    spark = weighings.sparkSession
    found = unread_tag_recovery(weighings, **options)
    found.write.mode("overwrite").parquet(f"{path}/recovered")
    stored = spark.read.schema(found.schema).parquet(f"{path}/recovered")
    tags = stored.select("weighing_id", F.col("element_id").alias("found_id"))
    copy = weighings.join(tags, "weighing_id", "left").withColumn("element_id", F.coalesce("found_id", "element_id"))
    copy.select(weighings.columns).write.mode("overwrite").parquet(f"{path}/weighings.parquet")
    return stored
