"""Periods in which a scale was silent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighline.plans import reports as r


def scale_outages(
    weighings: DataFrame, scales: Sequence[int] = r.REPORTED_SCALES, minutes: int = r.TARE_MINUTES
) -> DataFrame:
    """Gaps of more than ``minutes`` between readings of a scale on one date, and the readings of the others meanwhile.

    ``other_readings`` of 0 means that the whole line stood still. Days are cut into
    slots of ``minutes``. Two successive readings in one slot are never an outage, so
    per scale and slot only the first and last reading and the count are ordered: at most a
    day's slots for each scale and date. Whole slots within an outage are counted
    by running totals over the slots. Only the readings in the slots where an outage
    begins or ends are looked at singly.
    """
    slot = F.floor(F.expr(f"(hour(created_at) * 60 + minute(created_at)) / {minutes}")).alias("slot")
    rows = r.on_scales(weighings, scales).where(F.col("created_at").isNotNull())
    rows = rows.select("scale_id", "created_at", F.to_date("created_at").alias("day"), slot)
    slots = rows.groupBy("scale_id", "day", "slot").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("readings")
    )
    after = Window.partitionBy("scale_id", "day").orderBy("slot")
    gaps = slots.select(
        "scale_id", "day", F.col("last").alias("outage_start"), F.lead("first").over(after).alias("outage_end"),
        F.col("slot").alias("start_slot"), F.lead("slot").over(after).alias("end_slot"),
    ).where(F.col("outage_end") > F.col("outage_start") + F.expr(f"make_dt_interval(0, 0, {minutes})"))

    upto = Window.partitionBy("day").orderBy("slot")
    totals = slots.groupBy("day", "slot").agg(F.sum("readings").alias("here"))
    totals = totals.select("day", "slot", F.sum("here").over(upto).alias("through"), (F.sum("here").over(upto) - F.col("here")).alias("before"))
    starts = totals.select("day", F.col("slot").alias("start_slot"), F.col("through").alias("through_start"))
    ends = totals.select("day", F.col("slot").alias("end_slot"), F.col("before").alias("before_end"))
    gaps = gaps.join(starts, ["day", "start_slot"]).join(ends, ["day", "end_slot"])

    key = ["silent", "outage_start"]
    outage = F.struct(F.col("scale_id").alias("silent"), "outage_start", "outage_end")
    edges = gaps.select("day", F.explode(F.array("start_slot", "end_slot")).alias("slot"), outage.alias("outage")).select("day", "slot", "outage.*")
    within = (F.col("scale_id") != F.col("silent")) & (F.col("created_at") > F.col("outage_start")) & (F.col("created_at") < F.col("outage_end"))
    single = rows.join(edges, ["day", "slot"]).where(within).groupBy(*key).agg(F.count("*").alias("single"))
    return gaps.withColumnRenamed("scale_id", "silent").join(single, key, "left").select(
        F.col("silent").alias("scale_id"), "outage_start", "outage_end",
        (F.col("before_end") - F.col("through_start") + F.coalesce("single", F.lit(0))).alias("other_readings"),
    )
