"""Views with one row per carcass, and what the line produced and how its check scales compare by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighline.functions.numeric import WHOLE, unscaled
from weighline.operators.agreement import element_stats, joined_stats, qualifies
from weighline.plans import reports as r

#: Weights outside this range are glitches of a scale.
LOWEST_KG, HIGHEST_KG = 0, 1000
LINE_SCALES = (22, 26, 27)


def tagged(df: DataFrame) -> DataFrame:
    """Rows of a carcass whose tag was read."""
    return df.where(F.col("element_id").isNotNull() & (F.col("element_id") != 0))


def carcass_register(weighings: DataFrame, carcass_exports: DataFrame) -> DataFrame:
    """One row per carcass of either history, with its check-scale weights and its last matrix code.

    A weight is the largest plausible one in automatic mode. The code is that of the
    latest export; a NULL time counts as earliest, and of several exports at that time
    the largest code is taken. ``readings`` or ``exports`` of 0 tells that the carcass is missing
    from that system. Each history is reduced to a row per carcass, partly before its
    shuffle, and the two are joined row to row.
    """
    plausible = (F.col("mode") == r.AUTOMATIC_MODE) & F.col("net_weight").between(LOWEST_KG, HIGHEST_KG)

    def heaviest(scale: int):
        return F.max(F.when(plausible & (F.col("scale_id") == scale), F.col("net_weight")))

    weighed = tagged(weighings).groupBy("element_id").agg(
        F.count("*").alias("readings"),
        heaviest(r.CHECK_SCALE_A).alias("cbs1_weight"),
        heaviest(r.CHECK_SCALE_B).alias("cbs2_weight"),
        F.max("created_at").alias("last_reading_at"),
    )
    exported = tagged(carcass_exports).groupBy("element_id").agg(
        F.count("*").alias("exports"), F.max(F.struct("created_at", "matrix_code")).alias("last")
    )
    return weighed.join(exported, "element_id", "full").select(
        "element_id",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "cbs1_weight",
        "cbs2_weight",
        "last_reading_at",
        F.coalesce("exports", F.lit(0)).alias("exports"),
        F.col("last.created_at").alias("last_exported_at"),
        F.col("last.matrix_code").alias("matrix_code"),
    )


def production_by_code_daily(register: DataFrame) -> DataFrame:
    """Carcasses exported per day and matrix code, and what those with a check-scale weight weigh together.

    Takes the rows of :func:`carcass_register`. A carcass counts once, on the date and
    under the code of its last export; a missing date or code is a group of its own.
    """
    weight = F.coalesce("cbs1_weight", "cbs2_weight")
    return (
        register.where(F.col("exports") > 0)
        .groupBy(F.to_date("last_exported_at").alias("report_date"), "matrix_code")
        .agg(
            F.count("*").alias("carcasses"),
            F.count(weight).alias("weighed_carcasses"),
            F.sum(weight).cast("decimal(22,3)").alias("total_weight"),
        )
    )


def check_scale_calibration_daily(weighings: DataFrame, tolerance=r.TOLERANCE_KG) -> DataFrame:
    """The line that turns a day's weights on the first check scale into those on the second.

    Fits ``b = offset_kg + gain * a`` by least squares over the carcasses that qualify
    for the day's agreement report, the untagged element left out. A gain off 1 grows
    with the weight, an offset doesn't. All sums are exact and merge in any order; they
    are taken around the whole-gram means before they become floating point numbers,
    so a small spread of large weights costs no precision. A day needs two different weights.
    """
    rows = tagged(weighings.where(F.col("created_at").isNotNull()))
    on_a = r.on_scale(rows, r.CHECK_SCALE_A).withColumn("report_date", F.to_date("created_at"))
    pairs = joined_stats(element_stats(on_a, ["report_date"]), element_stats(r.on_scale(rows, r.CHECK_SCALE_B))).where(qualifies(tolerance))
    pairs = pairs.select("report_date", unscaled(F.col("a_m"), 3).alias("a"), unscaled(F.col("b_m"), 3).alias("b"))
    sums = pairs.groupBy("report_date").agg(
        F.count("*").alias("carcasses"),
        *[F.sum(F.expr(x)).cast(WHOLE).alias(n) for n, x in (("s_a", "a"), ("s_b", "b"), ("s_aa", "a * a"), ("s_ab", "a * b"))],
        F.min("a").alias("lowest"),
        F.max("a").alias("highest"),
    ).where("lowest < highest")
    centred = (
        sums.withColumn("n", F.col("carcasses").cast(WHOLE))
        .withColumn("m_a", F.expr("s_a div n").cast(WHOLE)).withColumn("m_b", F.expr("s_b div n").cast(WHOLE))
        # Sums of deviations from the whole means, and what the whole means leave over.
        .withColumn("v_aa", F.expr("double(s_aa - m_a * (2 * s_a - n * m_a))"))
        .withColumn("v_ab", F.expr("double(s_ab - m_a * s_b - m_b * (s_a - n * m_a))"))
        .withColumn("r_a", F.expr("double(s_a - n * m_a)")).withColumn("r_b", F.expr("double(s_b - n * m_b)"))
    )
    gain = F.expr("(v_ab - r_a * r_b / carcasses) / (v_aa - r_a * r_a / carcasses)")
    offset = F.expr("(double(m_b) - gain * double(m_a) + (r_b - gain * r_a) / carcasses) / 1000")
    return centred.withColumn("gain", gain).select(
        "report_date", "carcasses", F.round("gain", 6).alias("gain"), F.round(offset, 3).alias("offset_kg")
    )


def carcass_weight_estimates(weighings: DataFrame, register: DataFrame, least_carcasses: int = 100) -> DataFrame:
    """The check-scale weight of each exported carcass beside an estimate that doesn't use it.

    Takes the rows of :func:`carcass_register`. A carcass with a plausible line-scale weight is estimated
    from that, less what carcasses of that line scale typically lose up to the check scales. Any other gets the typical
    weight of its matrix code. A scale or code with fewer than ``least_carcasses`` weighed carcasses takes the figure of all
    carcasses. Without any check-scale weight there is nothing to learn from and all estimates are NULL.
    """
    plausible = (F.col("mode") == r.AUTOMATIC_MODE) & F.col("net_weight").between(LOWEST_KG, HIGHEST_KG)
    on_line = r.on_scales(tagged(weighings), LINE_SCALES).where(plausible)
    heaviest = on_line.groupBy("element_id").agg(F.max(F.struct("net_weight", "scale_id")).alias("line"))
    weight = F.coalesce("cbs1_weight", "cbs2_weight")
    rows = register.where(F.col("exports") > 0).select("element_id", "matrix_code", weight.alias("weight")).join(heaviest, "element_id", "left")
    rows = rows.select("element_id", "matrix_code", "weight", F.col("line.net_weight").alias("line_weight"), F.col("line.scale_id").alias("line_scale"))

    def typical(value: str, known: DataFrame, key: str, name: str) -> tuple[DataFrame, Column]:
        """The median per key with enough carcasses, and that of all."""
        median = F.percentile_approx(F.expr(value).cast("double"), 0.5, 10_000)
        per_key = known.groupBy(key).agg(median.alias(name), F.count("*").alias("carcasses"))
        return per_key.where(F.col("carcasses") >= least_carcasses).drop("carcasses"), known.agg(median).scalar()

    weighed = rows.where("weight is not null")
    loss, any_loss = typical("line_weight - weight", weighed.where("line_weight is not null"), "line_scale", "loss")
    usual, any_usual = typical("weight", weighed, "matrix_code", "usual")
    from_line = F.col("line_weight").cast("double") - F.coalesce("loss", any_loss, F.lit(0.0))
    estimate = F.when(any_usual.isNotNull(), F.coalesce(from_line, "usual", any_usual))
    return rows.join(loss, "line_scale", "left").join(usual, "matrix_code", "left").select("element_id", "weight", estimate.alias("estimate"))
