"""Daily tables brought up to date after readings arrived late.

The mode table and the agreement table hold each day's figures as the job saw them
the next morning. Readings that are stored later can change a day in three ways: by
their own date, by their element, if it was on the first check scale that day, and by
both. Only days that can have changed are computed again, all in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighline.functions.time import day_of
from weighline.plans import history as h
from weighline.plans import reports as r
from weighline.schemas import MODE_SHARE, SCALE_AGREEMENT
from weighline.session import fresh_dir
from weighline.sources.sinks import replace_day, replace_days

RUN_TIME = dt.time(6)


def run_after(day: dt.date, run_time: dt.time = RUN_TIME) -> dt.datetime:
    """When the daily job reports on ``day``."""
    return dt.datetime.combine(day + dt.timedelta(days=1), run_time)


def days_touched(weighings: DataFrame, last_id: int, run_time: dt.time = RUN_TIME) -> list[dt.date]:
    """The dates whose figures readings above ``last_id`` can change, as many as the history has days at most.

    A new reading on the second check scale pairs with the element's readings on the
    first one of any date whose run comes after it.
    """
    rows = weighings.where(F.col("created_at").isNotNull()).withColumn("report_date", F.to_date("created_at"))
    new = rows.where(F.col("weighing_id") > last_id)
    own = r.on_scales(new, r.REPORTED_SCALES).select("report_date")
    first_new = r.on_scale(new, r.CHECK_SCALE_B).groupBy("element_id").agg(F.min("created_at").alias("since"))
    on_a = r.on_scale(rows, r.CHECK_SCALE_A).select("element_id", "report_date").distinct()
    seen_at = F.col("report_date").cast("timestamp_ntz") + F.expr(f"make_dt_interval(1, {run_time.hour}, {run_time.minute}, {run_time.second})")
    partners = on_a.join(first_new, "element_id").where(F.col("since") <= seen_at).select("report_date")
    return sorted(x[0] for x in own.union(partners).distinct().collect())


def daily_figures(weighings: DataFrame, days: list[dt.date], run_time: dt.time = RUN_TIME) -> tuple[DataFrame, DataFrame]:
    """The mode rows and the agreement rows of ``days``, each as its daily run reports them."""
    dated = r.on_scales(weighings, r.REPORTED_SCALES).withColumn("report_date", F.to_date("created_at"))
    modes = h.mode_share_rows(dated.where(F.col("report_date").isin(days)))
    agreement = h.scale_agreement_replay(weighings, [run_after(d, run_time) for d in days])
    return modes.select(MODE_SHARE.fieldNames()), agreement.select(SCALE_AGREEMENT.fieldNames())


def _stored(figures: DataFrame) -> DataFrame:
    """A few rows per day, written once, so that the readings behind them are not read again for each use."""
    folder = fresh_dir(figures.sparkSession, "figures")
    figures.write.parquet(folder)
    return figures.sparkSession.read.schema(figures.schema).parquet(folder)


def _unmatched(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The rows without an equal one among the others; NULLs are equal."""
    marked = others.select(*[F.col(c).alias(f"_{c}") for c in rows.columns])
    return rows.join(marked, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns], "left_anti")


def late_readings_restatement(
    weighings: DataFrame, last_id: int, mode_table: str, agreement_table: str, run_time: dt.time = RUN_TIME
) -> DataFrame:
    """Restate the days of both tables that readings above ``last_id`` change; returns what changed per day.

    The changes follow from the readings alone and every changed day is written as a
    whole, so a restart after a stop finds the same days and completes them. A day whose
    agreement row disappears is emptied. All other days keep their files.
    """
    days = days_touched(weighings, last_id, run_time)
    old_modes, old_agreement = map(_stored, daily_figures(weighings.where(F.col("weighing_id") <= last_id), days, run_time))
    modes, agreement = map(_stored, daily_figures(weighings, days, run_time))
    changed_modes = _unmatched(modes, old_modes).groupBy("report_date").agg(F.count("*").alias("mode_rows_changed"))
    differing = _unmatched(agreement, old_agreement).union(_unmatched(old_agreement, agreement)).select("report_date").distinct()
    changes = changed_modes.join(differing.withColumn("agreement_changed", F.lit(True)), "report_date", "full").select(
        "report_date",
        F.lit(last_id).cast("bigint").alias("last_id"),
        F.coalesce("mode_rows_changed", F.lit(0)).cast("bigint").alias("mode_rows_changed"),
        F.coalesce("agreement_changed", F.lit(False)).alias("agreement_changed"),
    )
    found = changes.collect()  # a row per changed day
    spark = weighings.sparkSession
    for table, rows, dates in (
        (mode_table, modes, [x.report_date for x in found if x.mode_rows_changed]),
        (agreement_table, agreement, [x.report_date for x in found if x.agreement_changed]),
    ):
        if dates:
            new = rows.where(F.col("report_date").isin(dates)).repartition("report_date")
            held = {x[0] for x in new.select("report_date").distinct().collect()}
            replace_days(new, table)
            for day in sorted(set(dates) - held):
                replace_day(spark.createDataFrame([], rows.schema), table, day)
    return spark.createDataFrame(found, changes.schema)


def publish_figures(weighings: DataFrame, mode_table: str, agreement_table: str, run_time: dt.time = RUN_TIME) -> None:
    """Fill both tables with the figures of every date of the history."""
    dates = weighings.select(F.to_date("created_at").alias("day")).where("day is not null").distinct().collect()
    modes, agreement = daily_figures(weighings, sorted(day_of(x.day) for x in dates), run_time)
    replace_days(modes.repartition("report_date"), mode_table)
    replace_days(agreement.repartition("report_date"), agreement_table)
