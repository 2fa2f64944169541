"""Data-quality views of the weighing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighline.functions.time import at_or_before, ntz
from weighline.plans.reports import tare_candidates

#: A scale whose clock was reset stamps its readings with the first days of 2000.
CLOCKS_SET_SINCE = "2001-01-01"
REPEAT_KEY = ["element_id", "scale_id", "mode", "net_weight"]


def duplicate_readings(weighings: DataFrame, seconds: int = 2, bucket_seconds: int = 60) -> DataFrame:
    """Readings stored twice: the previous reading of the same element, scale, mode and weight
    has a lower id and was taken at most ``seconds`` earlier.

    One row per repeat, with the id of the reading it repeats and the delay in
    microseconds. A missing mode or weight equals another missing one. Rows are ordered within (key, ``bucket_seconds`` window);
    a reading in the last ``seconds`` of its window is also copied into the
    next window, where it may be the predecessor of that window's first
    readings. So every possible predecessor is seen, no pairs are formed, only
    about ``seconds / bucket_seconds`` of the rows are copied, and each
    ordered group holds one scale's identical weights of one element in one
    window, however hot the element.
    """
    if bucket_seconds < seconds:
        raise ValueError("bucket_seconds must be at least seconds")
    width = f"{bucket_seconds} seconds"
    rows = weighings.where(
        F.col("created_at").isNotNull() & F.col("element_id").isNotNull() & F.col("scale_id").isNotNull()
    ).select("weighing_id", *REPEAT_KEY, "created_at")
    own = rows.withColumn("bucket", F.window("created_at", width).start).withColumn("own", F.lit(True))
    step = F.make_dt_interval(secs=F.lit(bucket_seconds))
    reach = F.make_dt_interval(secs=F.lit(bucket_seconds - seconds))
    carried = (
        own.where(F.col("created_at") >= F.col("bucket") + reach)
        .withColumn("bucket", F.col("bucket") + step)
        .withColumn("own", F.lit(False))
    )
    order = Window.partitionBy(*REPEAT_KEY, "bucket").orderBy("created_at", "weighing_id")
    framed = own.unionByName(carried).select(
        "*",
        F.lag("weighing_id").over(order).alias("repeats_id"),
        F.lag("created_at").over(order).alias("_before"),
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("_before"), F.col("created_at"))
    return framed.where(
        F.col("own") & (F.col("repeats_id") < F.col("weighing_id")) & (delay <= F.lit(seconds * 1_000_000))
    ).select("weighing_id", "repeats_id", *REPEAT_KEY, "created_at", delay.alias("delay_us"))


def late_readings(weighings: DataFrame, id_range: int = 1 << 20) -> DataFrame:
    """Readings that arrived late: some reading with a lower id has a later ``created_at``.

    ``lateness_us`` is how far the reading lies behind the latest time
    stamped before it in id order. That running maximum over the whole
    history is computed without ordering the table in one task: ids are cut
    into ranges of ``id_range`` consecutive ids (ids are unique, so no range
    holds more rows than that), each range's latest time is combined into a
    running maximum over the ranges (one small row per range), and within a
    range a window ordered by id adds the earlier rows of the same range.
    """
    rows = weighings.where(F.col("created_at").isNotNull()).select(
        "weighing_id", "scale_id", "created_at", F.floor(F.col("weighing_id") / F.lit(id_range)).alias("id_block")
    )
    blocks = rows.groupBy("id_block").agg(F.max("created_at").alias("block_latest"))
    before_block = blocks.select(
        "id_block",
        F.max("block_latest").over(Window.orderBy("id_block").rowsBetween(Window.unboundedPreceding, -1)).alias(
            "latest_before_block"
        ),
    )
    in_block = Window.partitionBy("id_block").orderBy("weighing_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.col("latest_before_block"), F.max("created_at").over(in_block))
    return (
        rows.join(before_block, "id_block")
        .select("weighing_id", "scale_id", "created_at", latest.alias("latest_before"))
        .where(F.col("created_at") < F.col("latest_before"))
        .select(
            "weighing_id",
            "scale_id",
            "created_at",
            "latest_before",
            F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("latest_before")).alias("lateness_us"),
        )
    )


def late_readings_daily(weighings: DataFrame, id_range: int = 1 << 20) -> DataFrame:
    """Per date of ``created_at``: readings, how many arrived late, and the largest lateness."""
    per_day = weighings.where(F.col("created_at").isNotNull()).groupBy(
        F.to_date("created_at").alias("report_date")
    ).agg(F.count(F.lit(1)).alias("readings"))
    late = (
        late_readings(weighings, id_range)
        .groupBy(F.to_date("created_at").alias("report_date"))
        .agg(F.count(F.lit(1)).alias("late_readings"), F.max("lateness_us").alias("max_lateness_us"))
    )
    return per_day.join(late, "report_date", "left").select(
        "report_date",
        "readings",
        F.coalesce("late_readings", F.lit(0)).cast("bigint").alias("late_readings"),
        "max_lateness_us",
    )


def export_lag_daily(weighings: DataFrame, carcass_exports: DataFrame, scale: int = 49) -> DataFrame:
    """Per date of a carcass's first export: how long after its first reading on ``scale`` it was exported.

    Both sides are first reduced to one row per element (its first reading,
    its first export), so the join is one row to one row whatever the
    element. ``exported`` counts elements first exported that day,
    ``weighed`` those of them with a reading on the scale, ``mean_lag_s`` is
    the exact mean lag in seconds, ``median_lag_s`` and ``p90_lag_s`` are
    approximate percentiles, and ``exported_before_weighing`` counts elements
    whose export precedes their first reading. The untagged element 0 is no carcass and
    is left out, as are readings of a scale whose clock was reset.
    """
    tagged = F.col("element_id").isNotNull() & (F.col("element_id") != 0)
    first_reading = (
        weighings.where((F.col("scale_id") == F.lit(scale)) & tagged & (F.col("created_at") >= ntz(CLOCKS_SET_SINCE)))
        .groupBy("element_id")
        .agg(F.min("created_at").alias("weighed_at"))
    )
    first_export = (
        carcass_exports.where(tagged & F.col("created_at").isNotNull())
        .groupBy("element_id")
        .agg(F.min("created_at").alias("exported_at"))
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("weighed_at"), F.col("exported_at"))
    joined = first_export.join(first_reading, "element_id", "left").select(
        F.to_date("exported_at").alias("report_date"), "weighed_at", lag.alias("lag_us")
    )
    seconds = F.col("lag_us") / F.lit(1_000_000)
    return joined.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("exported"),
        F.count("weighed_at").alias("weighed"),
        (F.sum("lag_us") / F.count("lag_us") / F.lit(1_000_000)).cast("double").alias("mean_lag_s"),
        F.percentile_approx(seconds, 0.5, 10_000).cast("double").alias("median_lag_s"),
        F.percentile_approx(seconds, 0.9, 10_000).cast("double").alias("p90_lag_s"),
        F.count_if(F.col("lag_us") < 0).alias("exported_before_weighing"),
    )


def tare_board_freshness(tare_board: DataFrame, weighings: DataFrame, as_of) -> DataFrame:
    """How far the tare board lags the readings at ``as_of``, to catch a stalled tare job.

    ``board_latest`` is the newest reading time on the board, ``readings_latest``
    the newest eligible tare reading (automatic mode, reported scale) up to
    ``as_of``, ``behind_us`` the gap between them and ``newer_readings`` how
    many eligible readings are newer than anything on the board. The board's
    newest time is one value read first; the rest is one ungrouped aggregate.
    """
    latest = tare_board.agg(F.max("created_at")).first()[0]
    board_latest = ntz(latest) if latest is not None else F.lit(None).cast("timestamp_ntz")
    eligible = tare_candidates(at_or_before(weighings, as_of))
    newer = F.coalesce(F.col("created_at") > board_latest, F.lit(True))
    return eligible.agg(
        F.max("created_at").alias("readings_latest"),
        F.count_if(newer).alias("newer_readings"),
    ).select(
        ntz(as_of).alias("run_at"),
        board_latest.alias("board_latest"),
        "readings_latest",
        F.timestamp_diff("MICROSECOND", board_latest, F.col("readings_latest")).alias("behind_us"),
        "newer_readings",
    )


def mode_changes_daily(weighings: DataFrame, mode: int = 3, block: str = "1 minute") -> DataFrame:
    """Per scale and day: readings in and out of ``mode`` and how often the scale left it.

    An exit is a reading not in ``mode`` whose predecessor on the same scale
    that day (in time order, ties by id; readings without a mode are left out)
    was in ``mode``. A scale-day can be large, so it is never ordered in one
    task: readings are ordered within ``block``-wide time blocks, and each
    block's last mode reaches the next block through a per-day window over
    the block summaries (at most 1,440 one-minute blocks a day).
    """
    rows = weighings.where(
        F.col("created_at").isNotNull() & F.col("mode").isNotNull() & F.col("scale_id").isNotNull()
    ).select(
        "weighing_id", "scale_id", "mode", "created_at",
        F.to_date("created_at").alias("report_date"),
        F.window("created_at", block).start.alias("block"),
    )
    order = F.struct("created_at", "weighing_id")
    blocks = rows.groupBy("scale_id", "report_date", "block").agg(F.max_by("mode", order).alias("last_mode"))
    carried = blocks.select(
        "scale_id", "report_date", "block",
        F.lag("last_mode").over(Window.partitionBy("scale_id", "report_date").orderBy("block")).alias("before_block"),
    )
    in_block = Window.partitionBy("scale_id", "report_date", "block").orderBy("created_at", "weighing_id")
    previous = F.coalesce(F.lag("mode").over(in_block), F.col("before_block"))
    exits = (previous == F.lit(mode)) & (F.col("mode") != F.lit(mode))
    return (
        rows.join(carried, ["scale_id", "report_date", "block"])
        .select("report_date", "scale_id", "mode", exits.alias("exit"))
        .groupBy("report_date", "scale_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("mode") == F.lit(mode)).alias("in_mode"),
            F.count_if(F.col("mode") != F.lit(mode)).alias("out_of_mode"),
            F.count_if(F.col("exit")).alias("exits"),
        )
    )
