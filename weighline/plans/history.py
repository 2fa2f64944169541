"""Reports over many days, windows or run instants in one job.

Instead of looping over days on the driver, the day (or window, or run) is
added to the grouping keys, so one scan and one set of shuffles serves the
whole range however long it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, StructField, StructType, TimestampNTZType

from weighline.functions.time import at_or_before, date_lit, in_days, instant, on_day, report_day
from weighline.operators.agreement import (
    STATS,
    agreement_figures,
    distinct_elements,
    element_stats,
    joined_stats,
    max_diff,
    pair_sums,
    qualifies,
)
from weighline.operators.completeness import null_profile
from weighline.operators.round_robin import round_robin
from weighline.plans import reports as r
from weighline.schemas import SCALE_AGREEMENT_RUN

RUNS_BY_DAY = StructType(
    [
        StructField("run_day", DateType()),
        StructField("earlier_runs", IntegerType()),
        StructField("day_runs", ArrayType(TimestampNTZType())),
    ]
)
WINDOW_COLUMNS = ["window_start", "position", "weighing_id", "scale_id", "tare", "created_at"]


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("report_date", F.to_date("created_at"))


def scale_agreement_backfill(
    weighings: DataFrame,
    first_day,
    last_day,
    as_of,
    scale_a: int = r.CHECK_SCALE_A,
    scale_b: int = r.CHECK_SCALE_B,
    mode: int = r.AUTOMATIC_MODE,
    tolerance=r.TOLERANCE_KG,
) -> DataFrame:
    """The agreement row of every day in ``[first_day, last_day]``, side B up to ``as_of``.

    Side B is aggregated once per element and joined to side A per (day,
    element); a day without a qualifying element has no row.
    """
    days = in_days(weighings, first_day, last_day)
    a = element_stats(r.on_scale(_dated(days), scale_a), ["report_date"], mode)
    b = element_stats(r.on_scale(at_or_before(weighings, as_of), scale_b), mode=mode)
    pairs = joined_stats(a, b).where(qualifies(tolerance))
    counts = distinct_elements(_dated(r.on_scales(days, [scale_a, scale_b])), ["report_date"])
    return agreement_figures(pair_sums(pairs, ["report_date"]), counts, ["report_date"])


def all_days_agreement(
    weighings: DataFrame,
    scale_a: int = r.CHECK_SCALE_A,
    scale_b: int = r.CHECK_SCALE_B,
    mode: int = r.AUTOMATIC_MODE,
    tolerance=r.TOLERANCE_KG,
) -> DataFrame:
    """The agreement row of every date of a scale-A reading, side B the whole table."""
    rows = weighings.where(F.col("created_at").isNotNull())
    a = element_stats(r.on_scale(_dated(rows), scale_a), ["report_date"], mode)
    b = element_stats(r.on_scale(rows, scale_b), mode=mode)
    pairs = joined_stats(a, b).where(qualifies(tolerance))
    counts = distinct_elements(_dated(r.on_scales(rows, [scale_a, scale_b])), ["report_date"])
    return agreement_figures(pair_sums(pairs, ["report_date"]), counts, ["report_date"])


def mode_share_backfill(
    weighings: DataFrame, first_day, last_day, scales: Sequence[int] = r.REPORTED_SCALES
) -> DataFrame:
    """The mode-share rows of every day in ``[first_day, last_day]``."""
    rows = _dated(r.on_scales(in_days(weighings, first_day, last_day), scales))
    return mode_share_rows(rows)


def mode_share_rows(dated_readings: DataFrame) -> DataFrame:
    """Mode-share rows per ``report_date`` of readings that already carry it."""
    return r.mode_counts(dated_readings, ["report_date"]).select(
        "report_date", "reading_count", "share_pct", "mode", "scale_id"
    )


def missing_code_history_backfill(carcass_exports: DataFrame, first_day, last_day) -> DataFrame:
    """Missing-code figures of every day in the range that has export rows."""
    rows = _dated(in_days(carcass_exports, first_day, last_day))
    return r.missing_code_figures(rows, ["report_date"]).select(
        "report_date", "hist_total", "hist_missing", "hist_missing_pct"
    )


def tare_sample_windows(
    weighings: DataFrame,
    scales: Sequence[int] = r.REPORTED_SCALES,
    mode: int = r.AUTOMATIC_MODE,
    n: int = r.TARE_SAMPLE_SIZE,
    minutes: int = r.TARE_MINUTES,
    first=None,
    last=None,
) -> DataFrame:
    """The round-robin tare sample of every ``minutes`` window, optionally only ``first <= start < last``."""
    rows = r.tare_candidates(weighings.where(F.col("created_at").isNotNull()), scales, mode)
    if first is not None:
        rows = rows.where(F.col("created_at") >= F.lit(instant(first).isoformat(" ")).cast("timestamp_ntz"))
    if last is not None:
        rows = rows.where(F.col("created_at") < F.lit(instant(last).isoformat(" ")).cast("timestamp_ntz"))
    rows = rows.withColumn("window_start", F.window("created_at", f"{minutes} minutes").start)
    return round_robin(rows, ["window_start"], "scale_id", "weighing_id", n).select(WINDOW_COLUMNS)


def _runs(spark: SparkSession, runs: Iterable) -> tuple[list[dt.datetime], DataFrame]:
    instants = sorted({instant(x) for x in runs})
    df = spark.createDataFrame([(x, i + 1) for i, x in enumerate(instants)], "run_at timestamp_ntz, run_index int")
    return instants, df


def _runs_by_day(spark: SparkSession, instants: list[dt.datetime]) -> DataFrame:
    """Per calendar day from the first run to the last: the runs of earlier days, and the day's own runs."""
    own = {day: list(runs) for day, runs in groupby(instants, dt.datetime.date)}
    days, earlier = [], 0
    for offset in range((instants[-1].date() - instants[0].date()).days + 1):
        day = instants[0].date() + dt.timedelta(days=offset)
        days.append({"run_day": day, "earlier_runs": earlier, "day_runs": own.get(day, [])})
        earlier += len(own.get(day, []))
    kinds = pa.schema(
        [("run_day", pa.date32()), ("earlier_runs", pa.int32()), ("day_runs", pa.list_(pa.timestamp("us")))]
    )
    return spark.createDataFrame(pa.Table.from_pylist(days, kinds), RUNS_BY_DAY)


def tare_sample_replay(
    weighings: DataFrame,
    runs: Iterable,
    scales: Sequence[int] = r.REPORTED_SCALES,
    mode: int = r.AUTOMATIC_MODE,
    minutes: int = r.TARE_MINUTES,
    n: int = r.TARE_SAMPLE_SIZE,
) -> DataFrame:
    """The tare sample of each run instant, with ``run_at`` and its ``position``.

    Each run reads ``[run - minutes, run]``, which touches at most two
    ``minutes``-wide buckets, so readings meet their runs through an
    equi-join on the bucket instead of a range join over all runs.
    """
    spark = weighings.sparkSession
    if isinstance(runs, DataFrame):
        run_df = runs.select(F.col("run_at").cast("timestamp_ntz").alias("run_at")).distinct()
    else:
        _, run_df = _runs(spark, runs)
    span = F.make_dt_interval(mins=F.lit(minutes))
    width = f"{minutes} minutes"
    run_buckets = run_df.select(
        "run_at",
        F.explode(
            F.array_distinct(
                F.array(
                    F.window(F.col("run_at") - span, width).start,
                    F.window(F.col("run_at"), width).start,
                )
            )
        ).alias("bucket"),
    )
    rows = r.tare_candidates(weighings.where(F.col("created_at").isNotNull()), scales, mode)
    rows = rows.withColumn("bucket", F.window("created_at", width).start)
    joined = rows.join(run_buckets, "bucket").where(
        (F.col("created_at") >= F.col("run_at") - span) & (F.col("created_at") <= F.col("run_at"))
    )
    return round_robin(joined, ["run_at"], "scale_id", "weighing_id", n).select(
        "run_at", "position", "weighing_id", "scale_id", "tare", "created_at"
    )


def scale_agreement_replay(
    weighings: DataFrame,
    runs: Iterable,
    scale_a: int = r.CHECK_SCALE_A,
    scale_b: int = r.CHECK_SCALE_B,
    mode: int = r.AUTOMATIC_MODE,
    tolerance=r.TOLERANCE_KG,
) -> DataFrame:
    """The agreement row each run instant would have reported, as its clock saw the history.

    Side B differs per run (all scale-B readings up to that run). Rather than
    scan B once per run, each B reading is assigned to the first run that sees
    it, B is aggregated per (element, run), and a running total over the runs
    in order gives every run its cumulative B statistics. The running window
    holds at most two rows per run and element, so a hot element stays small.
    """
    spark = weighings.sparkSession
    instants, run_df = _runs(spark, runs)
    if not instants:
        return spark.createDataFrame([], SCALE_AGREEMENT_RUN)
    run_df = run_df.withColumn("report_date", F.date_sub(F.to_date("run_at"), 1))
    first = min(instants).date() - dt.timedelta(days=1)
    last = max(instants).date() - dt.timedelta(days=1)

    days = _dated(in_days(weighings, first, last)).join(
        run_df.select("report_date").distinct(), "report_date", "left_semi"
    )
    a_day = element_stats(r.on_scale(days, scale_a), ["report_date"], mode)
    a = a_day.join(run_df, "report_date")
    counts = distinct_elements(r.on_scales(days, [scale_a, scale_b]), ["report_date"]).join(run_df, "report_date")

    # Each side-B reading belongs to the first run at or after it: its index
    # is one more than the number of runs before it. Days before the first run
    # are not in the table of days and have none.
    b_rows = r.on_scale(at_or_before(weighings, max(instants)), scale_b).join(
        _runs_by_day(spark, instants), F.to_date("created_at") == F.col("run_day"), "left"
    )
    before = F.col("earlier_runs") + F.size(F.filter("day_runs", lambda x: x < F.col("created_at")))
    b_rows = b_rows.withColumn("run_index", F.coalesce(before, F.lit(0)) + 1)
    b_parts = element_stats(b_rows, ["run_index"], mode)

    # One ordered list per element: its side-B parts (kind 0) and the runs
    # asking for it (kind 1, carrying the side-A statistics). Sorted by run
    # and kind, the running totals at a request are side B up to that run.
    requests = a.select(
        "element_id", "run_index", F.lit(1).alias("kind"),
        *[F.lit(None).cast(b_parts.schema[c].dataType).alias(c) for c in STATS],
        *[F.col(c).alias(f"a_{c}") for c in STATS], "run_at", "report_date",
    )
    parts = b_parts.select(
        "element_id", "run_index", F.lit(0).alias("kind"), *STATS,
        *[F.lit(None).cast(a.schema[c].dataType).alias(f"a_{c}") for c in STATS],
        F.lit(None).cast("timestamp_ntz").alias("run_at"), F.lit(None).cast("date").alias("report_date"),
    )
    upto = Window.partitionBy("element_id").orderBy("run_index", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = requests.unionByName(parts).select(
        "element_id", "run_at", "report_date", "kind",
        *[F.col(f"a_{c}") for c in STATS],
        F.sum("n").over(upto).alias("b_n"),
        F.sum("c").over(upto).alias("b_c"),
        F.sum("s").over(upto).alias("b_s"),
        F.max("m").over(upto).alias("b_m"),
    ).where((F.col("kind") == 1) & F.col("b_n").isNotNull())
    sums = pair_sums(cumulative.where(qualifies(tolerance)), ["run_at", "report_date"])
    return agreement_figures(sums, counts.select("run_at", "report_date", "element_count"), ["run_at", "report_date"])


def scale_agreement_tolerance_sweep(
    weighings: DataFrame,
    as_of,
    tolerances: Sequence = (1, 2, 5, 10),
    scale_a: int = r.CHECK_SCALE_A,
    scale_b: int = r.CHECK_SCALE_B,
    mode: int = r.AUTOMATIC_MODE,
) -> DataFrame:
    """The agreement row under each tolerance band, from one pass over the elements.

    An element that qualifies under band t qualifies under every wider band,
    so each element is filed under the narrowest band it fits, the bands are
    summed, and each band's figures add up the narrower ones.
    """
    bands = sorted({Decimal(str(t)) for t in tolerances})
    day = report_day(as_of)
    a, b = r.agreement_sides(weighings, as_of, scale_a, scale_b, mode)
    gap = F.abs(max_diff())
    narrowest = None
    for t in reversed(bands):
        narrowest = F.when(gap <= F.lit(t), F.lit(t)).otherwise(narrowest) if narrowest is not None else F.when(
            gap <= F.lit(t), F.lit(t)
        )
    filed = joined_stats(a, b).withColumn("band", narrowest).where(F.col("band").isNotNull())
    per_band = pair_sums(filed, ["band"])
    wider = F.filter(F.array(*[F.lit(t) for t in bands]), lambda x: x >= F.col("band"))
    sums = (
        per_band.withColumn("tolerance", F.explode(wider))
        .groupBy("tolerance")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("diff_sum_milli").alias("diff_sum_milli"),
            F.sum("weighed_pairs").alias("weighed_pairs"),
        )
        .withColumn("report_date", date_lit(day))
    )
    counts = distinct_elements(
        r.on_scales(on_day(weighings, day), [scale_a, scale_b]).withColumn("report_date", date_lit(day)),
        ["report_date"],
    )
    figures = agreement_figures(sums, counts, ["report_date"], extra=["tolerance"])
    return figures.select(
        F.col("tolerance").cast("int").alias("tolerance_kg"),
        "report_date", "pair_count", "element_count", "pair_pct", "avg_diff",
    )


def scale_pair_agreement_matrix(
    weighings: DataFrame,
    as_of,
    scales: Sequence[int] = r.REPORTED_SCALES,
    mode: int = r.AUTOMATIC_MODE,
    tolerance=r.TOLERANCE_KG,
) -> DataFrame:
    """The agreement row of every ordered pair of different listed scales.

    Per-element statistics are computed once per scale and joined element to
    element, so each element meets at most ``len(scales)`` rows. The distinct
    elements of a pair are counted from each element's set of scales that day,
    kept as a bit mask: there are at most ``2**len(scales)`` masks.
    """
    scales = list(scales)
    day = report_day(as_of)
    day_rows = r.on_scales(on_day(weighings, day), scales)
    a = element_stats(day_rows, ["scale_id"], mode).withColumnRenamed("scale_id", "scale_a")
    b_rows = r.on_scales(at_or_before(weighings, as_of), scales)
    b = element_stats(b_rows, ["scale_id"], mode).withColumnRenamed("scale_id", "scale_b")
    pairs = (
        joined_stats(a, b)
        .where((F.col("scale_a") != F.col("scale_b")) & qualifies(tolerance))
        .withColumn("report_date", date_lit(day))
    )
    sums = pair_sums(pairs, ["scale_a", "scale_b", "report_date"])

    index = (F.array_position(F.array(*[F.lit(s) for s in scales]), F.col("scale_id")) - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), index)
    masks = (
        day_rows.where(F.col("element_id").isNotNull())
        .groupBy("element_id")
        .agg(F.bit_or(bit).alias("mask"))
        .groupBy("mask")
        .agg(F.count(F.lit(1)).alias("elements"))
    )
    ordered = F.array(*[
        F.struct(F.lit(x).alias("scale_a"), F.lit(y).alias("scale_b"), F.lit((1 << i) | (1 << j)).cast("bigint").alias("bits"))
        for i, x in enumerate(scales) for j, y in enumerate(scales) if i != j
    ])
    counts = (
        masks.select("mask", "elements", F.explode(ordered).alias("p"))
        .where((F.col("mask").bitwiseAND(F.col("p.bits"))) != 0)
        .groupBy(F.col("p.scale_a").alias("scale_a"), F.col("p.scale_b").alias("scale_b"))
        .agg(F.sum("elements").alias("element_count"))
        .withColumn("report_date", date_lit(day))
    )
    return agreement_figures(sums, counts, ["scale_a", "scale_b", "report_date"])


def report_completeness(
    weighings: DataFrame, carcass_exports: DataFrame, live_matrix_counts: DataFrame, as_of
) -> DataFrame:
    """Row and NULL counts of each daily report for one run instant."""
    profiles = [
        null_profile(r.scale_agreement(weighings, as_of), "scale_agreement"),
        null_profile(r.mode_share(weighings, as_of), "mode_share"),
        null_profile(r.tare_sample(weighings, as_of), "tare_sample"),
        null_profile(r.missing_code_live(live_matrix_counts, as_of), "missing_code_live"),
        null_profile(r.missing_code_history(carcass_exports, as_of), "missing_code_history"),
        null_profile(r.missing_code_report(live_matrix_counts, carcass_exports, as_of), "missing_code_report"),
    ]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out
