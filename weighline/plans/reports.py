"""The weighing-line reports for one run instant.

Every function takes input DataFrames and the run instant ``as_of`` and
returns a lazy DataFrame; nothing is collected. ``day`` is always the
calendar day before ``as_of``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighline.functions.numeric import truncated_percent
from weighline.functions.time import (
    at_or_before,
    date_lit,
    in_trailing_minutes,
    instant,
    on_day,
    report_day,
)
from weighline.operators.agreement import (
    agreement_figures,
    distinct_elements,
    element_stats,
    joined_stats,
    max_diff,
    pair_sums,
    qualifies,
)
from weighline.operators.round_robin import round_robin
from weighline.operators.shares import share_of_partition
from weighline.schemas import WEIGHINGS

# The check scales CBS1 and CBS2, and the scales on the mode and tare dashboards.
CHECK_SCALE_A = 48
CHECK_SCALE_B = 49
REPORTED_SCALES = (22, 26, 27, 48, 49)
AUTOMATIC_MODE = 3
TOLERANCE_KG = 5
TARE_MINUTES = 30
TARE_SAMPLE_SIZE = 5
MISSING_LIVE_CODE = 0


def on_scale(df: DataFrame, scale: int) -> DataFrame:
    """Readings of one scale."""
    return df.where(F.col("scale_id") == F.lit(scale))


def on_scales(df: DataFrame, scales: Sequence[int]) -> DataFrame:
    """Readings of the listed scales (a NULL scale is in no list)."""
    return df.where(F.col("scale_id").isin(list(scales)))


def among_elements(rows: DataFrame) -> Column:
    """Whether an element is untagged (0) or within the range of the tagged elements of ``rows``.

    Ids rise with time, so this leaves most of a long history out before it is
    aggregated; the range is found while the query runs.
    """
    tagged = rows.where(F.col("element_id") != 0)
    lowest, highest = (tagged.select(end("element_id")).scalar() for end in (F.min, F.max))
    return (F.col("element_id") == 0) | F.col("element_id").between(lowest, highest)


def agreement_sides(
    weighings: DataFrame,
    as_of,
    scale_a: int = CHECK_SCALE_A,
    scale_b: int = CHECK_SCALE_B,
    mode: int = AUTOMATIC_MODE,
) -> tuple[DataFrame, DataFrame]:
    """Per-element statistics of side A (scale A on ``day``) and side B (scale B up to ``as_of``).

    Side B has no lower time bound: a partner may have been weighed on any
    earlier date, or after midnight on the next one. AQE broadcasts the day's
    side when it is measured to be small.
    """
    day = report_day(as_of)
    a_rows = on_scale(on_day(weighings, day), scale_a).where(F.col("element_id").isNotNull())
    a = element_stats(a_rows, mode=mode)
    b_rows = on_scale(at_or_before(weighings, as_of), scale_b)
    b = element_stats(b_rows.where(among_elements(a_rows)), mode=mode)
    return a, b


def scale_agreement(
    weighings: DataFrame,
    as_of,
    scale_a: int = CHECK_SCALE_A,
    scale_b: int = CHECK_SCALE_B,
    mode: int = AUTOMATIC_MODE,
    tolerance=TOLERANCE_KG,
) -> DataFrame:
    """How well two scales agreed on the day before ``as_of``; no row if no element qualifies.

    An element qualifies when its largest mode-``mode`` weight on A that day and
    on B up to ``as_of`` differ by at most ``tolerance``. ``pair_count`` counts
    every A x B reading pair of qualifying elements in any mode, ``element_count``
    the distinct elements seen on either scale that day, and ``avg_diff`` the
    mean A - B weight over pairs with both weights.
    """
    day = report_day(as_of)
    a, b = agreement_sides(weighings, as_of, scale_a, scale_b, mode)
    pairs = joined_stats(a, b).where(qualifies(tolerance)).withColumn("report_date", date_lit(day))
    counts = distinct_elements(
        on_scales(on_day(weighings, day), [scale_a, scale_b]).withColumn("report_date", date_lit(day)),
        ["report_date"],
    )
    return agreement_figures(pair_sums(pairs, ["report_date"]), counts, ["report_date"])


def element_agreement_detail(
    weighings: DataFrame,
    as_of,
    scale_a: int = CHECK_SCALE_A,
    scale_b: int = CHECK_SCALE_B,
    mode: int = AUTOMATIC_MODE,
    tolerance=TOLERANCE_KG,
) -> DataFrame:
    """Per element seen on scale A that day: its readings on each side, maxima, and what it adds."""
    a, b = agreement_sides(weighings, as_of, scale_a, scale_b, mode)
    joined = joined_stats(a, b, how="left")
    b_readings = F.coalesce(F.col("b_n"), F.lit(0)).cast("bigint")
    return joined.select(
        date_lit(report_day(as_of)).alias("report_date"),
        "element_id",
        F.col("a_n").cast("bigint").alias("a_readings"),
        b_readings.alias("b_readings"),
        F.col("a_m").alias("a_max"),
        F.col("b_m").alias("b_max"),
        qualifies(tolerance).alias("qualifies"),
        (F.col("a_n") * b_readings).alias("pair_count"),
    )


def qualified_elements(
    weighings: DataFrame,
    as_of,
    scale_a: int = CHECK_SCALE_A,
    scale_b: int = CHECK_SCALE_B,
    mode: int = AUTOMATIC_MODE,
    tolerance=TOLERANCE_KG,
) -> DataFrame:
    """The elements whose two mode maxima lie within the tolerance band."""
    a, b = agreement_sides(weighings, as_of, scale_a, scale_b, mode)
    return (
        joined_stats(a, b)
        .where(qualifies(tolerance))
        .select(
            date_lit(report_day(as_of)).alias("report_date"),
            "element_id",
            F.col("a_m").alias("a_max"),
            F.col("b_m").alias("b_max"),
            max_diff().cast("decimal(13,3)").alias("max_diff"),
        )
    )


def mode_counts(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Readings per (keys, scale, mode) with each mode's share of its scale."""
    counts = readings.groupBy(*keys, "scale_id", "mode").agg(F.count(F.lit(1)).alias("reading_count"))
    return share_of_partition(counts, "reading_count", [*keys, "scale_id"])


def mode_share(weighings: DataFrame, as_of, scales: Sequence[int] = REPORTED_SCALES) -> DataFrame:
    """Readings per scale and mode on the day before ``as_of``, with the mode's share of the scale.

    A NULL mode is a group of its own. Rows come ordered by scale, then mode
    with NULL first.
    """
    day = report_day(as_of)
    shares = mode_counts(on_scales(on_day(weighings, day), scales))
    return shares.select(
        date_lit(day).alias("report_date"),
        "reading_count",
        "share_pct",
        "mode",
        "scale_id",
    ).orderBy(F.col("scale_id").asc_nulls_first(), F.col("mode").asc_nulls_first())


def tare_candidates(
    weighings: DataFrame, scales: Sequence[int] = REPORTED_SCALES, mode: int = AUTOMATIC_MODE
) -> DataFrame:
    """Readings that may enter a tare sample: automatic mode on a reported scale."""
    return on_scales(weighings, scales).where(F.col("mode") == F.lit(mode))


def tare_sample(
    weighings: DataFrame,
    as_of,
    scales: Sequence[int] = REPORTED_SCALES,
    mode: int = AUTOMATIC_MODE,
    minutes: int = TARE_MINUTES,
    n: int = TARE_SAMPLE_SIZE,
) -> DataFrame:
    """Up to ``n`` tare readings of the last ``minutes``, dealt round-robin over the scales by id.

    Each active scale's lowest-id reading comes first; with fewer than ``n``
    active scales, second and later readings fill the remaining places.
    """
    eligible = tare_candidates(in_trailing_minutes(weighings, as_of, minutes), scales, mode)
    sample = round_robin(eligible, [], "scale_id", "weighing_id", n)
    return sample.orderBy("position").select("weighing_id", "scale_id", "tare", "created_at")


def missing_code_live(live_matrix_counts: DataFrame, as_of, missing_code: int = MISSING_LIVE_CODE) -> DataFrame:
    """The live view's count under the code that means "missing", labelled with the report day.

    Nothing is filtered by time or summed: each matching view row gives a row.
    """
    return live_matrix_counts.where(F.col("matrix_code") == F.lit(missing_code)).select(
        date_lit(report_day(as_of)).alias("report_date"),
        F.col("carcass_count").alias("live_missing"),
    )


def missing_code_figures(exports: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exported records with an element id, those without a matrix code, and the whole percentage."""
    return (
        exports.groupBy(*keys)
        .agg(
            F.count("element_id").alias("hist_total"),
            F.count(F.when(F.col("matrix_code").isNull(), F.col("element_id"))).alias("hist_missing"),
        )
        .withColumn("hist_missing_pct", truncated_percent(F.col("hist_missing"), F.col("hist_total")))
    )


def missing_code_history(carcass_exports: DataFrame, as_of) -> DataFrame:
    """Yesterday's exported records, how many lack a matrix code, and that share truncated to an integer.

    Always one row: an empty day gives (0, 0, NULL). Code 0 is a code here;
    only NULL is missing.
    """
    day = report_day(as_of)
    return missing_code_figures(on_day(carcass_exports, day)).select(
        "hist_total", "hist_missing", "hist_missing_pct"
    )


def missing_code_report(
    live_matrix_counts: DataFrame,
    carcass_exports: DataFrame,
    as_of,
    missing_code: int = MISSING_LIVE_CODE,
) -> DataFrame:
    """Live and history missing-code figures side by side; no row when the live view has no such code.

    Where the view repeats the code, the smallest count is taken so the
    report is deterministic.
    """
    day = report_day(as_of)
    live = (
        missing_code_live(live_matrix_counts, as_of, missing_code)
        .groupBy("report_date")
        .agg(F.min("live_missing").alias("live_missing"))
    )
    hist = missing_code_history(carcass_exports, as_of).withColumn("report_date", date_lit(day))
    return live.join(hist, "report_date", "inner").select(
        "live_missing", "hist_total", "hist_missing", "hist_missing_pct", "report_date"
    )


def history_matrix_counts(carcass_exports: DataFrame, as_of) -> DataFrame:
    """Yesterday's exported records with an element id, per matrix code (NULL code its own row)."""
    day = report_day(as_of)
    return (
        on_day(carcass_exports, day)
        .where(F.col("element_id").isNotNull())
        .groupBy("matrix_code")
        .agg(F.count(F.lit(1)).alias("carcass_count"))
        .select(date_lit(day).alias("report_date"), "matrix_code", "carcass_count")
    )


def daily_element_counts(
    weighings: DataFrame, scales: Sequence[int] = (CHECK_SCALE_A, CHECK_SCALE_B)
) -> DataFrame:
    """Exact distinct elements seen on ``scales`` per calendar date, over the whole history."""
    rows = on_scales(weighings, scales).where(F.col("created_at").isNotNull())
    return distinct_elements(rows.withColumn("report_date", F.to_date("created_at")), ["report_date"])


SKETCH_LG_K = 14


def element_count_sketches(
    weighings: DataFrame,
    scales: Sequence[int] = (CHECK_SCALE_A, CHECK_SCALE_B),
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """One HyperLogLog sketch of the distinct elements on ``scales`` per calendar date.

    A sketch has a fixed size (``2**lg_k`` registers; 14 gives about 0.8%
    standard error) and sketches merge, so a table of daily sketches answers
    distinct counts over any range of days without reading the readings again.
    """
    rows = (
        on_scales(weighings, scales)
        .where(F.col("created_at").isNotNull() & F.col("element_id").isNotNull())
        .withColumn("report_date", F.to_date("created_at"))
    )
    return rows.groupBy("report_date").agg(F.hll_sketch_agg("element_id", lg_k).alias("sketch"))


def daily_element_counts_approx(
    weighings: DataFrame,
    scales: Sequence[int] = (CHECK_SCALE_A, CHECK_SCALE_B),
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Estimated distinct elements per date, read from each date's sketch.

    Each task keeps one fixed-size sketch per date instead of the set of ids,
    so the cost does not grow with the number of distinct carcasses.
    """
    return element_count_sketches(weighings, scales, lg_k).select(
        "report_date", F.hll_sketch_estimate("sketch").cast("double").alias("element_count")
    )


def weekly_element_counts_approx(sketches: DataFrame) -> DataFrame:
    """Estimated distinct elements per week (starting Monday), by merging the daily sketches."""
    week = F.date_trunc("week", F.col("report_date")).cast("date")
    return (
        sketches.groupBy(week.alias("week_start"))
        .agg(F.hll_union_agg("sketch", True).alias("sketch"), F.count(F.lit(1)).alias("days"))
        .select("week_start", "days", F.hll_sketch_estimate("sketch").cast("double").alias("element_count"))
    )


def previous_day_readings(weighings: DataFrame, as_of) -> DataFrame:
    """Every reading taken on the calendar day before ``as_of`` (not the last 24 hours)."""
    return on_day(weighings, report_day(as_of)).select(WEIGHINGS.fieldNames())


def trailing_minutes_readings(weighings: DataFrame, as_of, minutes: int = TARE_MINUTES) -> DataFrame:
    """Every reading with ``as_of - minutes <= created_at <= as_of``."""
    return in_trailing_minutes(weighings, as_of, minutes).select(WEIGHINGS.fieldNames())


def weighing_completeness_daily(weighings: DataFrame) -> DataFrame:
    """Per date and scale: readings, and how many lack each field the reports use."""
    def missing(c: str):
        return F.count_if(F.col(c).isNull()).alias(f"null_{c}")

    return (
        weighings.withColumn("report_date", F.to_date("created_at"))
        .groupBy("report_date", "scale_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("element_id").isNull()).alias("null_element"),
            missing("mode"),
            missing("net_weight"),
            missing("tare"),
        )
    )


def check_scale_outliers(
    weighings: DataFrame,
    as_of,
    scale_a: int = CHECK_SCALE_A,
    scale_b: int = CHECK_SCALE_B,
    mode: int = AUTOMATIC_MODE,
    tolerance=TOLERANCE_KG,
) -> DataFrame:
    """Carcasses whose two check-scale maxima differ by more than the tolerance: the wide disagreements.

    These are the elements with both mode maxima set that the agreement
    report leaves out, with their weights and reading counts, so a low
    agreement ratio can be traced to carcasses.
    """
    a, b = agreement_sides(weighings, as_of, scale_a, scale_b, mode)
    gap = max_diff()
    return (
        joined_stats(a, b)
        .where(gap.isNotNull() & ~qualifies(tolerance))
        .select(
            date_lit(report_day(as_of)).alias("report_date"),
            "element_id",
            F.col("a_m").alias("a_max"),
            F.col("b_m").alias("b_max"),
            gap.cast("decimal(13,3)").alias("max_diff"),
            F.col("a_n").cast("bigint").alias("a_readings"),
            F.col("b_n").cast("bigint").alias("b_readings"),
        )
    )


def tare_drift_daily(
    weighings: DataFrame, scales: Sequence[int] = REPORTED_SCALES, mode: int = AUTOMATIC_MODE
) -> DataFrame:
    """Per date and reported scale: automatic-mode readings with a tare, and their mean, lowest and highest tare.

    Hook tares sit near a fixed value per scale, so a moving mean or a wide
    range shows a scale or its hooks drifting. The mean is exact, rounded
    half away from zero to three places.
    """
    from weighline.functions.numeric import WHOLE, rounded_ratio, unscaled

    rows = tare_candidates(weighings.where(F.col("created_at").isNotNull() & F.col("tare").isNotNull()), scales, mode)
    return (
        rows.groupBy(F.to_date("created_at").alias("report_date"), "scale_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("tare").alias("_sum"),
            F.min("tare").alias("min_tare"),
            F.max("tare").alias("max_tare"),
        )
        .select(
            "report_date",
            "scale_id",
            "readings",
            rounded_ratio(unscaled(F.col("_sum"), 3), F.col("readings").cast(WHOLE) * 1000, 3, 12).alias("mean_tare"),
            "min_tare",
            "max_tare",
        )
    )


def scale_agreement_by_hour(
    weighings: DataFrame,
    as_of,
    scale_a: int = CHECK_SCALE_A,
    scale_b: int = CHECK_SCALE_B,
    mode: int = AUTOMATIC_MODE,
    tolerance=TOLERANCE_KG,
) -> DataFrame:
    """The agreement figures per hour of the report day, to see when in a shift the scales drift apart.

    Side A is the hour's scale-A readings and side B, as in the daily report,
    all scale-B readings up to ``as_of``; an element qualifies within an hour
    on that hour's mode maximum. ``element_count`` counts the distinct
    elements seen on either scale in the hour. An hour without a qualifying
    element has no row.
    """
    day = report_day(as_of)
    day_rows = on_day(weighings, day).withColumn("hour", F.hour("created_at"))
    a_rows = on_scale(day_rows, scale_a).where(F.col("element_id").isNotNull())
    a = element_stats(a_rows, ["hour"], mode)
    b = element_stats(on_scale(at_or_before(weighings, as_of), scale_b), mode=mode)
    pairs = joined_stats(a, b).where(qualifies(tolerance))
    counts = distinct_elements(on_scales(day_rows, [scale_a, scale_b]), ["hour"])
    figures = agreement_figures(pair_sums(pairs, ["hour"]), counts, ["hour"])
    return figures.select(date_lit(day).alias("report_date"), "hour", *[c for c in figures.columns if c != "hour"])


def missing_code_by_hour(carcass_exports: DataFrame, as_of) -> DataFrame:
    """Yesterday's missing-code figures per hour of the export time, to tie missing codes to line stops."""
    day = report_day(as_of)
    rows = on_day(carcass_exports, day).withColumn("hour", F.hour("created_at"))
    return missing_code_figures(rows, ["hour"]).select(
        date_lit(day).alias("report_date"), "hour", "hist_total", "hist_missing", "hist_missing_pct"
    )
