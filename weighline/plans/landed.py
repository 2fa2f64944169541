"""Every report and job as a function of ``(spark, folder)``.

``folder`` holds the tables as Parquet (``weighings.parquet``,
``carcass_exports.parquet``, ``live_matrix_counts.parquet``,
``tare_board.parquet``). Unless given, the run instant is the history's clock
(:mod:`weighline.plans.clock`), day ranges cover the whole history, and jobs
write their tables to a fresh folder below the cluster's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.functions.time import day_of, in_days, instant, midnight, report_day
from weighline.plans import history as h
from weighline.plans import carcasses, jobs, outages, quality, rebuild, restatement, routes, totals
from weighline.plans import reports as r
from weighline.plans.clock import daily_runs, history_clock, history_span
from weighline.session import fresh_dir
from weighline.sources import landing, quarantine
from weighline.sources import tables as t
from weighline.sources.sinks import replace_range


def _clock(df: DataFrame, as_of) -> dt.datetime:
    return instant(as_of) if as_of is not None else history_clock(df)


def scale_agreement(spark: SparkSession, folder: str, as_of=None, totals_path: str | None = None) -> DataFrame:
    """With ``totals_path``, stored carcass totals are brought up to date and spare the report the older readings."""
    w = t.weighings(spark, folder)
    if totals_path:
        stored = totals.carcass_totals_update(w, totals_path)
        return totals.scale_agreement_from_totals(w, stored, _clock(w, as_of))
    return r.scale_agreement(w, _clock(w, as_of))


def mode_share(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return r.mode_share(w, _clock(w, as_of))


def tare_sample(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return r.tare_sample(w, _clock(w, as_of))


def missing_code_live(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The live view has no time stamps; its label is the day before the current date unless given."""
    return r.missing_code_live(t.live_matrix_counts(spark, folder), as_of or dt.datetime.now())


def missing_code_history(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    e = t.carcass_exports(spark, folder)
    return r.missing_code_history(e, _clock(e, as_of))


def missing_code_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    e = t.carcass_exports(spark, folder)
    return r.missing_code_report(t.live_matrix_counts(spark, folder), e, _clock(e, as_of))


def element_agreement_detail(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return r.element_agreement_detail(w, _clock(w, as_of))


def qualified_elements(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return r.qualified_elements(w, _clock(w, as_of))


def daily_element_counts(spark: SparkSession, folder: str) -> DataFrame:
    return r.daily_element_counts(t.weighings(spark, folder))


def daily_element_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return r.daily_element_counts_approx(t.weighings(spark, folder))


def history_matrix_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    e = t.carcass_exports(spark, folder)
    return r.history_matrix_counts(e, _clock(e, as_of))


def previous_day_readings(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return r.previous_day_readings(w, _clock(w, as_of))


def trailing_minutes_readings(spark: SparkSession, folder: str, as_of=None, minutes: int = 30) -> DataFrame:
    w = t.weighings(spark, folder)
    return r.trailing_minutes_readings(w, _clock(w, as_of), minutes)


def _whole_days(df: DataFrame, first_day, last_day) -> tuple[dt.date, dt.date]:
    """The given days, by default the first and the last date of the history."""
    lo, hi = history_span(df) if first_day is None or last_day is None else (None, None)
    today = dt.datetime.now()
    return day_of(first_day or lo or today), day_of(last_day or hi or today)


def exports_for_days(spark: SparkSession, folder: str, first_day=None, last_day=None) -> DataFrame:
    e = t.carcass_exports(spark, folder)
    return in_days(e, *_whole_days(e, first_day, last_day)).withColumn("created_date", F.to_date("created_at"))


def weighing_completeness_daily(spark: SparkSession, folder: str) -> DataFrame:
    return r.weighing_completeness_daily(t.weighings(spark, folder))


# Backfills replace the days of their range in the table at ``target`` (a new
# one unless given) and return the rows that the table then holds for them.


def scale_agreement_backfill(
    spark: SparkSession, folder: str, first_day=None, last_day=None, as_of=None, target: str | None = None
) -> DataFrame:
    """Side B reaches up to ``as_of``, by default the end of the last day with readings."""
    w = t.weighings(spark, folder)
    if as_of is not None and last_day is None:
        last_day = report_day(as_of)
    first, last = _whole_days(w, first_day, last_day)
    clock = as_of or max(midnight(last + dt.timedelta(days=1)), history_clock(w))
    rows = h.scale_agreement_backfill(w, first, last, clock)
    return replace_range(rows, target or _out(spark, "scale_agreement_backfill"), first, last)


def mode_share_backfill(
    spark: SparkSession, folder: str, first_day=None, last_day=None, target: str | None = None
) -> DataFrame:
    w = t.weighings(spark, folder)
    first, last = _whole_days(w, first_day, last_day)
    rows = h.mode_share_backfill(w, first, last)
    return replace_range(rows, target or _out(spark, "mode_share_backfill"), first, last)


def missing_code_history_backfill(
    spark: SparkSession, folder: str, first_day=None, last_day=None, target: str | None = None
) -> DataFrame:
    e = t.carcass_exports(spark, folder)
    first, last = _whole_days(e, first_day, last_day)
    rows = h.missing_code_history_backfill(e, first, last)
    return replace_range(rows, target or _out(spark, "missing_code_history_backfill"), first, last)


def tare_sample_windows(spark: SparkSession, folder: str) -> DataFrame:
    return h.tare_sample_windows(t.weighings(spark, folder))


def tare_sample_replay(spark: SparkSession, folder: str, runs=None) -> DataFrame:
    """Replays the half-hourly job at the end of every half hour that has tare readings, unless given runs."""
    w = t.weighings(spark, folder)
    if runs is None:
        ends = (
            r.tare_candidates(w.where(F.col("created_at").isNotNull()))
            .select((F.window("created_at", "30 minutes").end).alias("run_at"))
            .distinct()
        )
        runs = ends
    return h.tare_sample_replay(w, runs)


def scale_agreement_replay(spark: SparkSession, folder: str, runs=None) -> DataFrame:
    """Replays the daily job at 06:00 and 18:00 after every day with scale-A readings, unless given runs."""
    w = t.weighings(spark, folder)
    if runs is None:
        runs = daily_runs(w, r.CHECK_SCALE_A)
    return h.scale_agreement_replay(w, runs)


def scale_agreement_tolerance_sweep(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return h.scale_agreement_tolerance_sweep(w, _clock(w, as_of))


def scale_pair_agreement_matrix(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return h.scale_pair_agreement_matrix(w, _clock(w, as_of))


def report_completeness(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return h.report_completeness(
        w, t.carcass_exports(spark, folder), t.live_matrix_counts(spark, folder), _clock(w, as_of)
    )


# Jobs that write tables. Each run writes below a fresh folder of the shared
# folder (``spark.checkpoint.dir``) and returns the rows the job reports.


def _out(spark: SparkSession, name: str) -> str:
    return fresh_dir(spark, name)


def cbs_diff_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    base = _out(spark, "cbs_diff_job")
    return jobs.cbs_diff_job(w, _clock(w, as_of), f"{base}/cbs_diff", f"{base}/motion_scales")


def cbs_motion_publish(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return jobs.cbs_motion_publish(w, _clock(w, as_of), f"{_out(spark, 'cbs_motion_publish')}/motion_scales")


def matrix_code_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    e = t.carcass_exports(spark, folder)
    return jobs.matrix_code_job(t.live_matrix_counts(spark, folder), e, _clock(e, as_of))


def land_weighings(spark: SparkSession, folder: str) -> DataFrame:
    return landing.land_weighings(t.weighings(spark, folder), _out(spark, "land_weighings"))


def land_carcass_exports(spark: SparkSession, folder: str) -> DataFrame:
    return landing.land_carcass_exports(t.carcass_exports(spark, folder), _out(spark, "land_carcass_exports"))


def weighings_incremental_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Brings ``target`` (a fresh, empty table unless given) up to date; a second pass must add nothing."""
    path = target or _out(spark, "weighings_incremental_load")
    source = t.weighings(spark, folder)
    landing.weighings_incremental_load(source, path)
    return landing.weighings_incremental_load(source, path)


def carcass_exports_incremental_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    path = target or _out(spark, "carcass_exports_incremental_load")
    source = t.carcass_exports(spark, folder)
    landing.carcass_exports_incremental_load(source, path)
    return landing.carcass_exports_incremental_load(source, path)


def snapshot_live_matrix_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Snapshots the live view as of the export history's clock, twice: the rerun replaces the first."""
    clock = _clock(t.carcass_exports(spark, folder), as_of)
    path = _out(spark, "snapshot_live_matrix_counts")
    live = t.live_matrix_counts(spark, folder)
    jobs.snapshot_live_matrix_counts(live, clock, path)
    return jobs.snapshot_live_matrix_counts(live, clock, path)


def weighings_quarantine(spark: SparkSession, folder: str, max_weight=1000) -> DataFrame:
    base = _out(spark, "weighings_quarantine")
    return quarantine.weighings_quarantine(t.weighings(spark, folder), f"{base}/clean", f"{base}/quarantine", max_weight)


def carcass_exports_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    base = _out(spark, "carcass_exports_quarantine")
    return quarantine.carcass_exports_quarantine(t.carcass_exports(spark, folder), f"{base}/clean", f"{base}/quarantine")


def _rerun_sequence(clock: dt.datetime) -> list[dt.datetime]:
    """Runs of a daily job out of order and repeated: two days back, today, yesterday, then today again."""
    day = dt.timedelta(days=1)
    return [clock - 2 * day, clock - dt.timedelta(hours=1), clock - day, clock]


def publish_scale_agreement_by_day(spark: SparkSession, folder: str, runs=None) -> DataFrame:
    w = t.weighings(spark, folder)
    runs = runs if runs is not None else _rerun_sequence(history_clock(w))
    return jobs.publish_scale_agreement_by_day(w, runs, _out(spark, "publish_scale_agreement_by_day"))


def publish_mode_share_by_day(spark: SparkSession, folder: str, runs=None) -> DataFrame:
    w = t.weighings(spark, folder)
    runs = runs if runs is not None else _rerun_sequence(history_clock(w))
    return jobs.publish_mode_share_by_day(w, runs, _out(spark, "publish_mode_share_by_day"))


def publish_missing_code_history_by_day(spark: SparkSession, folder: str, runs=None) -> DataFrame:
    e = t.carcass_exports(spark, folder)
    runs = runs if runs is not None else _rerun_sequence(history_clock(e))
    return jobs.publish_missing_code_history_by_day(e, runs, _out(spark, "publish_missing_code_history_by_day"))


def tarra_job(spark: SparkSession, folder: str, board_path: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return jobs.tarra_job(w, _clock(w, as_of), board_path)


def tare_board_merge(spark: SparkSession, folder: str, board_path: str, as_of=None) -> DataFrame:
    """Merges the current sample twice: the second run must add nothing."""
    w = t.weighings(spark, folder)
    clock = _clock(w, as_of)
    jobs.tare_board_merge(w, clock, board_path)
    return jobs.tare_board_merge(w, clock, board_path)


def tare_board_dedupe(spark: SparkSession, board_path: str) -> DataFrame:
    return jobs.tare_board_dedupe(board_path, spark)


def tare_board_backfill(spark: SparkSession, folder: str, board_path: str, first=None, last=None) -> DataFrame:
    """Backfills every half hour of the history (unless given a period), twice: the rerun adds nothing."""
    w = t.weighings(spark, folder)
    if first is None or last is None:
        lo, hi = history_span(w)
        lo, hi = lo or dt.datetime.now(), hi or dt.datetime.now()
        first = first or lo.replace(minute=30 if lo.minute >= 30 else 0, second=0, microsecond=0)
        last = last or hi.replace(minute=30 if hi.minute >= 30 else 0, second=0, microsecond=0) + dt.timedelta(minutes=30)
    jobs.tare_board_backfill(w, first, last, board_path)
    return jobs.tare_board_backfill(w, first, last, board_path)


def check_scale_outliers(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return r.check_scale_outliers(w, _clock(w, as_of))


def tare_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    return r.tare_drift_daily(t.weighings(spark, folder))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_readings(t.weighings(spark, folder))


def late_readings_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_readings_daily(t.weighings(spark, folder))


def export_lag_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.export_lag_daily(t.weighings(spark, folder), t.carcass_exports(spark, folder))


def scale_agreement_by_hour(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return r.scale_agreement_by_hour(w, _clock(w, as_of))


def missing_code_by_hour(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    e = t.carcass_exports(spark, folder)
    return r.missing_code_by_hour(e, _clock(e, as_of))


def weekly_element_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return r.weekly_element_counts_approx(r.element_count_sketches(t.weighings(spark, folder)))


def tare_board_freshness(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    w = t.weighings(spark, folder)
    return quality.tare_board_freshness(t.tare_board(spark, folder), w, _clock(w, as_of))


def mode_changes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.mode_changes_daily(t.weighings(spark, folder))


def late_readings_restatement(spark: SparkSession, folder: str, last_id: int | None = None) -> DataFrame:
    """Publishes both daily tables as of ``last_id``, then restates the days that later readings change.

    By default the tables were last published in the morning of the day before the
    history's last one: ``last_id`` is the highest id below all readings taken since.
    """
    w = t.weighings(spark, folder)
    if last_id is None:
        published = restatement.run_after(history_clock(w).date() - dt.timedelta(days=2))
        since = w.where(F.col("created_at") >= F.lit(published.isoformat(" ")).cast("timestamp_ntz")).agg(F.min("weighing_id")).first()[0]
        last_id = since - 1 if since is not None else 0
    base = _out(spark, "late_readings_restatement")
    tables = f"{base}/mode", f"{base}/agreement"
    restatement.publish_figures(w.where(F.col("weighing_id") <= last_id), *tables)
    return restatement.late_readings_restatement(w, last_id, *tables)


def carcass_register(spark: SparkSession, folder: str) -> DataFrame:
    return carcasses.carcass_register(t.weighings(spark, folder), t.carcass_exports(spark, folder))


def production_by_code_daily(spark: SparkSession, folder: str) -> DataFrame:
    return carcasses.production_by_code_daily(carcass_register(spark, folder))


def check_scale_calibration_daily(spark: SparkSession, folder: str) -> DataFrame:
    return carcasses.check_scale_calibration_daily(t.weighings(spark, folder))


def scale_outages(spark: SparkSession, folder: str) -> DataFrame:
    return outages.scale_outages(t.weighings(spark, folder))


def carcass_totals_update(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Brings the totals at ``target`` (new ones unless given) up to date with the readings."""
    return totals.carcass_totals_update(t.weighings(spark, folder), target or _out(spark, "carcass_totals_update"))


def element_counts_for_ranges(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct carcasses per week and month, from the daily sets at ``target``, which are first brought up to date."""
    path = target or _out(spark, "element_counts_for_ranges")
    totals.update_element_sets(t.weighings(spark, folder), path)
    return totals.element_counts_for_ranges(spark, path)


def dashboard_rebuild(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    path = target or _out(spark, "dashboard_rebuild")
    return rebuild.dashboard_rebuild(t.weighings(spark, folder), t.carcass_exports(spark, folder), path)


def carcass_routes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return routes.carcass_routes_daily(t.weighings(spark, folder), t.carcass_exports(spark, folder))


def unread_tag_recovery(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Also writes a copy of the readings with the recovered tags below ``target``."""
    return routes.write_recovered(t.weighings(spark, folder), target or _out(spark, "unread_tag_recovery"))


def carcass_weight_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return carcasses.carcass_weight_estimates(t.weighings(spark, folder), carcass_register(spark, folder))
