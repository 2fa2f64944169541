"""Multi-day, replay and sweep plans against the single-run reports they generalise."""

import datetime as dt
import os

import pytest

from tests.fixtures import AS_OF, F2, d, weighings
from weighline.plans import history as h
from weighline.plans import reports as r
from weighline.plans.clock import daily_runs, history_clock
from weighline.sources.tables import weighings as read_weighings


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return read_weighings(spark, os.path.join(data_dir, "odd"))


def test_backfill_of_one_day_is_the_daily_report(spark, odd):
    w = weighings(spark)
    assert rows(h.scale_agreement_backfill(w, "2021-04-14", "2021-04-14", AS_OF)) == rows(r.scale_agreement(w, AS_OF))
    clock = history_clock(odd)
    day = clock.date() - dt.timedelta(days=1)
    assert rows(h.scale_agreement_backfill(odd, day, day, clock)) == rows(r.scale_agreement(odd, clock))
    assert rows(h.mode_share_backfill(odd, day, day)) == rows(r.mode_share(odd, clock))


def test_tolerance_sweep_equals_one_report_per_band(spark, odd):
    clock = history_clock(odd)
    sweep = {x.tolerance_kg: tuple(x)[1:] for x in h.scale_agreement_tolerance_sweep(odd, clock).collect()}
    for t in (1, 2, 5, 10):
        single = [tuple(x) for x in r.scale_agreement(odd, clock, tolerance=t).collect()]
        assert ([sweep[t]] if t in sweep else []) == single
    assert len({sweep[t][2] for t in sweep}) == 1
    pairs = [sweep[t][1] for t in sorted(sweep)]
    assert pairs == sorted(pairs)


def test_pair_matrix_equals_one_report_per_pair(spark, odd):
    clock = history_clock(odd)
    matrix = {(x.scale_a, x.scale_b): tuple(x)[2:] for x in h.scale_pair_agreement_matrix(odd, clock).collect()}
    scales = r.REPORTED_SCALES
    for a in scales:
        for b in scales:
            if a == b:
                continue
            single = [tuple(x) for x in r.scale_agreement(odd, clock, scale_a=a, scale_b=b).collect()]
            assert ([matrix[(a, b)]] if (a, b) in matrix else []) == single


def test_agreement_replay_equals_each_run(spark, odd):
    runs = daily_runs(odd, 48)[::9] + [dt.datetime(2024, 4, 10, 6), dt.datetime(2024, 4, 10, 6)]
    replay = {x.run_at: tuple(x)[1:] for x in h.scale_agreement_replay(odd, runs).collect()}
    for run in sorted(set(runs)):
        single = [tuple(x) for x in r.scale_agreement(odd, run).collect()]
        assert ([replay[run]] if run in replay else []) == single


def test_tare_replay_equals_each_run(spark, odd):
    runs = [dt.datetime(2024, 3, 5, 9, 0), dt.datetime(2024, 3, 5, 9, 10), dt.datetime(2024, 4, 2, 12, 30, 1)]
    replay = h.tare_sample_replay(odd, runs).collect()
    for run in runs:
        got = [(x.position, x.weighing_id) for x in sorted(replay, key=lambda x: x.position) if x.run_at == run]
        want = [(i + 1, x.weighing_id) for i, x in enumerate(r.tare_sample(odd, run).collect())]
        assert got == want


def test_tare_windows_on_fixture(spark):
    out = h.tare_sample_windows(weighings(spark, F2)).collect()
    by_window = {}
    for x in out:
        by_window.setdefault(x.window_start, []).append((x.position, x.weighing_id))
    assert sorted(by_window[dt.datetime(2021, 4, 15, 15, 30)]) == [(1, 102), (2, 109), (3, 103), (4, 104), (5, 107)]
    assert sorted(by_window[dt.datetime(2021, 4, 15, 15, 0)]) == [(1, 101)]
    assert sorted(by_window[dt.datetime(2021, 4, 15, 16, 0)]) == [(1, 111)]


def test_approximate_counts_within_five_percent(spark, odd, data_dir):
    for w in (odd, read_weighings(spark, os.path.join(data_dir, "sf0.01"))):
        exact = dict(r.daily_element_counts(w).collect())
        approx = dict(r.daily_element_counts_approx(w).collect())
        assert set(exact) == set(approx)
        assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_report_completeness_counts(spark, odd, data_dir):
    from weighline.sources.tables import carcass_exports, live_matrix_counts

    folder = os.path.join(data_dir, "odd")
    e, live = carcass_exports(spark, folder), live_matrix_counts(spark, folder)
    clock = history_clock(odd)
    got = {x.report: tuple(x)[1:] for x in h.report_completeness(odd, e, live, clock).collect()}
    reports = {
        "scale_agreement": r.scale_agreement(odd, clock),
        "mode_share": r.mode_share(odd, clock),
        "tare_sample": r.tare_sample(odd, clock),
        "missing_code_live": r.missing_code_live(live, clock),
        "missing_code_history": r.missing_code_history(e, clock),
        "missing_code_report": r.missing_code_report(live, e, clock),
    }
    for name, df in reports.items():
        data = df.collect()
        nulls = sum(v is None for row in data for v in row)
        assert got[name] == (len(data), nulls, len(data) > 0 and nulls == 0)


def test_empty_day_gives_no_agreement_row(spark):
    w = weighings(spark)
    assert h.scale_agreement_backfill(w, d("2021-04-10"), d("2021-04-12"), AS_OF).count() == 0


def test_replay_without_runs_is_empty(spark):
    out = h.scale_agreement_replay(weighings(spark), [])
    assert out.count() == 0
    assert out.columns[:2] == ["run_at", "report_date"]


def test_weekly_sketch_counts_within_five_percent(spark, odd):
    from pyspark.sql import functions as F

    exact = dict(
        odd.where(F.col("scale_id").isin(48, 49) & F.col("element_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(F.date_trunc("week", "created_at").cast("date").alias("w"))
        .agg(F.count_distinct("element_id"))
        .collect()
    )
    approx = {x.week_start: x.element_count for x in r.weekly_element_counts_approx(r.element_count_sketches(odd)).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_replay_takes_any_number_of_runs(spark):
    w = weighings(spark)
    start = dt.datetime(2021, 4, 13, 23, 0)
    runs = [start + dt.timedelta(seconds=5 * i) for i in range(25_000)]
    out = {x.run_at: tuple(x)[1:] for x in h.scale_agreement_replay(w, runs).collect()}
    for run in (runs[0], runs[9_000], runs[18_005], runs[-1]):
        want = r.scale_agreement(w, run).first()
        assert out.get(run) == (tuple(want) if want else None)
