"""The physical plans keep the properties the reports rely on at scale."""

import os

import pytest

from weighline.plans import history as h
from weighline.plans import landed
from weighline.plans import reports as r
from weighline.sources.tables import weighings

AS_OF = "2024-04-20 06:00:00"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def w(spark, data_dir):
    # Plan strings shorten long filter lists unless this is raised.
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return weighings(spark, os.path.join(data_dir, "sf0.01"))


def test_day_bounds_reach_the_scan(w):
    text = plan(r.scale_agreement(w, AS_OF))
    assert "GreaterThanOrEqual(created_at,2024-04-19T00:00)" in text
    assert "LessThan(created_at,2024-04-20T00:00)" in text
    assert "LessThanOrEqual(created_at,2024-04-20T06:00)" in text


def test_scans_read_only_needed_columns(w):
    text = plan(r.mode_share(w, AS_OF))
    assert "ReadSchema: struct<scale_id:int,mode:int,created_at:timestamp_ntz>" in text


def test_round_robin_is_cut_before_the_shuffle(w):
    assert "WindowGroupLimit" in plan(r.tare_sample(w, AS_OF))
    assert plan(h.tare_sample_windows(w)).count("WindowGroupLimit") >= 2


def test_side_b_is_restricted_to_the_days_range_of_elements(w):
    text = plan(r.scale_agreement(w, AS_OF))
    bounded = [x for x in text.splitlines() if "Filter" in x and "scale_id" in x and "= 49" in x and "subquery" in x.lower()]
    assert bounded and all("element_id" in x for x in bounded)


def test_batch_reports_run_without_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for name in [
        "scale_agreement", "mode_share", "tare_sample", "missing_code_report", "element_agreement_detail",
        "daily_element_counts", "scale_agreement_backfill", "tare_sample_windows", "tare_sample_replay",
        "scale_agreement_replay", "scale_agreement_tolerance_sweep", "scale_pair_agreement_matrix",
        "duplicate_readings", "late_readings_daily",
    ]:
        text = plan(getattr(landed, name)(spark, folder))
        assert not any(node in text for node in PYTHON_NODES), name
