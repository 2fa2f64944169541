"""Restating published days against publishing everything anew, with a stop in between."""

import os

import pytest
from pyspark.sql import functions as F

from weighline.plans import reports as r
from weighline.plans import restatement
from weighline.schemas import MODE_SHARE, SCALE_AGREEMENT, WEIGHINGS
from weighline.sources.sinks import read_folder
from weighline.sources.tables import weighings


def rows(df):
    return {tuple(x) for x in df.collect()}


def table(spark, path, schema):
    return rows(read_folder(spark, path, schema).select(schema.fieldNames()))


@pytest.fixture()
def history(spark, data_dir):
    return weighings(spark, os.path.join(data_dir, "odd"))


def test_equals_full_recomputation(spark, scratch, history, monkeypatch):
    last_id = history.agg(F.percentile_approx("weighing_id", 0.97)).first()[0]
    restated, anew = [[f"{scratch}/{name}/{part}" for part in ("mode", "agreement")] for name in ("restated", "anew")]
    old = history.where(F.col("weighing_id") <= last_id)
    restatement.publish_figures(old, *restated)
    before = [table(spark, p, s) for p, s in zip(restated, (MODE_SHARE, SCALE_AGREEMENT), strict=True)]

    # The first run stops after the mode table; the second one completes it.
    real, calls = restatement.replace_days, []

    def stop(df, path, *args):
        calls.append(path)
        if len(calls) == 2:
            raise InterruptedError
        real(df, path, *args)

    monkeypatch.setattr(restatement, "replace_days", stop)
    with pytest.raises(InterruptedError):
        restatement.late_readings_restatement(history, last_id, *restated)
    monkeypatch.undo()
    changes = restatement.late_readings_restatement(history, last_id, *restated).collect()

    restatement.publish_figures(history, *anew)
    after = []
    for path, other, schema in zip(restated, anew, (MODE_SHARE, SCALE_AGREEMENT), strict=True):
        after.append(table(spark, path, schema))
        assert after[-1] == table(spark, other, schema)
    dates = {x.report_date for x in changes}
    assert dates == {x[0] for was, now in zip(before, after, strict=True) for x in was ^ now}
    assert len(dates) == len(changes) > 1
    for x in changes:
        assert x.mode_rows_changed == len([y for y in after[0] - before[0] if y[0] == x.report_date])
        assert x.agreement_changed == any(y[0] == x.report_date for y in after[1] ^ before[1])


def test_figures_are_those_of_the_daily_runs(history):
    days = restatement.days_touched(history, history.agg(F.max("weighing_id")).first()[0] - 5)
    assert days
    modes, agreement = restatement.daily_figures(history, days[-2:])
    runs = [restatement.run_after(d) for d in days[-2:]]
    assert rows(modes) == {x for run in runs for x in rows(r.mode_share(history, run))}
    assert rows(agreement) == {x for run in runs for x in rows(r.scale_agreement(history, run))}


def test_nothing_new(scratch, history):
    last = history.agg(F.max("weighing_id")).first()[0]
    assert restatement.late_readings_restatement(history, last, f"{scratch}/a", f"{scratch}/b").count() == 0


def test_figures_are_computed_once(spark, scratch, monkeypatch):
    rows = [(i, i % 40, 48 + i % 2, 3, None, None, None) for i in range(400)]
    rows = spark.createDataFrame(rows, WEIGHINGS).withColumn("created_at", F.expr("timestamp_ntz'2024-04-10 12:00:00'"))
    real, compared = restatement._unmatched, []
    monkeypatch.setattr(restatement, "_unmatched", lambda *tables: compared.extend(tables) or real(*tables))
    changes = restatement.late_readings_restatement(rows, 300, f"{scratch}/mode", f"{scratch}/agreement")
    assert [x.mode_rows_changed for x in changes.collect()] == [2]
    # Stored figures are read from files; others would be computed from the readings again.
    assert len(compared) == 6 and all(x.inputFiles() for x in compared)
