"""Tables that are replaced as a whole: the dashboard, the tare board, and reports appended once."""

import os
from decimal import Decimal

import pytest

from tests.fixtures import AS_OF, F2, board, ts, weighings
from tests.test_streaming import bag
from weighline.plans import history as h
from weighline.plans import jobs, landed, rebuild
from weighline.plans.clock import history_span
from weighline.sources import slots
from weighline.sources.tables import carcass_exports, read_parquet
from weighline.sources.tables import weighings as read_weighings


def test_dashboard_switches_as_a_whole(spark, scratch, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "odd")
    w, e = read_weighings(spark, folder), carcass_exports(spark, folder)
    rebuild.dashboard_rebuild(w.where("created_at < '2024-04-01'"), e.limit(50), scratch)
    before = {name: bag(rebuild.read_dashboard(spark, scratch, name)) for name in rebuild.DASHBOARD}
    real = slots.write_text
    monkeypatch.setattr(slots, "write_text", lambda *a: (_ for _ in ()).throw(InterruptedError()))
    with pytest.raises(InterruptedError):
        rebuild.dashboard_rebuild(w, e, scratch)
    assert before == {name: bag(rebuild.read_dashboard(spark, scratch, name)) for name in rebuild.DASHBOARD}
    monkeypatch.setattr(slots, "write_text", real)

    log = rebuild.dashboard_rebuild(w, e, scratch).collect()
    (first, last), (first_export, last_export) = history_span(w), history_span(e)
    tables = {
        "agreement": bag(h.scale_agreement_backfill(w, first, last, last)),
        "mode": bag(h.mode_share_backfill(w, first, last)),
        "missing_code": bag(h.missing_code_history_backfill(e, first_export, last_export)),
    }
    for name, rows in tables.items():
        assert bag(rebuild.read_dashboard(spark, scratch, name)) == rows
        found = {x.report_date: (x.rows_written, x.null_values) for x in log if x.table_name == name}
        want = {}
        for row, times in rows.items():
            count, nulls = want.get(row[0], (0, 0))
            want[row[0]] = count + times, nulls + times * sum(v is None for v in row)
        assert found == want


def test_dedupe_survives_a_stop(spark, scratch, monkeypatch):
    path = f"{scratch}/board"
    rows = board(spark, "weighing_id,scale_id,tare,created_at\n1,48,4.1,2021-04-15 15:35:00\n1,48,4.1,2021-04-15 15:35:00\n2,48,,\n")
    rows.write.parquet(path)

    def stop(df, target):
        df.limit(0).write.mode("overwrite").parquet(target)
        raise InterruptedError

    monkeypatch.setattr(jobs, "_overwrite", stop)
    with pytest.raises(InterruptedError):
        jobs.tare_board_dedupe(path, spark)
    monkeypatch.undo()
    assert read_parquet(spark, path, "tare_board").count() == 0
    assert bag(jobs.tare_board_dedupe(path, spark)) == bag(rows.distinct())
    jobs.append(rows, path)
    assert jobs.whole_board(spark, path).count() == 5


def test_tare_sample_in_the_dashboard_table_shape(spark, scratch, caplog):
    late = F2 + "112,32,26,3,90.000,2.6,2021-04-15 15:59:59.987654\n"
    with caplog.at_level("INFO", logger="weighline"):
        rows = jobs.tare_table_publish(weighings(spark, late), AS_OF, f"{scratch}/tare")
    assert rows.columns == ["ID", "Scales", "Tarra", "dtCreated"]
    found = {x.ID: tuple(x)[1:] for x in rows.collect()}
    assert found[112] == (26, Decimal("2.600"), "2021-04-15 15:59:59")
    assert found[109] == (27, None, "2021-04-15 15:31:00")
    assert bag(spark.read.parquet(f"{scratch}/tare")) == bag(rows)
    assert "tare_sample: 5 rows appended; NULLs: {'Tarra': 1}" in caplog.text


def test_daily_report_with_stored_totals(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "odd")
    with_totals = landed.scale_agreement(spark, folder, ts("2024-04-20 06:00:00"), f"{scratch}/totals")
    assert bag(with_totals) == bag(landed.scale_agreement(spark, folder, ts("2024-04-20 06:00:00")))
