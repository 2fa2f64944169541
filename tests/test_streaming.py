"""Streaming jobs over several batches with late rows, and restarts from their checkpoints."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from weighline.plans import history as h
from weighline.plans import reports as r
from weighline.schemas import WEIGHINGS
from weighline.sources.tables import read_parquet
from weighline.streaming import agreement, jobs
from weighline.streaming.sources import table_stream

ARROW = {
    "weighings": pa.schema([
        ("weighing_id", pa.int64()), ("element_id", pa.int64()), ("scale_id", pa.int32()), ("mode", pa.int32()),
        ("net_weight", pa.decimal128(12, 3)), ("tare", pa.decimal128(12, 3)), ("created_at", pa.timestamp("us")),
    ]),
    "carcass_exports": pa.schema([
        ("element_id", pa.int64()), ("matrix_code", pa.int32()), ("created_at", pa.timestamp("us")),
    ]),
}


def bag(df):
    return Counter(tuple(x) for x in df.collect())


def write_batches(df, name, folder, parts, start=0):
    """Spread the rows over ``parts`` files, newest ids first in the early files so later files hold late rows."""
    rows = df.collect()
    os.makedirs(folder, exist_ok=True)
    for k in range(parts):
        chunk = [tuple(x) for i, x in enumerate(rows) if i % parts == k]
        table = pa.Table.from_pylist([dict(zip(ARROW[name].names, x)) for x in chunk], schema=ARROW[name])
        pq.write_table(table, os.path.join(folder, f"part-{start + k:03d}.parquet"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_landing_stream_exactly_once_across_restart(spark, scratch, odd):
    w, _ = odd
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    half = w.where(F.col("weighing_id") % 2 == 0)
    write_batches(half, "weighings", src, 3)
    run(jobs.land_stream(table_stream(spark, src, "weighings", max_files_per_trigger=1), out, ck))
    write_batches(w.subtract(half), "weighings", src, 2, start=3)
    run(jobs.land_stream(table_stream(spark, src, "weighings", max_files_per_trigger=1), out, ck))
    landed = jobs.read_landed_stream(spark, out, WEIGHINGS)
    assert bag(landed) == bag(w.withColumn("created_date", F.to_date("created_at")))


def test_mode_share_and_missing_code_streams_equal_backfills(spark, scratch, odd):
    w, e = odd
    write_batches(w, "weighings", f"{scratch}/w", 4)
    write_batches(e, "carcass_exports", f"{scratch}/e", 4)
    run(jobs.mode_share_stream(table_stream(spark, f"{scratch}/w", "weighings", max_files_per_trigger=1),
                               f"{scratch}/ms", f"{scratch}/ms_ck"))
    run(jobs.missing_code_history_stream(table_stream(spark, f"{scratch}/e", "carcass_exports", max_files_per_trigger=1),
                                         f"{scratch}/mc", f"{scratch}/mc_ck"))
    dated = w.where(F.col("scale_id").isin(list(r.REPORTED_SCALES)) & F.col("created_at").isNotNull())
    want = h.mode_share_rows(dated.withColumn("report_date", F.to_date("created_at")))
    assert bag(jobs.read_mode_share(spark, f"{scratch}/ms")) == bag(want)
    lo, hi = e.agg(F.min("created_at"), F.max("created_at")).first()
    assert bag(jobs.read_missing_code_history(spark, f"{scratch}/mc")) == bag(
        h.missing_code_history_backfill(e, lo.date(), hi.date())
    )


def test_tare_sample_stream_equals_windows_after_late_rows_and_restart(spark, scratch, odd):
    w, _ = odd
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    late = w.where(F.col("weighing_id") % 5 == 0)
    write_batches(w.subtract(late), "weighings", src, 3)
    run(jobs.tare_sample_stream(table_stream(spark, src, "weighings", max_files_per_trigger=1), out, ck))
    write_batches(late, "weighings", src, 2, start=3)
    run(jobs.tare_sample_stream(table_stream(spark, src, "weighings", max_files_per_trigger=1), out, ck))
    assert bag(jobs.read_tare_samples(spark, out)) == bag(h.tare_sample_windows(w))


def test_agreement_stream_equals_all_days(spark, scratch, odd):
    w, _ = odd
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    first = w.where(F.col("scale_id") != 49)
    write_batches(first, "weighings", src, 2)
    run(agreement.scale_agreement_stream(table_stream(spark, src, "weighings", max_files_per_trigger=1), out, ck))
    write_batches(w.subtract(first), "weighings", src, 2, start=2)
    run(agreement.scale_agreement_stream(table_stream(spark, src, "weighings", max_files_per_trigger=1), out, ck))
    got = bag(agreement.read_agreement(spark, out))
    assert got == bag(h.all_days_agreement(w))
    lo, hi = w.agg(F.min("created_at"), F.max("created_at")).first()
    assert got == bag(h.scale_agreement_backfill(w, lo.date(), hi.date(), hi))


def test_board_stream_merge_adds_samples_not_on_the_board(spark, scratch, odd, data_dir):
    from weighline.sources.tables import tare_board

    w, _ = odd
    board = tare_board(spark, os.path.join(data_dir, "odd"))
    src, out, ck, path = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck", f"{scratch}/board"
    board.write.parquet(path)
    late = w.where(F.col("weighing_id") % 7 == 0)
    write_batches(w.subtract(late), "weighings", src, 2)
    run(jobs.tare_board_stream_merge(table_stream(spark, src, "weighings", max_files_per_trigger=1), path, out, ck))
    write_batches(late, "weighings", src, 2, start=2)
    run(jobs.tare_board_stream_merge(table_stream(spark, src, "weighings", max_files_per_trigger=1), path, out, ck))
    samples = h.tare_sample_windows(w).select("weighing_id", "scale_id", "tare", "created_at")
    new = samples.join(board.select("weighing_id").distinct(), "weighing_id", "left_anti")
    assert bag(read_parquet(spark, path, "tare_board")) == bag(board) + bag(new)


def test_samples_survive_a_stop_while_they_are_replaced(spark, scratch, odd, monkeypatch):
    w, _ = odd
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    late = w.where(F.col("weighing_id") % 6 == 0)
    write_batches(w.subtract(late), "weighings", src, 2)
    run(jobs.tare_sample_stream(table_stream(spark, src, "weighings"), out, ck))
    real = jobs._replace_dates

    def stop(rows, path):
        """Stops when the old files are gone and the new ones not there yet."""
        real(rows.limit(0).union(rows.limit(0)), path)
        rows.limit(0).write.mode("overwrite").partitionBy("window_date").parquet(path)
        raise InterruptedError

    write_batches(late, "weighings", src, 1, start=2)
    monkeypatch.setattr(jobs, "_replace_dates", stop)
    query = jobs.tare_sample_stream(table_stream(spark, src, "weighings"), f"{scratch}/other", f"{scratch}/other_ck")
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    assert jobs.read_tare_samples(spark, f"{scratch}/other").count() == 0
    monkeypatch.undo()
    run(jobs.tare_sample_stream(table_stream(spark, src, "weighings"), f"{scratch}/other", f"{scratch}/other_ck"))
    run(jobs.tare_sample_stream(table_stream(spark, src, "weighings"), out, ck))
    assert bag(jobs.read_tare_samples(spark, out)) == bag(jobs.read_tare_samples(spark, f"{scratch}/other")) == bag(h.tare_sample_windows(w))


def test_landing_an_empty_table(spark, scratch, odd):
    src, out = f"{scratch}/src", f"{scratch}/out"
    write_batches(odd[0].limit(0), "weighings", src, 1)
    run(jobs.land_stream(table_stream(spark, src, "weighings"), out, f"{scratch}/ck"))
    assert jobs.read_landed_stream(spark, out, WEIGHINGS).count() == 0


def test_tare_stream_replayed_batches_change_nothing(spark, scratch, odd):
    w, _ = odd
    src, out = f"{scratch}/src", f"{scratch}/out"
    write_batches(w, "weighings", src, 3)
    run(jobs.tare_sample_stream(table_stream(spark, src, "weighings", max_files_per_trigger=1), out, f"{scratch}/ck1"))
    first = bag(jobs.read_tare_samples(spark, out))
    run(jobs.tare_sample_stream(table_stream(spark, src, "weighings", max_files_per_trigger=2), out, f"{scratch}/ck2"))
    assert bag(jobs.read_tare_samples(spark, out)) == first == bag(h.tare_sample_windows(w))


def test_agreement_counts_each_batch_once(spark, scratch, odd):
    w, _ = odd
    path = f"{scratch}/agreement"
    for batch in range(3):
        rows = w.where(F.col("weighing_id") % 3 == batch)
        # Several blocks, so that batches add to some and leave others alone.
        agreement.add_readings(rows, path, batch, ids_per_block=500_000)
        before = bag(agreement.read_agreement(spark, path))
        agreement.add_readings(rows, path, batch, ids_per_block=500_000)
        assert bag(agreement.read_agreement(spark, path)) == before
    assert before == bag(h.all_days_agreement(w))


def test_stopped_agreement_batch_counts_once(spark, scratch, odd, monkeypatch):
    w, _ = odd
    path, early = f"{scratch}/agreement", F.col("weighing_id") % 3 == 0
    agreement.add_readings(w.where(early), path, 0, ids_per_block=500_000)
    before = bag(agreement.read_agreement(spark, path))

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(agreement, "publish", stop)
        with pytest.raises(RuntimeError):
            agreement.add_readings(w.where(~early), path, 1, ids_per_block=500_000)
    assert bag(agreement.read_agreement(spark, path)) == before
    agreement.add_readings(w.where(~early), path, 1, ids_per_block=500_000)
    assert bag(agreement.read_agreement(spark, path)) == bag(h.all_days_agreement(w))
