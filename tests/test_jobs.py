"""Dashboard jobs, rerun-safe publishing, landing, quarantine and JDBC round trips."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.fixtures import AS_OF, F2, board, d, exports, live, weighings
from weighline.plans import jobs, landed
from weighline.plans import reports as r
from weighline.schemas import CARCASS_EXPORTS, WEIGHINGS
from weighline.sources import landing, quarantine, tables
from weighline.sources.jdbc import append_jdbc, read_jdbc_query, read_jdbc_table


def bag(df):
    return Counter(tuple(x) for x in df.collect())


def test_cbs_diff_job_appends_both_tables_every_run(spark, scratch):
    w = weighings(spark)
    for _ in range(2):
        out = jobs.cbs_diff_job(w, AS_OF, f"{scratch}/agree", f"{scratch}/modes")
    assert [tuple(x) for x in out.collect()] == [(d("2021-04-14"), 9, 8, r.scale_agreement(w, AS_OF).first()[3],
                                                  r.scale_agreement(w, AS_OF).first()[4])]
    assert spark.read.parquet(f"{scratch}/agree").count() == 2
    assert spark.read.parquet(f"{scratch}/modes").count() == 12


def test_cbs_diff_job_writes_modes_without_agreement(spark, scratch):
    w = weighings(spark, F2)
    assert jobs.cbs_diff_job(w, "2021-04-16 06:00:00", f"{scratch}/agree", f"{scratch}/modes").count() == 0
    assert spark.read.parquet(f"{scratch}/modes").count() == r.mode_share(w, "2021-04-16 06:00:00").count() > 0


def test_matrix_code_job_line(spark):
    row = jobs.matrix_code_job(live(spark), exports(spark), AS_OF).first()
    assert row.report_line == "12 | 6 | 4 | 66 | 2021-04-14"
    empty = jobs.matrix_code_job(live(spark), exports(spark).limit(0), AS_OF).first()
    assert empty.report_line == "12 | 0 | 0 | null | 2021-04-14"


def test_publish_by_day_keeps_the_last_run_of_each_day(spark, scratch):
    w = weighings(spark)
    runs = ["2021-04-15 16:00:00", "2021-04-14 08:00:00", "2021-04-15 17:00:00"]
    out = {x.report_date: tuple(x) for x in jobs.publish_scale_agreement_by_day(w, runs, f"{scratch}/a").collect()}
    assert set(out) == {d("2021-04-13"), d("2021-04-14")}
    assert out[d("2021-04-14")] == tuple(r.scale_agreement(w, runs[2]).first())
    assert out[d("2021-04-13")] == tuple(r.scale_agreement(w, runs[1]).first())
    modes = jobs.publish_mode_share_by_day(w, runs, f"{scratch}/m")
    assert bag(modes) == bag(r.mode_share(w, runs[2])) + bag(r.mode_share(w, runs[1]))
    e = exports(spark)
    hist = {x.report_date: tuple(x)[1:] for x in jobs.publish_missing_code_history_by_day(e, runs, f"{scratch}/h").collect()}
    assert hist == {d("2021-04-14"): (6, 4, 66), d("2021-04-13"): (1, 1, 100)}


def test_publish_by_day_rerun_with_no_row_clears_the_day(spark, scratch):
    w = weighings(spark)
    jobs.publish_scale_agreement_by_day(w, [AS_OF], f"{scratch}/a")
    out = jobs.publish_scale_agreement_by_day(w.where(F.col("scale_id") != 49), [AS_OF], f"{scratch}/a")
    assert out.count() == 0


BOARD = """weighing_id,scale_id,tare,created_at
103,48,4.100,2021-04-15 15:35:00
103,48,4.100,2021-04-15 15:35:00
5,22,,2021-04-01 10:00:00
5,22,,2021-04-01 10:00:00
5,22,1.000,2021-04-01 10:00:00
"""


def _board(spark, scratch):
    path = f"{scratch}/board"
    board(spark, BOARD).write.parquet(path)
    return path


def test_tarra_job_appends_blindly(spark, scratch):
    path = _board(spark, scratch)
    out = jobs.tarra_job(weighings(spark, F2), AS_OF, path)
    assert out.count() == 5 + 5
    assert Counter(x.weighing_id for x in out.collect())[103] == 3


def test_tare_board_merge_adds_each_reading_once(spark, scratch):
    path = _board(spark, scratch)
    w = weighings(spark, F2)
    jobs.tare_board_merge(w, AS_OF, path)
    out = jobs.tare_board_merge(w, AS_OF, path)
    ids = Counter(x.weighing_id for x in out.collect())
    assert ids == Counter({103: 2, 5: 3, 102: 1, 109: 1, 104: 1, 107: 1})


def test_tare_board_dedupe_keeps_distinct_rows(spark, scratch):
    path = _board(spark, scratch)
    out = jobs.tare_board_dedupe(path, spark)
    assert bag(out) == Counter(set(tuple(x) for x in board(spark, BOARD).collect()))


def test_tare_board_backfill_adds_window_samples_once(spark, scratch):
    path = _board(spark, scratch)
    w = weighings(spark, F2)
    first, last = "2021-04-15 15:00:00", "2021-04-15 16:00:00"
    jobs.tare_board_backfill(w, first, last, path)
    out = jobs.tare_board_backfill(w, first, last, path)
    ids = Counter(x.weighing_id for x in out.collect())
    assert ids == Counter({103: 2, 5: 3, 101: 1, 102: 1, 109: 1, 104: 1, 107: 1})


def test_snapshot_rerun_replaces_its_snapshot(spark, scratch):
    for _ in range(2):
        out = jobs.snapshot_live_matrix_counts(live(spark), AS_OF, f"{scratch}/snap")
    jobs.snapshot_live_matrix_counts(live(spark), "2021-04-16 16:00:00", f"{scratch}/snap")
    assert out.count() == 3
    assert spark.read.parquet(f"{scratch}/snap").count() == 6


def test_quarantine_splits_every_row_once(spark, scratch, data_dir):
    from weighline.sources.tables import carcass_exports as read_exports
    from weighline.sources.tables import weighings as read_weighings

    folder = os.path.join(data_dir, "odd")
    w = read_weighings(spark, folder)
    q = quarantine.weighings_quarantine(w, f"{scratch}/clean", f"{scratch}/bad")
    clean = spark.read.parquet(f"{scratch}/clean")
    assert clean.count() + q.count() == w.count()
    assert clean.join(q, "weighing_id").count() == 0
    reasons = dict(q.groupBy("reason").count().collect())
    assert set(reasons) <= {"no_element", "no_scale", "no_mode", "no_weight", "bad_weight", "no_time"}
    first = q.join(w, "weighing_id").where(F.col("element_id").isNull())
    assert first.where(F.col("reason") != "no_element").count() == 0
    assert clean.where(F.col("net_weight") > 1000).count() == 0

    e = read_exports(spark, folder)
    eq = quarantine.carcass_exports_quarantine(e, f"{scratch}/eclean", f"{scratch}/ebad")
    eclean = spark.read.parquet(f"{scratch}/eclean")
    assert bag(eclean) + bag(eq.drop("reason")) == bag(e)


def _stopped_load(rows, schema, path):
    """Part of a load: some of its rows are in the table, the others never arrived."""
    landed = rows.select(schema.fieldNames()).withColumn("created_date", F.to_date("created_at"))
    landed.withColumn("load_id", F.lit(1)).write.partitionBy("created_date", "load_id").mode("append").parquet(path)


def test_readings_land_once_however_late_and_after_a_stop(spark, scratch):
    # Invented readings: reading 5 is stored late, under an id below those landed before.
    w = weighings(spark)
    path = f"{scratch}/landed"
    landing.land_weighings(w.where("weighing_id <= 10 and weighing_id <> 5"), path)
    late = spark.createDataFrame([(23, 11, 48, 3, None, None, dt.datetime(2021, 4, 13, 5, 0))], WEIGHINGS)
    source = w.unionByName(late)
    _stopped_load(source.where("weighing_id between 11 and 14"), WEIGHINGS, path)
    for _ in range(2):
        out = landing.weighings_incremental_load(source, path)
        assert Counter(x.weighing_id for x in out.collect()) == Counter(range(1, 24))
    assert out.where("weighing_id = 23").first().created_date == d("2021-04-13")
    assert landing.land_weighings(source, path).count() == 23


def test_exports_land_as_often_as_they_occur(spark, scratch):
    path = f"{scratch}/landed"
    undated = spark.createDataFrame([(9, 7, None)] * 2, CARCASS_EXPORTS)
    first = exports(spark)
    grown = first.unionByName(first.limit(3)).unionByName(undated)

    def land(name, rows):
        rows.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/{name}")
        source = spark.read.parquet(f"{scratch}/{name}")
        out = landing.carcass_exports_incremental_load(source, path)
        assert bag(out) == bag(source.withColumn("created_date", F.to_date("created_at")))
        return out.count()

    assert land("exports", first) == 9
    _stopped_load(first.limit(2), CARCASS_EXPORTS, path)
    assert land("exports", grown) == 14
    assert land("renamed", grown) == 14


def test_reports_read_only_the_dates_they_need(spark, scratch):
    landing.land_weighings(weighings(spark), f"{scratch}/weighings.parquet")
    landing.land_carcass_exports(exports(spark), f"{scratch}/carcass_exports.parquet")
    w, e = tables.weighings(spark, scratch), tables.carcass_exports(spark, scratch)
    for report in (r.mode_share(w, AS_OF), r.tare_sample(w, AS_OF), r.scale_agreement(w, AS_OF),
                   r.missing_code_history(e, AS_OF)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(created_date" in plan
    assert bag(r.scale_agreement(w, AS_OF)) == bag(r.scale_agreement(weighings(spark), AS_OF))


def test_backfill_replaces_its_days_and_clears_those_without_rows(spark, scratch):
    weighings(spark).write.parquet(f"{scratch}/weighings.parquet")
    target = f"{scratch}/modes"
    whole = bag(landed.mode_share_backfill(spark, scratch, target=target))
    assert {x[0] for x in whole} == {d("2021-04-13"), d("2021-04-14"), d("2021-04-15")}
    assert bag(landed.mode_share_backfill(spark, scratch, target=target)) == whole
    weighings(spark).where("created_at >= '2021-04-14'").write.mode("overwrite").parquet(f"{scratch}/weighings.parquet")
    landed.mode_share_backfill(spark, scratch, "2021-04-13", "2021-04-14", target=target)
    left = bag(spark.read.parquet(target).select("report_date", "reading_count", "share_pct", "mode", "scale_id"))
    assert left == Counter({x: n for x, n in whole.items() if x[0] != d("2021-04-13")})


def test_jdbc_round_trip_on_embedded_derby(spark):
    url = "jdbc:derby:memory:weighline;create=true"
    w = weighings(spark)
    append_jdbc(w, url, "WEIGHINGS", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    back = read_jdbc_table(
        spark, url, "WEIGHINGS", WEIGHINGS, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        partition_column="weighing_id", lower_bound=1, upper_bound=22, num_partitions=4,
    )
    assert back.rdd.getNumPartitions() == 4
    assert bag(back) == bag(w)
    assert [tuple(x) for x in r.scale_agreement(back, AS_OF).collect()] == [
        tuple(x) for x in r.scale_agreement(w, AS_OF).collect()
    ]


def test_jdbc_query_source(spark):
    url = "jdbc:derby:memory:weighline_query;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    w = weighings(spark)
    append_jdbc(w, url, "HIST", props)
    back = read_jdbc_query(spark, url, 'SELECT * FROM HIST WHERE "scale_id" = 48', WEIGHINGS, props)
    assert bag(back) == bag(w.where(F.col("scale_id") == 48))


def test_jobs_between_databases(spark):
    from weighline.plans import databases
    from weighline.sources.sinks import JdbcTable

    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    history_url = "jdbc:derby:memory:history;create=true"
    live_url = "jdbc:derby:memory:live;create=true"
    dash_url = "jdbc:derby:memory:dashboards;create=true"
    append_jdbc(weighings(spark), history_url, "WEIGHT_HISTORY", driver)
    append_jdbc(exports(spark), history_url, "EXPORT_HISTORY", driver)
    append_jdbc(live(spark), live_url, "LIVE_CODES", driver)

    history = databases.Source(history_url, "WEIGHT_HISTORY", driver, "weighing_id", 1, 22, 3)
    out = databases.cbs_diff_job(
        spark, history, AS_OF, JdbcTable(dash_url, "CBS_DIFF", driver), JdbcTable(dash_url, "MOTION", driver)
    )
    assert out.count() == 1
    stored = read_jdbc_table(spark, dash_url, "CBS_DIFF", properties=driver)
    assert [tuple(x) for x in stored.collect()] == [tuple(x) for x in out.collect()]
    assert read_jdbc_table(spark, dash_url, "MOTION", properties=driver).count() == 6

    line = databases.matrix_code_job(
        spark, databases.Source(live_url, "LIVE_CODES", driver), databases.Source(history_url, "EXPORT_HISTORY", driver), AS_OF
    ).first()
    assert line.report_line == "12 | 6 | 4 | 66 | 2021-04-14"


def test_landing_and_snapshot_from_databases(spark, scratch):
    from weighline.plans import databases

    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    url = "jdbc:derby:memory:source;create=true"
    w = weighings(spark)
    append_jdbc(w.where(F.col("weighing_id") <= 12), url, "HIST", driver)
    source = databases.Source(url, "HIST", driver, "weighing_id", 1, 22, 2)
    databases.land_weighings(spark, source, f"{scratch}/landed")
    append_jdbc(w.where(F.col("weighing_id") > 12), url, "HIST", driver)
    out = databases.weighings_incremental_load(spark, source, f"{scratch}/landed")
    assert bag(out.drop("created_date")) == bag(w)
    append_jdbc(live(spark), url, "LIVE", driver)
    snap = databases.snapshot_live_matrix_counts(spark, databases.Source(url, "LIVE", driver), AS_OF, f"{scratch}/snap")
    assert snap.count() == 3


def test_readings_without_time_land_with_no_date(spark, scratch):
    import datetime as dt

    w = weighings(spark).unionByName(
        spark.createDataFrame([(99, 1, 48, 3, None, None, None)], WEIGHINGS)
    )
    out = landing.land_weighings(w, f"{scratch}/landed")
    assert out.count() == 23
    row = out.where(F.col("weighing_id") == 99).first()
    assert row.created_at is None and row.created_date is None
    assert out.where(F.col("weighing_id") == 8).first().created_date == dt.date(2021, 4, 15)


def test_publish_by_day_into_a_database_table(spark):
    from weighline.sources.sinks import JdbcTable

    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    target = JdbcTable("jdbc:derby:memory:dash_days;create=true", "AGREEMENT_DAYS", driver)
    w = weighings(spark)
    runs = ["2021-04-15 16:00:00", "2021-04-14 08:00:00", "2021-04-15 17:00:00"]
    out = jobs.publish_scale_agreement_by_day(w, runs, target)
    assert bag(out) == bag(r.scale_agreement(w, runs[2])) + bag(r.scale_agreement(w, runs[1]))
    again = jobs.publish_scale_agreement_by_day(w.where(F.col("scale_id") != 49), [runs[2]], target)
    assert bag(again) == bag(r.scale_agreement(w, runs[1]))


def test_tare_jobs_on_a_database_board(spark):
    from weighline.sources.sinks import JdbcTable

    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    target = JdbcTable("jdbc:derby:memory:tare_dash;create=true", "TARE_BOARD", driver)
    append_jdbc(board(spark, BOARD), target.url, target.table, driver)
    w = weighings(spark, F2)
    jobs.tare_board_merge(w, AS_OF, target)
    merged = jobs.tare_board_merge(w, AS_OF, target)
    assert Counter(x.weighing_id for x in merged.collect()) == Counter({103: 2, 5: 3, 102: 1, 109: 1, 104: 1, 107: 1})
    before = merged.count()
    blind = jobs.tarra_job(w, AS_OF, target)
    assert blind.count() == before + 5


def test_report_filters_reach_the_database_query(spark):
    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    url = "jdbc:derby:memory:pushdown;create=true"
    append_jdbc(weighings(spark, F2), url, "READINGS", driver)
    source = read_jdbc_table(spark, url, "READINGS", WEIGHINGS, driver)
    sample = r.tare_sample(source, AS_OF)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = sample._jdf.queryExecution().executedPlan().toString()
    for pushed in (
        "*GreaterThanOrEqual(created_at,2021-04-15T15:30)",
        "*LessThanOrEqual(created_at,2021-04-15T16:00)",
        "*In(scale_id, [22,26,27,48,49])",
        "*EqualTo(mode,3)",
    ):
        assert pushed in text
    assert "ReadSchema: struct<weighing_id:bigint,scale_id:int,tare:decimal(12,3),created_at:timestamp_ntz>" in text
    assert [x.weighing_id for x in sample.collect()] == [102, 109, 103, 104, 107]


def test_stored_sketches_answer_weekly_counts(spark, scratch, data_dir):
    import os

    from weighline.sources.tables import weighings as read_weighings

    w = read_weighings(spark, os.path.join(data_dir, "odd"))
    stored = jobs.publish_element_count_sketches(w, f"{scratch}/sketches")
    stored = jobs.publish_element_count_sketches(w, f"{scratch}/sketches")
    assert stored.count() == r.element_count_sketches(w).count()
    fresh = {x.week_start: x for x in r.weekly_element_counts_approx(r.element_count_sketches(w)).collect()}
    again = {x.week_start: x for x in r.weekly_element_counts_approx(stored).collect()}
    assert set(again) == set(fresh)
    # Merged sketch estimates may differ slightly with the order of merging.
    assert all(again[k].days == fresh[k].days for k in fresh)
    assert all(abs(again[k].element_count - fresh[k].element_count) <= 0.01 * fresh[k].element_count for k in fresh)
