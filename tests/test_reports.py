from decimal import Decimal

from tests.fixtures import AS_OF, F2, d, exports, live, ts, weighings
from weighline.plans import reports as r


def test_scale_agreement_counts_pairs_not_elements(spark):
    rows = r.scale_agreement(weighings(spark), AS_OF).collect()
    assert [tuple(x) for x in rows] == [(d("2021-04-14"), 9, 8, Decimal("112.50"), Decimal("2.88"))]


def test_scale_agreement_no_row_when_nothing_qualifies(spark):
    assert r.scale_agreement(weighings(spark), AS_OF, tolerance=0).count() == 0
    assert r.scale_agreement(weighings(spark).limit(0), AS_OF).count() == 0


def test_mode_share_rows_in_order(spark):
    rows = [tuple(x) for x in r.mode_share(weighings(spark), AS_OF).collect()]
    day = d("2021-04-14")
    assert rows == [
        (day, 1, Decimal("100.00"), 3, 22),
        (day, 1, Decimal("11.11"), 1, 48),
        (day, 8, Decimal("88.89"), 3, 48),
        (day, 1, Decimal("11.11"), None, 49),
        (day, 1, Decimal("11.11"), 2, 49),
        (day, 7, Decimal("77.78"), 3, 49),
    ]


def test_tare_sample_fills_with_later_ranks(spark):
    rows = [tuple(x) for x in r.tare_sample(weighings(spark, F2), AS_OF).collect()]
    assert [x[0] for x in rows] == [102, 109, 103, 104, 107]
    assert rows[1] == (109, 27, None, ts("2021-04-15 15:31:00"))


def test_missing_code_history_truncates(spark):
    rows = r.missing_code_history(exports(spark), AS_OF).collect()
    assert [tuple(x) for x in rows] == [(6, 4, 66)]


def test_missing_code_history_empty_day(spark):
    rows = r.missing_code_history(exports(spark).limit(0), AS_OF).collect()
    assert [tuple(x) for x in rows] == [(0, 0, None)]


def test_missing_code_live_and_report(spark):
    assert [tuple(x) for x in r.missing_code_live(live(spark), AS_OF).collect()] == [(d("2021-04-14"), 12)]
    rows = r.missing_code_report(live(spark), exports(spark), AS_OF).collect()
    assert [tuple(x) for x in rows] == [(12, 6, 4, 66, d("2021-04-14"))]


def test_missing_code_report_takes_smallest_repeated_live_count(spark):
    two = live(spark, "matrix_code,carcass_count\n0,12\n0,5\n0,\n")
    assert [x.live_missing for x in r.missing_code_live(two, AS_OF).collect()].count(None) == 1
    rows = r.missing_code_report(two, exports(spark), AS_OF).collect()
    assert rows[0].live_missing == 5
    none = live(spark, "matrix_code,carcass_count\n7,12\n")
    assert r.missing_code_report(none, exports(spark), AS_OF).count() == 0


def test_element_detail_sums_to_report(spark):
    detail = r.element_agreement_detail(weighings(spark), AS_OF)
    rows = {x.element_id: x for x in detail.collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 8}
    assert rows[5].pair_count == 4 and rows[5].qualifies
    assert not rows[3].qualifies
    assert sum(x.pair_count for x in rows.values() if x.qualifies) == 9
    q = {x.element_id: x.max_diff for x in r.qualified_elements(weighings(spark), AS_OF).collect()}
    assert q == {1: Decimal("1.000"), 2: Decimal("5.000"), 4: Decimal("-1.000"), 5: Decimal("1.000"),
                 8: Decimal("-4.000")}


def test_outliers_are_the_elements_just_outside_the_band(spark):
    rows = [tuple(x) for x in r.check_scale_outliers(weighings(spark), AS_OF).collect()]
    assert rows == [(d("2021-04-14"), 3, Decimal("100.000"), Decimal("105.001"), Decimal("-5.001"), 1, 1)]


def test_tare_drift_mean_is_exact(spark):
    rows = {(x.report_date, x.scale_id): tuple(x)[2:] for x in r.tare_drift_daily(weighings(spark, F2)).collect()}
    assert rows[(d("2021-04-15"), 22)] == (4, Decimal("2.250"), Decimal("2.100"), Decimal("2.400"))
    assert rows[(d("2021-04-15"), 48)] == (3, Decimal("4.200"), Decimal("4.100"), Decimal("4.300"))
    assert (d("2021-04-15"), 27) not in rows


def test_agreement_survives_figures_beyond_their_type(spark):
    # Invented readings: one carcass, 10,001 readings on each check scale.
    both = spark.range(20_002).selectExpr(
        "id as weighing_id", "7L as element_id", "if(id % 2 = 0, 48, 49) as scale_id", "3 as mode", "cast(80 as decimal(12,3)) as net_weight",
        "cast(2 as decimal(12,3)) as tare", "timestamp_ntz'2021-04-15 10:00:00' as created_at",
    )
    row = r.scale_agreement(both, "2021-04-16 06:00:00").first()
    assert (row.pair_count, row.element_count, row.pair_pct, row.avg_diff) == (10_001**2, 1, None, 0)


def test_duplicate_readings(spark):
    from weighline.plans.quality import duplicate_readings

    # Invented readings: a repeat 1.5 s later, one 2.5 s later, one across a bucket
    # edge, a later reading with a lower id, and a different weight.
    rows = """weighing_id,element_id,scale_id,mode,net_weight,tare,created_at
1,5,48,3,80.000,1.000,2021-04-14 09:00:00.500
2,5,48,3,80.000,1.000,2021-04-14 09:00:02.000
3,5,48,3,80.000,1.000,2021-04-14 09:00:04.500
4,6,48,3,70.000,1.000,2021-04-14 09:00:01.900
5,6,48,3,70.000,1.000,2021-04-14 09:00:02.100
7,7,49,3,60.000,1.000,2021-04-14 09:00:03.000
6,7,49,3,60.000,1.000,2021-04-14 09:00:03.500
8,5,48,3,80.001,1.000,2021-04-14 09:00:02.100
"""
    out = {(x.weighing_id, x.repeats_id, x.delay_us) for x in duplicate_readings(weighings(spark, rows)).collect()}
    assert out == {(2, 1, 1_500_000), (5, 4, 200_000)}


def test_duplicate_readings_do_not_depend_on_the_bucket_width(spark, data_dir):
    import os

    from weighline.plans.quality import duplicate_readings
    from weighline.sources.tables import weighings as read_weighings

    w = read_weighings(spark, os.path.join(data_dir, "odd"))
    wide = {tuple(x) for x in duplicate_readings(w).collect()}
    assert wide == {tuple(x) for x in duplicate_readings(w, bucket_seconds=2).collect()}
    assert wide == {tuple(x) for x in duplicate_readings(w, bucket_seconds=7).collect()}


def test_empty_inputs(spark):
    w, e, lv = weighings(spark).limit(0), exports(spark).limit(0), live(spark).limit(0)
    assert r.scale_agreement(w, AS_OF).count() == 0
    assert r.mode_share(w, AS_OF).count() == 0
    assert r.tare_sample(w, AS_OF).count() == 0
    assert r.missing_code_live(lv, AS_OF).count() == 0
    assert r.missing_code_report(lv, e, AS_OF).count() == 0
    assert [tuple(x) for x in r.missing_code_history(e, AS_OF).collect()] == [(0, 0, None)]


def test_one_reading_of_thirty_two_is_3_13_percent(spark):
    rows = "weighing_id,element_id,scale_id,mode,net_weight,tare,created_at\n" + "".join(
        f"{i},{i},22,{1 if i == 1 else 3},90.000,2.000,2021-04-14 10:{i:02d}:00\n" for i in range(1, 33)
    )
    shares = {x.mode: x.share_pct for x in r.mode_share(weighings(spark, rows), AS_OF).collect()}
    assert shares == {1: Decimal("3.13"), 3: Decimal("96.88")}


def test_late_readings_across_id_ranges(spark):
    from weighline.plans.quality import late_readings, late_readings_daily

    # Invented readings in id order; 3 and 6 are stamped before earlier ids' times.
    rows = """weighing_id,element_id,scale_id,mode,net_weight,tare,created_at
1,1,48,3,90.000,2.000,2021-04-14 10:00:00
2,1,49,3,90.000,2.000,2021-04-14 10:05:00
3,2,48,3,90.000,2.000,2021-04-14 09:00:00
4,2,49,3,90.000,2.000,2021-04-14 10:06:00
5,3,48,3,90.000,2.000,2021-04-14 11:00:00
6,3,49,3,90.000,2.000,2021-04-13 23:00:00
"""
    w = weighings(spark, rows)
    for width in (1, 2, 4, 1 << 20):
        got = {(x.weighing_id, x.lateness_us) for x in late_readings(w, width).collect()}
        assert got == {(3, 65 * 60 * 10**6), (6, 12 * 3600 * 10**6)}, width
    daily = {x.report_date: tuple(x)[1:] for x in late_readings_daily(w, 2).collect()}
    assert daily == {d("2021-04-14"): (5, 1, 65 * 60 * 10**6), d("2021-04-13"): (1, 1, 12 * 3600 * 10**6)}


def test_export_lag_against_brute_force(spark, data_dir):
    import os
    from collections import defaultdict

    from weighline.plans.quality import export_lag_daily
    from weighline.sources.tables import carcass_exports as read_exports
    from weighline.sources.tables import weighings as read_weighings

    folder = os.path.join(data_dir, "odd")
    w, e = read_weighings(spark, folder), read_exports(spark, folder)
    first_w, first_e = {}, {}
    for x in w.where("scale_id = 49 and element_id <> 0 and year(created_at) > 2000").collect():
        first_w[x.element_id] = min(first_w.get(x.element_id, x.created_at), x.created_at)
    for x in e.where("element_id <> 0 and created_at is not null").collect():
        first_e[x.element_id] = min(first_e.get(x.element_id, x.created_at), x.created_at)
    by_day = defaultdict(list)
    for element, at in first_e.items():
        by_day[at.date()].append(None if element not in first_w else (at - first_w[element]))
    got = {x.report_date: x for x in export_lag_daily(w, e).collect()}
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        known = [x for x in lags if x is not None]
        row = got[day]
        assert (row.exported, row.weighed) == (len(lags), len(known))
        assert row.exported_before_weighing == sum(1 for x in known if x.total_seconds() < 0)
        if known:
            mean = sum(x.total_seconds() for x in known) / len(known)
            assert abs(row.mean_lag_s - mean) < 1e-3


def test_hourly_missing_codes_add_up_to_the_day(spark):
    hours = r.missing_code_by_hour(exports(spark), AS_OF).collect()
    day = r.missing_code_history(exports(spark), AS_OF).first()
    assert sum(x.hist_total for x in hours) == day.hist_total
    assert sum(x.hist_missing for x in hours) == day.hist_missing
    by_hour = {x.hour: x.pair_count for x in r.scale_agreement_by_hour(weighings(spark), AS_OF).collect()}
    assert by_hour == {8: 2, 23: 1, 9: 4, 12: 2}


def test_tare_board_freshness(spark):
    from tests.fixtures import board
    from weighline.plans.quality import tare_board_freshness

    published = board(spark, "weighing_id,scale_id,tare,created_at\n103,48,4.100,2021-04-15 15:35:00\n")
    row = tare_board_freshness(published, weighings(spark, F2), AS_OF).first()
    assert row.readings_latest == ts("2021-04-15 15:50:00")
    assert row.behind_us == 15 * 60 * 10**6
    assert row.newer_readings == 3
    empty = tare_board_freshness(published.limit(0), weighings(spark, F2), AS_OF).first()
    assert empty.board_latest is None and empty.newer_readings == 8


def test_mode_changes_do_not_depend_on_the_block(spark, data_dir):
    import os

    from weighline.plans.quality import mode_changes_daily
    from weighline.sources.tables import weighings as read_weighings

    w = read_weighings(spark, os.path.join(data_dir, "odd"))
    minute = {tuple(x) for x in mode_changes_daily(w).collect()}
    assert minute == {tuple(x) for x in mode_changes_daily(w, block="1 second").collect()}
    assert minute == {tuple(x) for x in mode_changes_daily(w, block="1 hour").collect()}
