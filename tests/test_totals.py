"""Stored totals and sets per day, over several loads, late readings and stops."""

import os

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import bag
from weighline.plans import reports as r
from weighline.plans import totals
from weighline.schemas import WEIGHINGS
from weighline.sources import daily
from weighline.sources.tables import weighings


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return weighings(spark, os.path.join(data_dir, "odd"))


def test_totals_count_every_reading_once(spark, scratch, history, monkeypatch):
    path = f"{scratch}/totals"
    first = history.where("weighing_id % 5 < 3 and (weighing_id % 2 = 0 or created_at < '2024-04-01')")
    totals.carcass_totals_update(first, path)
    real = daily.publish
    monkeypatch.setattr(daily, "publish", lambda *a: (_ for _ in ()).throw(InterruptedError()))
    before = bag(totals.read_totals(spark, path))
    with pytest.raises(InterruptedError):
        totals.carcass_totals_update(history, path)
    assert bag(totals.read_totals(spark, path)) == before
    monkeypatch.setattr(daily, "publish", real)
    found = bag(totals.carcass_totals_update(history, path))
    assert found == bag(totals.carcass_totals_update(history, f"{scratch}/at_once"))
    assert daily.update_daily(history, path, totals.TOTALS, None, None) == 0

    rows = history.where("element_id is not null and scale_id is not null and created_at is not null")
    plain = rows.groupBy("element_id", "scale_id", F.to_date("created_at")).agg(
        F.count("*"), F.count("net_weight"), F.sum("net_weight").cast("decimal(22,3)"), F.max(F.when(F.col("mode") == 3, F.col("net_weight")))
    )
    assert found == bag(plain)


@pytest.mark.parametrize("as_of", ["2024-04-20 06:00:00", "2024-04-11 00:00:00", "2024-03-02 23:59:59", "2024-03-01 12:00:00"])
def test_agreement_from_totals_has_the_same_figures(spark, history, tmp_path_factory, as_of):
    path = str(tmp_path_factory.getbasetemp() / "agreement_totals")
    stored = totals.carcass_totals_update(history, path)
    assert bag(totals.scale_agreement_from_totals(history, stored, as_of)) == bag(r.scale_agreement(history, as_of))


def test_sets_count_any_range(spark, scratch, history):
    path = f"{scratch}/sets"
    for part in (0, 1):
        assert totals.update_element_sets(history.where(f"weighing_id % 3 <= {2 * part}"), path) > 0
    assert totals.update_element_sets(history, path) == 0
    rows = [(x.element_id, x.created_at.date()) for x in history.where("scale_id in (48, 49) and element_id is not null and created_at is not null").collect()]
    found = totals.element_counts_for_ranges(spark, path).collect()
    assert {x.first_day for x in found} == {x for _, d in rows for x in (d.replace(day=1), d.fromordinal(d.toordinal() - d.weekday()))}
    ranges = spark.sql("SELECT date'2024-03-05' first_day, date'2024-04-02' last_day UNION ALL SELECT date'1990-01-01', date'1990-02-01' UNION ALL SELECT date'2024-03-07', date'2024-03-07'")
    found += totals.element_counts_for_ranges(spark, path, ranges).collect()
    for x in found:
        assert x.element_count == len({e for e, d in rows if x.first_day <= d <= x.last_day}), x


def test_any_id_is_one_element(spark, scratch):
    ids = [0, 1, -1, 32768, 32769, -32768, 2**63 - 1, -(2**63), 2**40]
    rows = [(i - 3, e, 48, 3, None, None, None) for i, e in enumerate(ids * 2)]
    rows = spark.createDataFrame(rows, WEIGHINGS).withColumn("created_at", F.expr("timestamp_ntz'2024-04-10 12:00:00'"))
    assert totals.update_element_sets(rows, f"{scratch}/sets") == 1
    assert totals.update_element_sets(rows, f"{scratch}/sets") == 0
    assert {x.element_count for x in totals.element_counts_for_ranges(spark, f"{scratch}/sets").collect()} == {len(ids)}


def _apart(spark, write, *args):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write(*args)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_long_day_is_spread_over_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(daily, "ROWS_PER_FILE", 100)
    # Spark joins partitions as small as these unless told not to.
    monkeypatch.setattr(daily, "_write", lambda *args, write=daily._write: _apart(spark, write, *args))
    rows = [(i, i % 400, 48, 3, None, None, None) for i in range(1000)]
    rows = spark.createDataFrame(rows, WEIGHINGS).withColumn("created_at", F.expr("timestamp_ntz'2024-04-10 12:00:00'"))
    for part in (rows.where("weighing_id < 500"), rows):
        found = totals.carcass_totals_update(part, f"{scratch}/totals")
        assert found.agg(F.sum("readings"), F.count("*")).first() == (part.count(), 400)
        files = found.groupBy(F.input_file_name()).count().collect()
        assert len(files) > 1 and max(x["count"] for x in files) < 300
