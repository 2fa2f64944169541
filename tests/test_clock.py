import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import weighings
from weighline.plans.clock import daily_runs, history_clock, history_span
from weighline.sources import landing


def test_span_of_raw_and_landed_tables_agree(spark, scratch):
    w = weighings(spark)
    landed = landing.land_weighings(w, f"{scratch}/landed")
    assert history_span(landed) == history_span(w) == (dt.datetime(2021, 4, 13, 23, 59, 59), dt.datetime(2021, 4, 15, 0, 0, 30))
    assert history_clock(w.limit(0)) <= dt.datetime.now()


def test_daily_runs_follow_each_day_with_readings(spark):
    runs = daily_runs(weighings(spark).where(F.col("scale_id") == 48), 48, hours=(6,))
    assert runs == [dt.datetime(2021, 4, 14, 6), dt.datetime(2021, 4, 15, 6)]
