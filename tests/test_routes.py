"""Routes, recovered tags and weight estimates on hand-made rows, and the estimates' error on the small tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from tests.fixtures import exports, ts, weighings
from weighline.plans import carcasses, routes
from weighline.schemas import CARCASS_EXPORTS, WEIGHINGS
from weighline.sources import tables

READINGS = """weighing_id,element_id,scale_id,mode,net_weight,tare,created_at
1,1,48,3,,,2024-04-14 08:00:00
2,1,22,3,,,2024-04-14 08:00:00
3,1,22,3,,,2024-04-14 08:00:00
4,1,49,1,,,2024-04-14 20:00:00
5,1,48,3,,,2024-04-15 08:00:00.000001
6,1,,3,,,2024-04-14 09:00:00
7,1,22,3,,,
8,0,48,3,,,2024-04-14 08:00:00
"""
EXPORTS = """element_id,matrix_code,created_at
1,7,2024-04-14 20:00:00
1,7,2024-04-14 20:00:00
2,,2000-01-01 00:00:00
"""


def test_twelve_hours_do_not_end_a_passage(spark):
    found = {tuple(x) for x in routes.carcass_routes_daily(weighings(spark, READINGS), exports(spark, EXPORTS)).collect()}
    assert found == {
        (dt.date(2024, 4, 14), "22>48>49>export", 1, 720.0),
        (dt.date(2024, 4, 15), "48", 1, 0.0),
        (dt.date(2000, 1, 1), "export", 1, 0.0),
    }


def reading(i, element, scale, weight, minute):
    at = ts("2024-04-14 08:00:00") + dt.timedelta(minutes=minute)
    return (i, element, scale, 3, Decimal(weight), None, at)


def test_only_unambiguous_tags_are_recovered(spark, scratch):
    rows = [
        # On both bounds: 15 minutes later and 5 kg more.
        reading(1, 0, 48, "90.000", 0), reading(2, 11, 49, "95.000", 15), reading(3, 11, 49, "94.000", 14),
        # Two carcasses fit.
        reading(4, 0, 49, "200.000", 30), reading(5, 12, 48, "201.000", 29), reading(6, 13, 48, "199.000", 28),
        # Stored twice.
        reading(7, 0, 48, "300.000", 40), reading(8, 0, 48, "300.000", 40), reading(9, 14, 49, "300.000", 41),
        # The carcass was read on that scale on another day.
        reading(10, 0, 48, "400.000", 50), reading(11, 15, 49, "400.000", 51), reading(12, 15, 48, "400.000", 5000),
        # In the wrong order, and a little too far off.
        reading(13, 0, 48, "500.000", 60), reading(14, 16, 49, "500.000", 59), reading(15, 17, 49, "505.001", 61),
        (16, 0, 48, 3, None, None, None), (17, None, 49, 3, None, None, None),
    ]
    readings = spark.createDataFrame(rows, WEIGHINGS)
    assert [tuple(x) for x in routes.write_recovered(readings, scratch).collect()] == [(1, 48, 11)]
    want = [(i, 11 if i == 1 else element, *rest) for i, element, *rest in rows]
    assert Counter(tuple(x) for x in tables.weighings(spark, scratch).collect()) == Counter(want)


def test_estimates_are_near_the_weights(spark, odd):
    register = carcasses.carcass_register(*odd)
    rows = carcasses.carcass_weight_estimates(odd[0], register).collect()
    assert len(rows) == register.where("exports > 0").count()
    assert all(x.estimate is not None and abs(x.estimate) < 2000 for x in rows)
    on_line = odd[0].where("element_id <> 0 and scale_id in (22, 26, 27) and mode = 3 and net_weight between 0 and 1000")
    line = {x[0]: float(x[1]) for x in on_line.groupBy("element_id").agg(F.max("net_weight")).collect()}
    weighed = [(x.element_id, float(x.weight), x.estimate) for x in rows if x.weight is not None]
    with_line = [(w, e, line[i]) for i, w, e in weighed if i in line]
    others = [(w, e) for i, w, e in weighed if i not in line]
    assert min(len(with_line), len(others)) >= 100
    loss, usual = median(x - w for w, _, x in with_line), median(w for w, _ in others)
    assert median(abs(e - w) for w, e, _ in with_line) <= 1.25 * median(abs(x - loss - w) for w, _, x in with_line)
    assert median(abs(e - w) for w, e in others) <= 1.25 * median(abs(usual - w) for w, _ in others)


def test_estimates_without_any_weight(spark):
    nothing = spark.createDataFrame([], WEIGHINGS)
    found = carcasses.carcass_weight_estimates(nothing, carcasses.carcass_register(nothing, exports(spark, EXPORTS))).collect()
    assert sorted(map(tuple, found)) == [(1, None, None), (2, None, None)]
    assert routes.unread_tag_recovery(nothing).count() == 0
    assert routes.carcass_routes_daily(nothing, spark.createDataFrame([], CARCASS_EXPORTS)).count() == 0
