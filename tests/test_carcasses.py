"""Carcass views, calibration and outages on hand-made rows; the given tables are compared with SQL elsewhere."""

import datetime as dt
from decimal import Decimal

from tests.fixtures import exports, ts, weighings
from weighline.plans import carcasses, outages
from weighline.schemas import WEIGHINGS

READINGS = """weighing_id,element_id,scale_id,mode,net_weight,tare,created_at
1,1,48,3,99.000,,2024-04-14 08:00:00
2,1,48,3,65535.000,,2024-04-14 08:01:00
3,1,49,1,98.000,,
4,0,48,3,99.000,,2024-04-14 08:00:00
5,2,22,3,80.000,,2024-04-14 08:05:00
"""
EXPORTS = """element_id,matrix_code,created_at
1,9,
1,,2024-04-15 10:00:00
1,0,2024-04-15 10:00:00
1,7,2024-04-14 10:00:00
3,5,
3,,
0,4,2024-04-15 10:00:00
4,,2024-04-15 11:00:00
"""


def test_register_picks_the_last_export(spark):
    rows = carcasses.carcass_register(weighings(spark, READINGS), exports(spark, EXPORTS))
    found = {x.element_id: tuple(x)[1:] for x in rows.collect()}
    assert found == {
        1: (3, Decimal("99.000"), None, ts("2024-04-14 08:01:00"), 4, ts("2024-04-15 10:00:00"), 0),
        2: (1, None, None, ts("2024-04-14 08:05:00"), 0, None, None),
        3: (0, None, None, None, 2, None, 5),
        4: (0, None, None, None, 1, ts("2024-04-15 11:00:00"), None),
    }
    day = dt.date(2024, 4, 15)
    production = {tuple(x) for x in carcasses.production_by_code_daily(rows).collect()}
    assert production == {(day, 0, 1, 1, Decimal("99.000")), (None, 5, 1, 0, None), (day, None, 1, 0, None)}


def paired(spark, gain, offset, weights):
    """Readings of both check scales, made up so that the second one follows a line."""
    at = ts("2024-04-14 08:00:00")
    rows = []
    for i, a in enumerate(weights, 1):
        b = Decimal(str(offset)) + Decimal(str(gain)) * Decimal(str(a))
        rows += [(2 * i, i, 48, 3, Decimal(str(a)), None, at), (2 * i + 1, i, 49, 3, b.quantize(Decimal("0.001")), None, at)]
    return spark.createDataFrame(rows, WEIGHINGS)


def test_calibration_tells_gain_from_offset(spark):
    weights = [90.5, 91.25, 100, 103.125, 110]
    for gain, offset in ((1, 0), (1, -1.5), (1.02, -2)):
        row = carcasses.check_scale_calibration_daily(paired(spark, gain, offset, weights)).first()
        assert (row.carcasses, round(row.gain, 4), round(row.offset_kg, 1)) == (5, gain, offset)
    # Heavy glitches that both scales share leave the fit exact.
    row = carcasses.check_scale_calibration_daily(paired(spark, 1, 0.001, [999_999_000.001, 999_999_000.002, 999_999_000.003])).first()
    assert (row.gain, row.offset_kg) == (1.0, 0.001)
    assert carcasses.check_scale_calibration_daily(paired(spark, 1, 0, [90, 90])).count() == 0


def test_exactly_thirty_minutes_is_no_outage(spark):
    def reading(i, scale, text):
        return (i, 1, scale, 3, None, None, ts(f"2024-04-{text}") if text else None)

    rows = [reading(i, *x) for i, x in enumerate([
        (48, "14 08:59:00"), (48, "14 08:00:00"), (48, "14 08:30:00"), (48, "14 08:59:00"), (48, "14 10:31:00.000001"),
        (49, "14 08:59:00"), (49, "14 08:59:01"), (49, "14 09:20:00"), (49, "14 09:40:00"), (49, "14 10:10:00"), (22, "14 10:30:59"),
        (49, "14 10:31:00.000001"), (49, "14 10:31:01"), (31, "14 09:30:00"), (48, "15 10:00:00"), (48, None),
    ])]
    found = [tuple(x) for x in outages.scale_outages(spark.createDataFrame(rows, WEIGHINGS)).collect()]
    assert found == [(48, ts("2024-04-14 08:59:00"), ts("2024-04-14 10:31:00.000001"), 5)]
    assert outages.scale_outages(spark.createDataFrame([], WEIGHINGS)).count() == 0
