"""Hand-made rows for the report tests. All rows are invented for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import SparkSession

from weighline.schemas import CARCASS_EXPORTS, LIVE_MATRIX_COUNTS, TARE_BOARD, WEIGHINGS

AS_OF = "2021-04-15 16:00:00"

# Check-scale pairs around the tolerance band, partners on the next day, a NULL
# element and a NULL weight, plus one line scale and one unlisted scale.
F1 = """weighing_id,element_id,scale_id,mode,net_weight,tare,created_at
1,1,48,3,99.000,1.000,2021-04-14 08:00:00
2,1,49,3,98.000,1.000,2021-04-14 08:01:00
3,2,48,3,105.000,1.000,2021-04-14 08:02:00
4,2,49,3,100.000,1.000,2021-04-14 08:03:00
5,3,48,3,100.000,1.000,2021-04-14 08:04:00
6,3,49,3,105.001,1.000,2021-04-14 08:05:00
7,4,48,3,90.000,1.000,2021-04-14 23:59:59
8,4,49,3,91.000,1.000,2021-04-15 00:00:30
9,5,48,3,80.000,1.000,2021-04-14 09:00:00
10,5,48,1,70.000,1.000,2021-04-14 09:01:00
11,5,49,3,79.000,1.000,2021-04-14 09:02:00
12,5,49,2,60.000,1.000,2021-04-14 09:03:00
13,6,49,,55.000,1.000,2021-04-14 10:00:00
14,7,48,3,50.000,1.000,2021-04-13 23:59:59
15,7,49,3,50.000,1.000,2021-04-14 00:00:00
16,,48,3,10.000,1.000,2021-04-14 11:00:00
17,,49,3,10.000,1.000,2021-04-14 11:01:00
18,8,48,3,60.000,1.000,2021-04-14 12:00:00
19,8,48,3,,1.000,2021-04-14 12:01:00
20,8,49,3,64.000,1.000,2021-04-14 12:02:00
21,9,22,3,40.000,1.000,2021-04-14 13:00:00
22,10,99,3,40.000,1.000,2021-04-14 13:01:00
"""

# Tare readings around the 30-minute bound, a wrong mode, an unlisted scale,
# a NULL tare, a late reading with a high id and one after the run instant.
F2 = """weighing_id,element_id,scale_id,mode,net_weight,tare,created_at
101,21,22,3,90.000,2.100,2021-04-15 15:29:59
102,22,22,3,90.000,2.200,2021-04-15 15:30:00
103,23,48,3,90.000,4.100,2021-04-15 15:35:00
104,24,22,3,90.000,2.300,2021-04-15 15:40:00
105,25,26,1,90.000,2.600,2021-04-15 15:41:00
106,26,99,3,90.000,9.900,2021-04-15 15:42:00
107,27,48,3,90.000,4.200,2021-04-15 15:45:00
108,28,22,3,90.000,2.400,2021-04-15 15:50:00
109,29,27,3,90.000,,2021-04-15 15:31:00
110,30,48,3,90.000,4.300,2021-04-15 15:30:30
111,31,49,3,90.000,4.900,2021-04-15 16:00:01
"""

# Export records on both day bounds, a repeated element, code 0, a NULL element.
F3 = """element_id,matrix_code,created_at
1,7,2021-04-14 00:00:00
2,,2021-04-14 10:00:00
2,,2021-04-14 10:05:00
3,0,2021-04-14 11:00:00
,,2021-04-14 12:00:00
4,,2021-04-14 13:00:00
5,,2021-04-14 23:59:59
6,,2021-04-15 00:00:00
7,,2021-04-13 23:59:59
"""

F4 = """matrix_code,carcass_count
0,12
7,340
,3
"""


def _value(text: str, kind: str):
    if text == "":
        return None
    if kind in ("bigint", "int"):
        return int(text)
    if kind.startswith("decimal"):
        return Decimal(text)
    if kind == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    if kind == "date":
        return dt.date.fromisoformat(text)
    return text


def rows_of(text: str, schema) -> list[tuple]:
    kinds = [f.dataType.simpleString() for f in schema.fields]
    reader = csv.reader(io.StringIO(text.strip()))
    next(reader)
    return [tuple(_value(v, k) for v, k in zip(row, kinds)) for row in reader]


def frame(spark: SparkSession, text: str, schema):
    return spark.createDataFrame(rows_of(text, schema), schema)


def weighings(spark, text: str = F1):
    return frame(spark, text, WEIGHINGS)


def exports(spark, text: str = F3):
    return frame(spark, text, CARCASS_EXPORTS)


def live(spark, text: str = F4):
    return frame(spark, text, LIVE_MATRIX_COUNTS)


def board(spark, text: str):
    return frame(spark, text, TARE_BOARD)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
