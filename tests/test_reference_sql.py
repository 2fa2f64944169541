"""Each report with reference SQL must return the same rows as that SQL on DuckDB."""

import os
from decimal import Decimal

import duckdb
import pytest

from weighline.plans import landed
from weighline.plans.oracles import reference_sql
from weighline.streaming import runs

TABLES = ["weighings", "carcass_exports", "live_matrix_counts", "tare_board"]
FOLDERS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_report_matches_reference_sql(spark, data_dir, where, name):
    folder = os.path.join(data_dir, where)
    report = getattr(landed, name, None) or getattr(runs, name)
    got = [tuple(_norm(v) for v in row) for row in report(spark, folder).collect()]
    want = [tuple(_norm(v) for v in row) for row in _duck(folder, reference_sql()[name])]
    assert sorted(got, key=_key) == sorted(want, key=_key)
