"""Every batch job with a DuckDB statement returns the same rows as it."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from conftest import data_dir
from gustline.plans import from_tables
from gustline.plans.duckdb_sql import ORACLES


def _duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("landing_messages", "feed_records", "locations", "turbines", "service_responses"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir(scale)}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(ORACLES))
def test_job_matches_sql(spark, scale, job):
    con = _duck(scale)
    want = con.execute(ORACLES[job]).fetchall()
    columns = [c[0] for c in con.description]
    got_df = getattr(from_tables, job)(spark, data_dir(scale))
    assert set(columns) <= set(got_df.columns)
    got = [tuple(_norm(r[c]) for c in columns) for r in got_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)
