"""The panel jobs against their plain-SQL statements, run in DuckDB on the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from panelcast.plans import jobs, sql_statements

TABLES = ("player_stats", "players", "schedules", "ff_opportunity", "injuries")


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records),
                  key=lambda t: tuple((x is None, repr(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not available")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(sql_statements.BY_QUERY))
def test_job_matches_sql(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder)
    want = duck.execute(sql_statements.BY_QUERY[name]).fetchall()
    assert _rows(got.collect()) == _rows(want)
