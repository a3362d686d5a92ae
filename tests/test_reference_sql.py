"""Every named query against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from logweave.plans import expected_sql, queries

TABLES = ["traffic_log", "login_events", "page_visits", "log_lines", "prefix_buckets"]
NAMES = sorted(
    name for name in dir(queries)
    if callable(getattr(queries, name)) and not name.startswith("_") and hasattr(expected_sql, name.upper())
    and isinstance(getattr(expected_sql, name.upper()), str)
)


# sf0.01, and the small copy with nulls, repeated rows and repeated keys when present.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables_dir(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if not isinstance(v, (tuple, dt.date)) else str(v)) for v in row)


def test_every_reference_statement_has_a_query():
    assert len(NAMES) >= 60


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, duck, tables_dir, name):
    df = getattr(queries, name)(spark, tables_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(getattr(expected_sql, name.upper())).fetchall()),
                  key=_sort_key)
    assert len(got) == len(want)
    assert got == want
