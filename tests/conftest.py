"""Shared fixtures: one local Spark session and DuckDB comparisons.

The folder holding the sf0.001 / sf0.01 / sf0.1 tables comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row

from retailflow.session import local_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session("retailflow-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retailflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base():
    return data_dir("sf0.01")


def norm(v):
    """A hashable, order-free-comparable form of a Spark or DuckDB value."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in os.listdir(folder):
        if fname.endswith(".parquet"):
            con.execute(f"CREATE VIEW {fname[:-8]} AS SELECT * FROM read_parquet('{folder}/{fname}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def multiset(rows):
    out = {}
    for r in rows:
        key = norm(r)
        out[key] = out.get(key, 0) + 1
    return out


def assert_matches_sql(df, sql: str, folder: str) -> int:
    """Assert a Spark frame equals a DuckDB statement as a multiset of rows."""
    cols, expected = duck_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = multiset(df.collect())
    want = multiset(expected)
    if got != want:
        extra = [k for k in got if got[k] != want.get(k)][:5]
        missing = [k for k in want if want[k] != got.get(k)][:5]
        raise AssertionError(f"rows differ; spark-only {extra}; sql-only {missing}")
    return len(expected)
