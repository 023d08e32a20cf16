"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from screenwise.sources.tables import ALL_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def store(name: str) -> str:
    """Folder of one test store, e.g. 'sf0.01' or 'odd'."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="screenwise-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``base`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ALL_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def norm_rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return norm_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql, ordered: bool = False):
    """The Spark frame and the SQL give the same rows (as multisets)."""
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
