"""The shared session, and DuckDB over the text tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def text_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("documents", "pages", "labels", "benchmark"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
