"""Spark jobs against the DuckDB statements of the same rules, on the small and the odd tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from spendlake import jobs
from spendlake.oracle import ORACLE_SQL

TABLES = ["statement_rows", "statement_files", "loaded_files", "dashboard_requests"]


def _norm(v):
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, duck, name):
    expected = _rows(duck.execute(ORACLE_SQL[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert got == expected
