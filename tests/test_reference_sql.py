"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
import pytest

from starhouse.plans import queries
from starhouse.plans.reference_sql import REFERENCE_SQL

TABLES = ("order_lines", "customer_versions", "product_versions", "order_extracts")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
        return ("n", str(d.normalize()) if d != 0 else "0")
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", str(v))


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, duck, data_dir, name):
    df = getattr(queries, name)(spark, f"{data_dir}/sf0.01")
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = duck.sql(REFERENCE_SQL[name])
    want = collections.Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert got == want
