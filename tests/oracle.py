"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

SHOP_TABLES = (
    "categories products category_product accounts shop_orders order_product escrows "
    "order_events api_requests catalog_lines"
).split()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SHOP_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r.asDict(recursive=True)[c] for c in df.columns) for r in rows]


def assert_same_rows(df, folder: str, sql: str) -> int:
    cols, expected = duckdb_rows(folder, sql)
    got_cols, got = spark_rows(df)
    assert got_cols == cols, (got_cols, cols)
    exp_n = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    got_n = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
    assert len(exp_n) == len(got_n), (len(got_n), len(exp_n))
    for e, g in zip(exp_n, got_n):
        assert _close(g, e), (g, e)
    return len(got_n)
