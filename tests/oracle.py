"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("mutations", "archives", "resource_catalogues", "prix_m2_arrondissement", "stats_marche")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns) -> None:
    """Equal as multisets of rows; doubles equal to 1e-9 relative."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ on {columns}:\n spark {a}\n sql   {b}"


def compare(spark, folder: str, query, sql: str) -> None:
    df = query(spark, folder)
    rows = df.collect()
    con = duck(folder)
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in duck_cols], (df.columns, duck_cols)
    assert_same_rows([tuple(r) for r in rows], expected, df.columns)
