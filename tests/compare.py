"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("hotel_rows", "weather_readings", "weather_resend", "geocode_lookup", "geocode_responses", "geocoder_replies", "orders")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v))
    return ("v", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f" and v != "nan":
            v = round(v, 6)
        out.append((v is None, kind, repr(v)))
    return out


def _close(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if ka == "f" and kb == "f":
        if va == "nan" or vb == "nan":
            return va == vb
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9)
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_close(x, y) for x, y in zip(va, vb))
    return (ka, va) == (kb, vb)


def diff_rows(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two results, empty when they hold the same rows."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != duckdb {y}")
            if len(problems) >= limit:
                break
    return problems


def compare(spark_df, root: str, sql: str) -> list[str]:
    rows = [tuple(r) for r in spark_df.collect()]
    cols, duck = duckdb_rows(root, sql)
    return diff_rows(spark_df.columns, rows, cols, duck)
