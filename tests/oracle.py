"""Comparing a Spark job's result with reference SQL run on DuckDB over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

EXTRACT_NAMES = ("shop_orders", "order_lines", "order_payments", "order_reviews", "buyers",
                 "products", "sellers", "category_names", "state_regions")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in EXTRACT_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 4)
        out.append((v is None, type(v).__name__, repr(v)))
    return tuple(out)


def _same(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_rows: list[tuple], spark_cols: list[str], duck_cols: list[str],
            duck_rows: list[tuple], ordered: bool = False) -> list[str]:
    """Differences between two results as readable lines (empty when equal)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} vs sql {b}")
            if len(problems) > 5:
                break
    return problems
