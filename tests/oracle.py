"""Run a job's SQL statement in DuckDB over the same tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("feed_records", "commits", "pushes", "write_results", "stats_index", "stats_store")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, unordered_lists: bool = False):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, unordered_lists)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), unordered_lists)
    if isinstance(v, (list, tuple)):
        items = [norm(x, unordered_lists) for x in v]
        return tuple(sorted(items, key=repr)) if unordered_lists else tuple(items)
    return v


def spark_rows(df, unordered_lists: bool = False):
    cols = df.columns
    return cols, sorted((tuple(norm(r[c], unordered_lists) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, unordered_lists: bool = False):
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(norm(x, unordered_lists) for x in r) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql: str, unordered_lists: bool = False):
    scols, srows = spark_rows(df, unordered_lists)
    dcols, drows = duck_rows(con, sql, unordered_lists)
    assert scols == dcols, (scols, dcols)
    if srows != drows:
        only_s = [r for r in srows if r not in set(drows)][:5]
        only_d = [r for r in drows if r not in set(srows)][:5]
        raise AssertionError(
            f"{len(srows)} spark rows vs {len(drows)} sql rows\nonly spark: {only_s}\nonly sql: {only_d}"
        )
