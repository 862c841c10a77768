"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ("tracked_events", "event_lines", "event_catalog")


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("n", None)
    return ("s", str(v))


def rows_of(tuples):
    return sorted((tuple(_norm(v) for v in row) for row in tuples), key=repr)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_result):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert list(s_cols) == list(d_cols), f"columns differ: {s_cols} vs {d_cols}"
    a, b = rows_of(s_rows), rows_of(d_rows)
    if a != b:
        only_s = [r for r in a if r not in b][:5]
        only_d = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} duckdb rows; only in spark: {only_s}; only in duckdb: {only_d}"
        )
