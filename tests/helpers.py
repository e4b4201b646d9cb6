"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, base_dir: str, sql: str):
    cols, want = duckdb_rows(base_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(want)
    assert got == want
