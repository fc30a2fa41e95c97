"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "movie_catalog",
    "movie_ratings",
    "movie_tags",
    "catalog_lines",
    "rating_lines",
    "tag_lines",
]


def duckdb_rows(sql: str, store: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(store, f"{name}.parquet")
        if os.path.exists(path):
            # Tables, not views: DuckDB can mis-evaluate NaN filters that it
            # pushes into a Parquet scan.
            con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Two steps, so that sums added in another order do not end on both sides
        # of a value that lies halfway between two rounded ones.
        return round(float(f"{v:.13g}"), 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, store: str, ordered: bool = False) -> None:
    """Assert the DataFrame and the SQL give the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, store)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [norm(r) for r in s_rows]
    d = [norm(r) for r in d_rows]
    if ordered:
        assert s == d
        return
    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    assert cs == cd, f"{len(s)} vs {len(d)} rows; only spark: {only_s}; only duckdb: {only_d}"
