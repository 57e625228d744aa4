"""Comparison helpers: Spark results against DuckDB expected-result SQL or brute-force results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("participants", "cases", "charges", "sentences", "prog_cats", "court_hist", "defend_stat",
          "court_judge", "judges", "judge_types", "release_lines", "release_pages")


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` as a view under its name."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, base_dir: str) -> int:
    """The Spark result and the SQL result hold the same rows, as multisets, column by column."""
    con = duckdb_over(base_dir)
    rel = con.sql(sql)
    want_cols = rel.columns
    want = as_bag(rel.fetchall())
    got = as_bag(spark_df.select(*want_cols).collect())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
    return sum(want.values())
