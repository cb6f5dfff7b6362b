"""DuckDB over the extract tables, and order-insensitive comparison of results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("summons_fy2015", "summons_fy2016", "summons_fy2017", "fines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v
    return v


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)


def assert_matches(df, con, sql: str) -> None:
    cols, want = sql_rows(con, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = rows_of(df, cols)
    assert len(got) == len(want)
    assert got == want
