"""Compare a Spark DataFrame with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

from repolake import schemas

FLOAT_DIGITS = 6


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*schemas.SOURCES, "commit_feed"]:
        if not os.path.exists(f"{os.path.join(folder, name)}.parquet"):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, FLOAT_DIGITS)
    if isinstance(v, _dt.datetime):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    columns, expected = sql_rows(con, sql)
    assert df.columns == columns, (df.columns, columns)
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
