"""Row-set comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per ``<name>.parquet`` in the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    return cols, rows


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, check_columns: bool = True) -> int:
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_columns:
        assert df.columns == cols, f"columns differ:\n{df.columns}\n{cols}"
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}")
    return len(got)
