"""Run reference SQL in DuckDB over a folder of Parquet tables and compare as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def mismatch(df, con, sql: str) -> str | None:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    if list(df.columns) != cols:
        return f"columns {df.columns} != {cols}"
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    if got == expected:
        return None
    return f"{len(got)} rows vs {len(expected)} expected; first extra {[r for r in got if r not in expected][:2]}"
