"""Row comparison and DuckDB helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


def rows(data, ordered: bool = False):
    out = [tuple(norm(v) for v in r) for r in data]
    return out if ordered else sorted(out, key=_key)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
