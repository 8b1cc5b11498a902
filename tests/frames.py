"""Helpers to compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "access_log", "app_log", "metric_points", "alarm_rules", "object_listing", "object_events",
    "blob_events", "upload_files", "user_versions", "user_mutations", "messages", "api_calls",
]


def data_dir(sf: str) -> str:
    """Folder of one scale of the input tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({str(k): _norm(x) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return _norm(dict(v))
        return json.dumps([_norm(x) for x in v])
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bytes):
        return v.hex()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    return sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr), rel.columns


def assert_same(df, con, sql: str) -> None:
    """The Spark result and the SQL result hold the same rows and columns."""
    got = spark_rows(df)
    want, cols = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
