"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["change_events", "offset_log", "vehicle_reports", "feed_responses", "lake_files", "schema_samples",
          "track_reports", "stop_calls", "route_stops", "fleet_changes"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows; only in spark: {sorted(sa - sb, key=repr)[:3]}; "
                   f"only in duckdb: {sorted(sb - sa, key=repr)[:3]}")
