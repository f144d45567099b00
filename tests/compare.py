"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "log_messages", "log_file_lines", "web_access_lines", "history_docs",
    "live_tail", "dashboard_requests", "anomaly_forest",
]


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(norm(v) for v in r) for r in rows), key=sort_key)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=sort_key)[:limit], "only_sql": sorted(sb - sa, key=sort_key)[:limit],
            "n_spark": len(a), "n_sql": len(b)}
