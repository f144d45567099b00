"""Dashboard request replays against a plain-Python evaluation of the same rules."""

import datetime as dt
import json

import pytest
from logsieve.operators.dashboard import effective_filters, filter_adhoc
from logsieve.plans.common import tables

SETS = ["sf0.01", "odd"]
FIELDS = ["date", "time", "pid", "level", "component", "message", "msg_len", "level_num", "timestamp", "is_anomaly"]


def _instant(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _falsy(v):
    return not v if not isinstance(v, (int, float)) or isinstance(v, bool) else v == 0


def _effective(filters):
    out = {}
    for f in filters if isinstance(filters, list) else []:
        if not isinstance(f, dict):
            continue
        key, value = f.get("key"), f.get("value")
        if _falsy(key) or _falsy(value):
            continue
        out[key] = value if isinstance(value, list) else [value]
    return out


def _member(field, values):
    if field is None:
        return False
    for v in values:
        if isinstance(v, bool) or v is None:
            continue
        if isinstance(field, str) and isinstance(v, str) and field == v:
            return True
        if isinstance(field, int) and not isinstance(field, bool) and isinstance(v, (int, float)) and field == v:
            return True
    return False


def _matching(docs, body):
    lo, hi = _instant(body["range"].get("from")), _instant(body["range"].get("to"))
    eff = _effective(body.get("adhocFilters"))
    if "timestamp" in eff:
        return []
    out = []
    for d in docs:
        ts = d["timestamp"]
        if ts is None or not (lo <= ts <= hi):
            continue
        if all(k in FIELDS and _member(d[k], v) for k, v in eff.items()):
            out.append(d)
    return out


def _bodies(spark, tables_dir):
    out = {}
    for r in tables(spark, tables_dir, "dashboard_requests").where("endpoint = '/query'").collect():
        try:
            body = json.loads(r["body"])
        except ValueError:
            body = None
        ok = (isinstance(body, dict) and isinstance(body.get("range"), dict)
              and _instant(body["range"].get("from")) is not None and _instant(body["range"].get("to")) is not None)
        out[r["request_id"]] = body if ok else None
    return out


def test_adhoc_rules(spark):
    filters = [
        {"key": "level", "value": "INFO"},
        {"key": "level_num", "value": 0},
        {"key": "component", "value": ""},
        {"key": "pid", "value": ["2716", "007"]},
        {"key": "is_anomaly", "value": [-1, "1"]},
        {"key": "level", "value": "ERROR"},
        {"key": "", "value": "x"},
        {"key": "level_num", "value": []},
    ]
    assert effective_filters(filters) == {"level": ["ERROR"], "pid": ["2716", "007"], "is_anomaly": [-1, "1"]}
    # Made-up records covering each rule.
    rows = [
        ("a", "ERROR", "2716", -1, 2), ("b", "ERROR", "7", -1, 2), ("c", "ERROR", "007", 1, 2),
        ("d", "INFO", "2716", -1, 0), ("e", "ERROR", "007", -1, 2), ("f", None, "2716", -1, None),
    ]
    df = spark.createDataFrame(rows, "doc_id string, level string, pid string, is_anomaly int, level_num int")
    assert sorted(r["doc_id"] for r in filter_adhoc(df, filters).collect()) == ["a", "e"]
    assert sorted(r["doc_id"] for r in filter_adhoc(df, [{"key": "level_num", "value": ["0"]}]).collect()) == []
    assert sorted(r["doc_id"] for r in filter_adhoc(df, [{"key": "level_num", "value": [0]}]).collect()) == ["d"]
    assert filter_adhoc(df, [{"key": "nope", "value": "x"}]).count() == 0
    assert filter_adhoc(df, [{"key": "level_num", "value": 0}]).count() == 6


KEYS = ["level", "pid", "level_num", "is_anomaly", "component", "nope", "timestamp", ""]
VALUES = [0, 1, -1, 2.0, 1.5, "0", "1", "INFO", "ERROR", "2716", "", [], [0], ["ERROR", "INFO"], [-1, "1"],
          None, True, False, {}, {"a": 1}, [None], ["2716", 7]]


def _made_up_history(spark):
    """Made-up records covering each field type, NULLs included."""
    base = dt.datetime(2025, 3, 10, 12, 0, 0)
    rows = []
    for i in range(24):
        level = ["INFO", "WARN", "ERROR", "", None, "info"][i % 6]
        level_num = {"INFO": 0, "WARN": 1, "ERROR": 2}.get(level)
        rows.append((f"d{i:02d}", "100325", "170000", ["2716", "007", "7", ""][i % 4], level,
                     ["a.B", "", None][i % 3], "m", 1, level_num, base + dt.timedelta(hours=i),
                     [-1, 1, 0, None][i % 4]))
    schema = ("doc_id string, date string, time string, pid string, level string, component string, "
              "message string, msg_len int, level_num int, timestamp timestamp, is_anomaly int")
    return spark.createDataFrame(rows, schema)
