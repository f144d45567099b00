"""Live tail: JSON round trip, limits and statistics."""

import json

import pytest

from logsieve.operators import live
from logsieve.plans import live as live_jobs
from logsieve.plans.common import history as read_history
from logsieve.schema import RECORD_FIELDS


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_encode_then_decode_returns_the_record(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    hist = read_history(spark, tables_dir)
    encoded = live.encode_tail_records(hist)
    payloads = {r["doc_id"]: r["payload"] for r in encoded.collect()}
    for text in list(payloads.values())[:200]:
        obj = json.loads(text)
        assert sorted(obj) == sorted(RECORD_FIELDS)
        assert obj["timestamp"] is None or obj["timestamp"].endswith("+00:00")
    as_tail = encoded.withColumnRenamed("doc_id", "position")
    decoded = {r["position"]: tuple(r[f] for f in RECORD_FIELDS)
               for r in live.decode_live_tail(as_tail).collect()}
    original = {r["doc_id"]: tuple(r[f] for f in RECORD_FIELDS) for r in hist.collect()}
    assert decoded == original


def test_limits(spark, tables_root):
    tail = live_jobs._tail(spark, f"{tables_root}/sf0.01")
    assert live.recent_logs(tail, 0).count() == tail.count()
    assert live.recent_logs(tail, 10).count() == 10
    with pytest.raises(ValueError):
        live.recent_logs(tail, -1)
    recent = {r["position"] for r in live.recent_anomalies(tail, 50).collect()}
    assert all(p < 50 for p in recent)


def test_empty_tail_stats(spark):
    empty = spark.createDataFrame([], "position int, payload string")
    assert tuple(live.tail_stats(live.decode_live_tail(empty)).first()) == (0, 0)


def test_decoding_copes_with_float_levels_nan_and_nat(spark):
    # Made-up tail entries in the shapes older writers produced.
    rows = [
        (0, '{"date": "310325", "level_num": 2.0, "msg_len": 5, "is_anomaly": -1, "timestamp": "2025-03-30T23:59:54"}'),
        (1, '{"date": "310325", "level_num": NaN, "msg_len": NaN, "is_anomaly": 1, "timestamp": "NaT"}'),
        (2, '{"pid": "\\u0037", "timestamp": "2025-03-31T05:29:54+05:30", "extra": 1}'),
    ]
    tail = spark.createDataFrame(rows, "position int, payload string")
    got = {r["position"]: r for r in live.decode_live_tail(tail).collect()}
    assert (got[0]["level_num"], got[0]["msg_len"], got[0]["is_anomaly"]) == (2, 5, -1)
    assert got[0]["timestamp"].isoformat() == "2025-03-30T23:59:54"
    assert (got[1]["level_num"], got[1]["msg_len"], got[1]["timestamp"]) == (None, None, None)
    assert got[2]["pid"] == "7" and got[2]["timestamp"].isoformat() == "2025-03-30T23:59:54"
