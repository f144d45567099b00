"""Approximate answers stay within their stated error bounds."""

import math
from collections import Counter

import pytest

from logsieve.plans import messages, trends
from logsieve.plans.common import history

SETS = ["sf0.01", "odd"]


def _pids(spark, tables_dir):
    return [r["pid"] for r in messages.parse_logs(spark, tables_dir).collect() if r["pid"]]


@pytest.mark.parametrize("table_set", SETS)
def test_unique_pid_estimate_within_five_percent(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    exact = len(set(_pids(spark, tables_dir)))
    estimate = messages.approx_unique_pids(spark, tables_dir).first()["estimate"]
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("table_set", SETS)
def test_heavy_hitters(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    n = messages._messages(spark, tables_dir).count()
    counts = Counter(_pids(spark, tables_dir))
    got = {r["pid"]: r["approx_count"] for r in messages.approx_top_pids(spark, tables_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())


@pytest.mark.parametrize("table_set", SETS)
def test_length_quantiles_rank_within_one_percent(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    rows = trends.approx_msg_len_quantiles(spark, tables_dir).collect()
    hist = {}
    for r in history(spark, tables_dir).where("msg_len IS NOT NULL AND level_num IS NOT NULL").collect():
        hist.setdefault(r["level_num"], []).append(r["msg_len"])
    assert {r["level_num"] for r in rows} == set(hist)
    for r in rows:
        values = sorted(hist[r["level_num"]])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            first = values.index(got) + 1
            last = n - values[::-1].index(got)
            assert first - 0.01 * n <= target <= last + 0.01 * n
