"""Dashboard panels: laws tying the series, points and counts together."""

import pytest

from logsieve.plans import dashboard

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", SETS)
def test_series_are_the_grouped_points(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    series = dashboard.metric_series(spark, tables_dir).orderBy("target_order").collect()
    assert [(r["target_order"], r["target"]) for r in series] == list(enumerate(dashboard.SERIES_TARGETS, start=1))
    points = dashboard.metric_points(spark, tables_dir).collect()
    for row in series:
        want = sorted((p["ts_ms"], p["doc_id"], p["value"]) for p in points if p["target"] == row["target"])
        got = [(d["ts_ms"], d["value"]) for d in row["datapoints"]]
        assert got == [(t, v) for t, _, v in want]
    assert {r["target"]: len(r["datapoints"]) for r in series}["pid"] == 0
    assert {r["target"]: len(r["datapoints"]) for r in series}["nope"] == 0


@pytest.mark.parametrize("table_set", SETS)
def test_level_counts_sum_to_total(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    total = dashboard.total_logs(spark, tables_dir).first()["total_count"]
    assert sum(r["Count"] for r in dashboard.logs_by_level(spark, tables_dir).collect()) == total


def test_empty_history(spark):
    from pyspark.sql import types as T

    from logsieve.operators import dashboard as ops
    from logsieve.schema import RECORD_SCHEMA

    schema = T.StructType([T.StructField("doc_id", T.StringType())] + RECORD_SCHEMA.fields)
    empty = spark.createDataFrame([], schema)
    assert ops.total_logs(empty).first()[0] == 0
    assert ops.anomaly_count(empty).first()[0] == 0
    assert ops.unique_pids(empty).first()[0] == 0
    assert ops.logs_by_level(empty).count() == 0
    assert ops.anomaly_by_pid(empty).count() == 0
    assert ops.tag_values(empty, "component").count() == 0
    assert ops.tag_values(empty, "nope").count() == 0
    assert ops.raw_logs(empty).count() == 0
