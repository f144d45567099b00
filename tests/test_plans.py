"""Physical plans: filters and projections reach the scan, top-k stays bounded,
aggregations combine on the map side, partitions are pruned."""

import datetime as dt
import uuid

from logsieve.config import work_root
from logsieve.operators import dashboard
from logsieve.plans import dashboard as panels
from logsieve.plans import trends
from logsieve.sources.store import KeyedStore


def _plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_anomaly_by_pid_pushes_the_label_and_prunes_columns(spark, tables_root):
    plan = _plan(panels.anomaly_by_pid(spark, f"{tables_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(is_anomaly), EqualTo(is_anomaly,-1)]" in plan
    assert "ReadSchema: struct<pid:string,is_anomaly:int>" in plan
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan


def test_annotation_range_reaches_the_scan(spark, tables_root):
    plan = _plan(panels.error_annotations(spark, f"{tables_root}/sf0.001"))
    assert "IsNull(timestamp)" in plan and "EqualTo(level,ERROR)" in plan


def test_trends_combine_before_the_shuffle(spark, tables_root):
    plan = _plan(trends.log_trends(spark, f"{tables_root}/sf0.001"))
    assert plan.index("partial_count") > plan.index("Exchange")


def test_time_range_prunes_history_partitions(spark):
    root = f"{work_root(spark)}/plan-test-{uuid.uuid4().hex[:8]}".removeprefix("file:")
    rows = [(f"d{i}", dt.datetime(2025, 3, 1 + i, 12), dt.date(2025, 3, 1 + i)) for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id string, timestamp timestamp, log_date date")
    KeyedStore(spark, root, keys=["doc_id"]).write_batch(df, "b-1")
    stored = KeyedStore(spark, root).read()
    picked = dashboard.filter_time_range(stored, "2025-03-02T00:00:00Z", "2025-03-03T23:59:59Z")
    plan = _plan(picked)
    assert "PartitionFilters" in plan and "log_date" in plan.split("PartitionFilters")[1][:300]
    assert sorted(r["doc_id"] for r in picked.collect()) == ["d1", "d2"]
