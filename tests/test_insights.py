"""Anomaly sessions across day boundaries and template masking."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators import insights

SCHEMA = T.StructType([
    T.StructField("pid", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("is_anomaly", T.IntegerType()),
])


def test_sessions_merge_across_bucket_edges(spark):
    t0 = dt.datetime(2025, 3, 3, 23, 50)
    # Made-up anomalous records: one run crossing midnight, a gap of exactly
    # 30 minutes (a new run), and a normal record that does not count.
    rows = [
        ("7", t0, -1), ("7", t0 + dt.timedelta(minutes=20), -1), ("7", t0 + dt.timedelta(minutes=45), -1),
        ("7", t0 + dt.timedelta(minutes=75), -1), ("7", t0 + dt.timedelta(minutes=76), 1),
        ("8", t0, -1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in insights.anomaly_sessions(df, 1800).collect())
    assert got == [
        ("7", t0, t0 + dt.timedelta(minutes=45), 3),
        ("7", t0 + dt.timedelta(minutes=75), t0 + dt.timedelta(minutes=75), 1),
        ("8", t0, t0, 1),
    ]


def test_template_masks(spark):
    df = spark.createDataFrame(
        [("copying ck_-123 from /10.1.2.3:50010 to /data/vol3/x.dat took 12.5 ms",)], "message string"
    )
    got = df.select(insights.message_template(F.col("message"))).first()[0]
    assert got == "copying <chunk> from /<ip> to <path> took <n> ms"
