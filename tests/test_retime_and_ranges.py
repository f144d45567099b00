"""Named source zones, distinct pids of time ranges and anomaly bursts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from logsieve.functions import timefmt
from logsieve.operators.dashboard import filter_time_range
from logsieve.operators.forest import RuleModel
from logsieve.operators.sketches import covering_blocks, pid_sketches, unique_pids_by_range
from logsieve.config import fresh_dir
from logsieve.plans import dashboard, history
from logsieve.plans.common import imported_history
from logsieve.schema import TOPIC_SCHEMA
from logsieve.streaming.topic import TopicPipeline


@pytest.mark.parametrize("zone, wall, utc", [
    ("America/New_York", "2025-03-09 02:30:00", "2025-03-09 07:30:00"),
    ("America/New_York", "2025-11-02 01:30:00", "2025-11-02 06:30:00"),
    ("America/New_York", "2025-11-02 00:59:59", "2025-11-02 04:59:59"),
    ("America/New_York", "2025-11-02 02:00:00", "2025-11-02 07:00:00"),
    ("America/New_York", "2055-07-01 12:00:00", "2055-07-01 16:00:00"),
    ("Australia/Lord_Howe", "2025-04-06 01:45:00", "2025-04-05 15:15:00"),
    ("Asia/Kolkata", "2025-03-09 02:30:00", "2025-03-08 21:00:00"),
])
def test_wall_times_of_named_zones(spark, zone, wall, utc):
    got = spark.sql(f"SELECT TIMESTAMP'{wall}+00:00' AS wall").select(timefmt.zone_instant(F.col("wall"), zone).cast("string")).first()[0]
    assert got == utc


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_a_retimed_history_has_the_zone_of_its_sources(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    store = imported_history(spark, tables_dir)
    streamed = {r.doc_id: r.timestamp for r in store.read().where("msg_len IS NULL").collect()}
    history.retime_store(store, "Asia/Kolkata")
    rows = store.read().withColumn("day", timefmt.utc_date(F.col("timestamp"))).collect()
    expected = {r.doc_id: r.event_ts for r in dashboard.log_timestamps(spark, tables_dir).collect()} | streamed
    assert {r.doc_id: r.timestamp for r in rows} == expected
    assert all(r.log_date == r.day for r in rows)
    assert history.retime_history(spark, tables_dir).count() == len(rows)


@pytest.mark.parametrize("bound", ["nonsense", "2000", "2025-02-30", "2025-01-01T25:00:00Z", ""])
def test_bounds_that_are_no_instant_are_errors(spark, bound):
    with pytest.raises(ValueError):
        filter_time_range(spark.range(1).withColumn("timestamp", F.current_timestamp()), bound, "2025-01-01")


def test_blocks_cover_exactly_the_hours_of_a_range(spark):
    draw = random.Random(4)
    ranges = [(0, 0), (1, 1), (0, 7), (1, 6), (7, 8)] + [tuple(sorted(draw.choices(range(5000), k=2))) for _ in range(200)]
    rows = spark.createDataFrame(ranges, "a long, b long").select("a", "b", covering_blocks(F.col("a"), F.col("b")).alias("blocks"))
    for r in rows.collect():
        hours = sorted(h for x in r.blocks for h in range(x.block << x.level, (x.block + 1) << x.level))
        assert hours == list(range(r.a, r.b + 1))
        assert len(r.blocks) <= 2 * max(1, (r.b - r.a + 1).bit_length())


def test_null_and_empty_pids_are_values_of_their_own(spark):
    at = dt.datetime(2025, 3, 3, 12, 30)
    logs = spark.createDataFrame([("7", at), ("007", at), ("", at), (None, at), ("7", at), ("9", None)], "pid string, timestamp timestamp")
    asked = spark.createDataFrame([(1, at, at), (2, at + dt.timedelta(hours=1), at + dt.timedelta(days=9))],
                                  "request_id long, range_from timestamp, range_to timestamp")
    found = {r.request_id: r.unique_pids for r in unique_pids_by_range(asked, pid_sketches(logs)).collect()}
    assert found == {1: 4, 2: 0}


def test_bursts_do_not_depend_on_order_or_batches(spark):
    """Made-up anomalies of two pids; a late one joins two bursts."""
    start = dt.datetime(2025, 3, 3, 10)
    minutes = {7: [0, 10, 40, 100, 110, 120, 70, 300], 8: [0, 31, 62]}
    sent, line = [], "{:%d%m%y %H%M%S} {} ERROR Made: up {}"
    for pid, times in minutes.items():
        for m in times:
            text = line.format(start + dt.timedelta(minutes=m), pid, "x" * 40)
            sent.append((len(sent), 0, "logs", start, text.encode()))
    found = []
    for seed, size in ((0, 99), (1, 2), (2, 4)):
        random.Random(seed).shuffle(sent)
        pipeline = TopicPipeline(spark, RuleModel(), fresh_dir(spark, "bursts"), sinks=("bursts",))
        for batch, k in enumerate(range(0, len(sent), size)):
            part = spark.createDataFrame(sent[k : k + size], TOPIC_SCHEMA)
            pipeline.process_batch(part, batch)
            pipeline.process_batch(part, batch)
        found.append(sorted((r.pid, (r.end - r.start).seconds // 60, r.anomalies) for r in pipeline.bursts.read().collect()))
    assert found == [[("7", 120, 7)]] * 3
