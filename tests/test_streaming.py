"""Streaming jobs: results independent of batching, replays and restarts."""

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsieve.config import work_root
from logsieve.operators.forest import RuleModel
from logsieve.schema import TOPIC_SCHEMA
from logsieve.sources.topic import read_topic_archive
from logsieve.streaming.topic import TopicPipeline, enrich_messages

BASE = dt.datetime(2025, 3, 3, 0, 0, 0)


def _messages(n_per_partition=12, partitions=3):
    """Made-up topic messages; a few are redelivered copies or late lines."""
    rows = []
    for p in range(partitions):
        for off in range(n_per_partition):
            publish = BASE + dt.timedelta(minutes=10 * off + p)
            event = publish - dt.timedelta(days=3 if off == 5 else 0)
            level = ["INFO", "WARN", "ERROR"][off % 3]
            msg = "x" * (40 if off % 4 == 0 else 5)
            line = f"{event:%d%m%y} {event + dt.timedelta(hours=5, minutes=30):%H%M%S} {100 + p} {level} a.B: {msg}"
            if off == 7:
                line = "at a.B.run(B.java:12)"
            rows.append((off, p, "logs", publish, line.encode()))
    return rows


_ARROW_SCHEMA = pa.schema([
    ("msg_offset", pa.int64()), ("topic_partition", pa.int32()), ("topic", pa.string()),
    ("publish_ts", pa.timestamp("us", tz="UTC")), ("value", pa.binary()),
])


def _write_files(rows, folder, splits, first=0):
    """One Parquet file per split, named in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(splits, start=first):
        chosen = [rows[j] for j in part]
        cols = list(zip(*chosen))
        publish = [t.replace(tzinfo=dt.timezone.utc) for t in cols[3]]
        table = pa.Table.from_arrays(
            [pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int32()), pa.array(cols[2]),
             pa.array(publish, pa.timestamp("us", tz="UTC")), pa.array(cols[4], pa.binary())],
            schema=_ARROW_SCHEMA,
        )
        pq.write_table(table, f"{folder}/file-{i:03d}.parquet")


@pytest.fixture()
def scratch(spark):
    root = f"{work_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}".removeprefix("file:")
    return root


ALL_SINKS = ("history", "tail", "alerts", "trends", "pids", "levels", "quarantine", "late")


def _run(spark, rows, splits, root, capacity=5, sinks=ALL_SINKS, compact_every=None):
    src = f"{root}/src"
    _write_files(rows, src, splits)
    pipeline = TopicPipeline(spark, RuleModel(), f"{root}/out", sinks=sinks, tail_capacity=capacity,
                             compact_every=compact_every)
    stream = read_topic_archive(spark, src, streaming=True, glob="*.parquet", max_files_per_trigger=1)
    pipeline.run_available(stream, f"{root}/out/_checkpoint")
    return pipeline


def _expected_history(spark, rows):
    df = spark.createDataFrame(rows, TOPIC_SCHEMA).dropDuplicates(["topic_partition", "msg_offset"])
    return enrich_messages(df, RuleModel()).drop("publish_ts")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


COLS = ["topic_partition", "msg_offset", "date", "time", "pid", "level", "component", "message",
        "msg_len", "level_num", "timestamp", "is_anomaly"]


def test_history_is_independent_of_batching(spark, scratch):
    rows = _messages()
    # Redelivered copies: offsets 2 and 3 of partition 0 arrive again in a later file.
    rows_with_copies = rows + [rows[2], rows[3]]
    n = len(rows)
    splits = [list(range(0, n // 3)), list(range(n // 3, 2 * n // 3)), list(range(2 * n // 3, n + 2))]
    pipeline = _run(spark, rows_with_copies, splits, scratch)
    got = _rows(pipeline.history_table(), COLS)
    want = _rows(_expected_history(spark, rows), COLS)
    assert got == want
    one = _run(spark, rows_with_copies, [list(range(n + 2))], scratch + "-one")
    assert _rows(one.history_table(), COLS) == want


def test_tail_holds_newest_by_arrival(spark, scratch):
    rows = _messages()
    n = len(rows)
    pipeline = _run(spark, rows, [list(range(0, n, 2)), list(range(1, n, 2))], scratch, capacity=5)
    tail = pipeline.final_tail().orderBy("position").collect()
    assert [r["position"] for r in tail] == list(range(5))
    history = _expected_history(spark, rows).join(
        spark.createDataFrame(rows, TOPIC_SCHEMA).select("topic_partition", "msg_offset", "publish_ts").distinct(),
        ["topic_partition", "msg_offset"],
    )
    newest = history.orderBy(F.desc("publish_ts"), F.desc("topic_partition"), F.desc("msg_offset")).limit(5)
    assert [(r["topic_partition"], r["msg_offset"]) for r in tail] == [
        (r["topic_partition"], r["msg_offset"]) for r in newest.collect()
    ]
    stats = pipeline.tail_stats.read().first()
    assert stats["anomaly"] + stats["normal"] == 5


def test_replayed_batch_changes_nothing(spark, scratch):
    rows = _messages()
    pipeline = _run(spark, rows, [list(range(len(rows)))], scratch)
    before = {
        "history": _rows(pipeline.history_table(), COLS),
        "tail": _rows(pipeline.final_tail(), ["position", "topic_partition", "msg_offset"]),
        "alerts": _rows(pipeline.alerts_table(), ["topic_partition", "msg_offset"]),
        "trends": _rows(pipeline.trends.read(), ["bucket_start", "logs", "errors", "anomalies"]),
        "levels": _rows(pipeline.levels.read(), ["level", "messages"]),
        "quarantine": _rows(pipeline.quarantine.read(), ["topic_partition", "msg_offset", "reason"]),
        "late": _rows(pipeline.late.read(), ["topic_partition", "msg_offset", "lag_seconds"]),
    }
    assert before["late"] and before["quarantine"]
    batch = spark.createDataFrame(rows, TOPIC_SCHEMA)
    pipeline.process_batch(batch, 0)
    after = {
        "history": _rows(pipeline.history_table(), COLS),
        "tail": _rows(pipeline.final_tail(), ["position", "topic_partition", "msg_offset"]),
        "alerts": _rows(pipeline.alerts_table(), ["topic_partition", "msg_offset"]),
        "trends": _rows(pipeline.trends.read(), ["bucket_start", "logs", "errors", "anomalies"]),
        "levels": _rows(pipeline.levels.read(), ["level", "messages"]),
        "quarantine": _rows(pipeline.quarantine.read(), ["topic_partition", "msg_offset", "reason"]),
        "late": _rows(pipeline.late.read(), ["topic_partition", "msg_offset", "lag_seconds"]),
    }
    assert after == before


def test_redelivered_copies_in_a_later_batch_count_once(spark, scratch):
    rows = _messages()
    n = len(rows)
    pipeline = _run(spark, rows + rows[:6], [list(range(n)), list(range(n, n + 6))], scratch)
    levels = dict(_rows(pipeline.levels.read(), ["level", "messages"]))
    assert sum(levels.values()) == n
    trends = pipeline.trends.read().agg(F.sum("logs")).first()[0]
    assert trends == _expected_history(spark, rows).where("timestamp IS NOT NULL").count()


def test_restart_resumes_from_checkpoint(spark, scratch):
    rows = _messages()
    n = len(rows)
    src = f"{scratch}/src"
    out = f"{scratch}/out"
    _write_files(rows, src, [list(range(n // 2))])
    first = TopicPipeline(spark, RuleModel(), out, sinks=("history", "pids"))
    stream = read_topic_archive(spark, src, streaming=True, glob="*.parquet")
    first.run_available(stream, f"{out}/_checkpoint")
    _write_files(rows, src, [list(range(n // 2, n))], first=1)
    second = TopicPipeline(spark, RuleModel(), out, sinks=("history", "pids"))
    second.run_available(read_topic_archive(spark, src, streaming=True, glob="*.parquet"), f"{out}/_checkpoint")
    assert _rows(second.history_table(), COLS) == _rows(_expected_history(spark, rows), COLS)
    ranking = second.pid_ranking.read().orderBy("Rank").collect()
    assert [r["Rank"] for r in ranking] == list(range(1, len(ranking) + 1))


def test_quarantine_sink_matches_batch_check(spark, scratch):
    from logsieve.operators.quality import quarantine_unparsable

    rows = _messages()
    rows = rows + [(99, 0, "logs", BASE, None), (100, 0, "logs", BASE, b"   ")]
    pipeline = _run(spark, rows, [list(range(len(rows)))], scratch, sinks=("history", "quarantine"))
    got = _rows(pipeline.quarantine.read(), ["topic_partition", "msg_offset", "reason"])
    want = _rows(quarantine_unparsable(spark.createDataFrame(rows, TOPIC_SCHEMA)),
                 ["topic_partition", "msg_offset", "reason"])
    assert got == want and len(got) >= 3
    assert pipeline.history_table().count() == len(rows)


def test_dashboard_reads_the_ingested_store(spark, scratch):
    from logsieve.operators import dashboard as ops

    rows = _messages()
    pipeline = _run(spark, rows, [list(range(0, 18)), list(range(18, len(rows)))], scratch, sinks=("history",))
    stored = pipeline.history_table()
    newest = ops.raw_logs(stored, n=3).orderBy("Rank").collect()
    assert [r["doc_id"].split("/")[1] for r in newest] == ["stream-000000000001"] * 3
    assert ops.total_logs(stored).first()[0] == len(rows)
    assert ops.anomaly_by_pid(stored).count() > 0


def test_history_rows_are_mirrored_to_another_format(spark, scratch):
    from logsieve.sources.store import FormatSink

    rows = _messages()
    mirror_path = f"{scratch}/mirror"
    src = f"{scratch}/src"
    _write_files(rows, src, [list(range(len(rows)))])
    pipeline = TopicPipeline(spark, RuleModel(), f"{scratch}/out", sinks=("history",),
                             mirrors=[FormatSink("json", path=mirror_path)])
    pipeline.run_available(read_topic_archive(spark, src, streaming=True, glob="*.parquet"), f"{scratch}/ck")
    assert spark.read.json(mirror_path).count() == pipeline.history_table().count() == len(rows)


def test_compacting_while_streaming_keeps_the_history(spark, scratch):
    rows = _messages()
    rows_with_copies = rows + [rows[2], rows[30]]
    n = len(rows)
    splits = [list(range(0, 12)), list(range(12, 24)), list(range(24, n + 2))]
    pipeline = _run(spark, rows_with_copies, splits, scratch, sinks=("history",), compact_every=2)
    assert any(folder.startswith("merged/") for folder in pipeline.history.manifest.read()[1])
    assert _rows(pipeline.history_table(), COLS) == _rows(_expected_history(spark, rows), COLS)


def test_streams_and_loads_share_one_history(spark, scratch):
    from logsieve.operators import dashboard as ops
    from logsieve.plans.files import load_lines_into_history
    from logsieve.streaming.files import LogDirToHistory

    rows = _messages()
    root = f"{scratch}/shared"
    line = "030325 101112 77 INFO Loaded: made up for this test"
    lines = spark.createDataFrame([("/a.log", 1, line), ("/a.log", 2, "no header")],
                                  "file_path string, line_no long, log_line string")
    pipeline = TopicPipeline(spark, RuleModel(), f"{scratch}/out", sinks=("history",), history_root=root)
    # The store holds only loaded records when the first message arrives.
    load_lines_into_history(lines, pipeline.history, "load-000000000000")
    pipeline.process_batch(spark.createDataFrame(rows, TOPIC_SCHEMA), 0)
    load_lines_into_history(lines, pipeline.history, "load-000000000001")
    # Two messages arrive again, with a new one.
    new = (1000, 0, "logs", BASE, b"030325 101113 78 INFO Late: made up for this test")
    pipeline.process_batch(spark.createDataFrame([*rows[:2], new], TOPIC_SCHEMA), 1)
    stored = pipeline.history_table()
    assert stored.where("msg_offset IS NOT NULL").count() == len(rows) + 1
    assert stored.where("file_path IS NOT NULL").count() == 2
    assert [r["doc_id"].split("/")[1] for r in ops.raw_logs(stored, n=2).orderBy("Rank").collect()] == [
        "stream-000000000001", "load-000000000001"]
    # A landing folder's files go to the same table, and compacting keeps all of it.
    landed = LogDirToHistory(spark, RuleModel(), root)
    assert landed.history.schema == pipeline.history.schema
    before = _rows(stored, ["doc_id", *COLS[2:]])
    assert pipeline.history.compact("000000000001")
    assert _rows(pipeline.history_table(), ["doc_id", *COLS[2:]]) == before
