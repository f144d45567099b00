"""One history store behind the topic stream, the file loader and the panels."""

import uuid

import pytest
from pyspark.sql import types as T

from logsieve.config import fresh_dir
from logsieve.operators.forest import RuleModel
from logsieve.plans import history
from logsieve.plans.files import load_lines_into_history, load_requests_into_history
from logsieve.schema import RECORD_FIELDS, TOPIC_SCHEMA
from logsieve.sources.store import KeyedStore, history_store
from logsieve.sources.topic import ArchiveSink, with_offsets
from logsieve.streaming.topic import TopicPipeline
from tests.compare import diff, duck_rows, spark_rows


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_every_published_line_is_stored_once(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    stored = history.ship_files_to_history(spark, tables_dir).persist()
    got = spark_rows(stored.select(*RECORD_FIELDS, "log_date"))
    want = duck_rows(tables_dir, history.SHIPPED_RECORDS_SQL)
    assert got == want, diff(got, want)
    spans = stored.groupBy("topic_partition").agg({"*": "count", "msg_offset": "max"}).collect()
    assert spans and all(r["count(1)"] == r["max(msg_offset)"] + 1 for r in spans)
    assert stored.select("topic_partition", "msg_offset").distinct().count() == stored.count()


def test_offsets_go_on_without_gaps_and_keep_line_order(spark):
    """Made-up lines: one long file, some short ones, more published later."""
    rows = [("/long", k) for k in range(0, 300, 3)] + [(f"/f{k % 7}", k) for k in range(50)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long")
    first = spark.createDataFrame([(1, 10)], "topic_partition int, next_offset long")
    numbered = with_offsets(lines, first, partitions=3, block_lines=20).collect()
    assert len(numbered) == len(rows)
    for partition, start in ((0, 0), (1, 10), (2, 0)):
        found = sorted((r.msg_offset, r.file_path, r.line_no) for r in numbered if r.topic_partition == partition)
        assert [offset for offset, _, _ in found] == list(range(start, start + len(found)))
        for name in {f for _, f, _ in found}:
            places = [n for _, f, n in found if f == name]
            assert places == sorted(places)
    assert len({r.topic_partition for r in numbered if r.file_path == "/long"}) == 3


def test_a_second_run_consumes_only_what_was_published_since(spark):
    sink = ArchiveSink(fresh_dir(spark, "topic"))
    lines = spark.createDataFrame([("/a", k, f"030325 10111{k} 7 INFO Made: up {k}".encode()) for k in range(5)],
                                  "file_path string, line_no long, value binary")
    pipeline = TopicPipeline(spark, RuleModel(), fresh_dir(spark, "consumed"), sinks=("history",))
    for batch, expected in ((0, 5), (0, 5), (1, 10)):
        sink.write(lines, batch)
        history.consume_archive(pipeline, sink.path)
        history.consume_archive(pipeline, sink.path)
        assert pipeline.history_table().count() == expected


def test_panels_do_not_depend_on_who_writes_first(spark):
    """Made-up messages and lines; some messages come again after the load."""
    import datetime as dt

    sent = dt.datetime(2025, 3, 3, 12)
    messages = [(k, k % 2, "logs", sent, f"030325 10111{k} {k % 3} ERROR Made: up {'x' * 9 * k}".encode()) for k in range(9)]
    lines = spark.createDataFrame([("/a", 1, "030325 101112 7 WARNING made up"), ("/a", 2, "")],
                                  "file_path string, line_no long, log_line string")
    found = []
    for order in ("stream load redeliver", "load stream redeliver", "stream redeliver load"):
        pipeline = TopicPipeline(spark, RuleModel(), f"{fresh_dir(spark, 'panels')}-{uuid.uuid4().hex[:4]}", sinks=("history",))
        batch = 0
        for step in order.split():
            if step == "load":
                load_lines_into_history(lines, pipeline.history, "load-1")
            else:
                some = messages if step == "stream" else messages[3:6]
                pipeline.process_batch(spark.createDataFrame(some, TOPIC_SCHEMA), batch)
                batch += 1
        found.append(sorted(map(str, history.panel_values(pipeline.history.read()).collect())))
    assert found[0] == found[1] == found[2]
    assert any("total_logs" in row and "value=10" in row for row in found[0])


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_compaction_report(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    report = history.compact_history(spark, tables_dir).collect()
    messages = spark.read.parquet(f"{tables_dir}/log_messages.parquet").select("topic_partition", "msg_offset").distinct().count()
    assert sum(r.records for r in report) == messages
    assert all(r.files_before >= r.files_after == 1 for r in report)
    assert len({r.log_date for r in report}) == len(report)
    files = history.history_file_report(spark, tables_dir).collect()
    assert {(r.log_date, r.records) for r in files} == {(r.log_date, r.records) for r in report}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_panels_match_sql(spark, tables_root, table_set):
    tables_dir = f"{tables_root}/{table_set}"
    got = spark_rows(history.dashboard_from_shared_history(spark, tables_dir))
    want = duck_rows(tables_dir, history.DASHBOARD_FROM_SHARED_HISTORY_SQL)
    assert got == want, diff(got, want)


def test_requests_join_a_history_that_goes_on(spark):
    """Made-up messages and requests, added before, between and after the messages; some come twice."""
    import datetime as dt

    sent = dt.datetime(2025, 3, 3, 12)
    messages = [(k, k % 2, "logs", sent, f"030325 10111{k} {k} INFO Made: up".encode()) for k in range(9)]
    lines = spark.createDataFrame([
        ("/w", 1, '192.0.2.1 - - [03/Mar/2025:12:00:00 +0000] "GET /a HTTP/1.1" 200 10'), ("/w", 2, "no request"),
        ("/w", 3, '192.0.2.1 - - [03/Mar/2025:12:00:00 +0000] "GET /a HTTP/1.1" 200 10'),
    ], "file_path string, line_no long, log_line string")
    found = []
    for order in ("add early late", "early add late", "early late add"):
        pipeline = TopicPipeline(spark, RuleModel(), fresh_dir(spark, "mixed"), sinks=("history",))
        quarantine = KeyedStore(spark, f"{pipeline.root}/bad", date_col=None, keys=["file_path", "line_no"])
        for step in order.split():
            if step == "add":
                for _ in range(2):
                    load_requests_into_history(lines, pipeline.history, quarantine, "requests-0")
            else:
                part = messages[:5] if step == "early" else messages[3:]
                pipeline.process_batch(spark.createDataFrame(part, TOPIC_SCHEMA), int(step == "late"))
        assert [r.line_no for r in quarantine.read().collect()] == [2]
        rows = spark_rows(history.logs_and_requests(pipeline.history))
        pipeline.history.compact()
        assert spark_rows(history.logs_and_requests(pipeline.history)) == rows
        found.append(rows)
    assert found[0] == found[1] == found[2] and len(found[0]) == 11


def test_a_column_keeps_its_type(spark):
    store = history_store(spark, fresh_dir(spark, "typed"))
    store.widen(T.StructType().add("bytes", "long"))
    store.widen(T.StructType().add("bytes", "long"))
    with pytest.raises(ValueError):
        store.widen(T.StructType().add("bytes", "string"))
    with pytest.raises(ValueError):
        store.widen(T.StructType().add("pid", "long"))
