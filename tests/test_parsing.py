"""Header parsing, enrichment and the loose grammar on hand-written edge lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsieve.operators.enrich import enrich_logs
from logsieve.operators.forest import RuleModel
from logsieve.operators.parse import clean_lines, parse_logs, parse_logs_loose

T = "\t"
# (line, pid, level, component, message, msg_len, level_num, UTC timestamp, kept by the loose grammar)
EDGE_LINES = [
    ("150124 103000 42 INFO a.B$C: wrote block 7", "42", "INFO", "a.B$C", "wrote block 7", 13, 0,
     dt.datetime(2024, 1, 15, 5, 0, 0), True),
    ("150124 020000 42 WARN a.B: peer h:9000: slow", "42", "WARN", "a.B", "peer h:9000: slow", 17, 1,
     dt.datetime(2024, 1, 14, 20, 30, 0), True),
    ("150124 103001 007 ERROR a.B: failed", "007", "ERROR", "a.B", "failed", 6, 2,
     dt.datetime(2024, 1, 15, 5, 0, 1), True),
    ("150124 103002 7 DEBUG a.B: probe", "7", "", "a.B", "probe", 5, None, dt.datetime(2024, 1, 15, 5, 0, 2), True),
    ("150124 103003 7 FATAL a.B: saw ERROR twice", "7", "ERROR", "a.B", "saw ERROR twice", 15, 2,
     dt.datetime(2024, 1, 15, 5, 0, 3), True),
    ("150124 103004 7 WARNING a.B: low", "7", "WARN", "a.B", "low", 3, 1, dt.datetime(2024, 1, 15, 5, 0, 4), True),
    ("150124 103005 7 INFO web-1: up", "7", "INFO", "", "up", 2, 0, dt.datetime(2024, 1, 15, 5, 0, 5), True),
    ("150124 103006 7 INFO host:80 said: hi", "7", "INFO", "host", "", 0, 0, dt.datetime(2024, 1, 15, 5, 0, 6), True),
    ("310224 103007 7 INFO a.B: no such day", "7", "INFO", "a.B", "no such day", 11, 0, None, True),
    ("010169 053000 7 INFO a.B: pivot", "7", "INFO", "a.B", "pivot", 5, 0, dt.datetime(1969, 1, 1, 0, 0, 0), True),
    ("010168 053000 7 INFO a.B: pivot", "7", "INFO", "a.B", "pivot", 5, 0, dt.datetime(2068, 1, 1, 0, 0, 0), True),
    ("150124 235960 7 INFO a.B: leap", "7", "INFO", "a.B", "leap", 4, 0, None, True),
    ("150124 1030009 7 INFO a.B: long time", "", "INFO", "", "long time", 9, 0, dt.datetime(2024, 1, 15, 5, 0, 0), True),
    ("081109 120000 7 INFO a.B: order", "7", "INFO", "a.B", "order", 5, 0, dt.datetime(2009, 11, 8, 6, 30, 0), True),
    ("150124 103009 7 INFO a.B: é😀", "7", "INFO", "a.B", "é😀", 2, 0, dt.datetime(2024, 1, 15, 5, 0, 9), True),
    ("150124 103010 7 INFO a.B:", "7", "INFO", "a.B", "", 0, 0, dt.datetime(2024, 1, 15, 5, 0, 10), True),
    ("at a.B.run(B.java:12)", "", "", "", "", 0, None, None, False),
    ("Caused by: disk ERROR", "", "ERROR", "", "disk ERROR", 10, 2, None, False),
    ('h.example - - [01/Jul/1995:00:00:01 -0400] "GET / HTTP/1.0" 200 62', "", "", "", "", 0, None, None, False),
]


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [(i, line) for i, (line, *_rest) in enumerate(EDGE_LINES)]
    lines = spark.createDataFrame(rows, "seq long, log_line string")
    out = enrich_logs(parse_logs(clean_lines(lines, "log_line"), "line"), RuleModel())
    return {r["seq"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(EDGE_LINES)))
def test_edge_line_fields(enriched, i):
    line, pid, level, component, message, msg_len, level_num, ts, _ = EDGE_LINES[i]
    r = enriched[i]
    assert (r["pid"], r["level"], r["component"], r["message"]) == (pid, level, component, message), line
    assert (r["msg_len"], r["level_num"], r["timestamp"]) == (msg_len, level_num, ts), line
    if pid == "" or level_num is None:
        assert r["is_anomaly"] == 0


def test_padded_line_parses_after_cleaning(spark):
    # A made-up line padded with spaces and a tab.
    lines = spark.createDataFrame([("  150124 103011 7 INFO a.B: padded" + T,)], "log_line string")
    row = parse_logs(clean_lines(lines), "line").first()
    assert (row["pid"], row["message"]) == ("7", "padded")
    raw = parse_logs(lines).first()
    assert raw["date"] == "" and raw["message"] == "padded" + T


def test_blank_lines_are_dropped_by_cleaning(spark):
    lines = spark.createDataFrame([("   ",), ("\t\r",), ("　x ",)], "log_line string")
    assert [r["line"] for r in clean_lines(lines).collect()] == ["x"]


def test_null_payload_gives_null_fields(spark):
    lines = spark.createDataFrame([(None,)], "log_line string")
    row = enrich_logs(parse_logs(lines), RuleModel()).first()
    assert row["date"] is None and row["message"] is None and row["msg_len"] is None
    assert row["is_anomaly"] == 0


@pytest.mark.parametrize("i", range(len(EDGE_LINES)))
def test_loose_grammar_keeps_or_drops(spark, i):
    line, *_rest, kept = EDGE_LINES[i]
    lines = spark.createDataFrame([(line,)], "log_line string")
    assert parse_logs_loose(lines).count() == (1 if kept else 0)


def test_loose_grammar_fields(spark):
    rows = [
        ("150124 103002 7 DEBUG a.B: probe",),
        ("150124 103003 007 info   rest of it\t\r",),
        (" 150124 103003 7 INFO lead space",),
        ("150124 103003 7 INFO ",),
    ]
    lines = spark.createDataFrame(rows, "log_line string")
    got = [tuple(r) for r in parse_logs_loose(lines).select("date", "time", "pid", "level", "message").collect()]
    assert got == [
        ("150124", "103002", "7", "DEBUG", "a.B: probe"),
        ("150124", "103003", "007", "info", "rest of it\t"),
    ]


def test_year_first_dates(spark):
    from logsieve.functions.timefmt import log_event_ts

    df = spark.createDataFrame([("250303", "120000"), ("990101", "000000"), ("250230", "000000")], "d string, t string")
    got = [r[0] for r in df.select(log_event_ts(F.col("d"), F.col("t"), "ymd")).collect()]
    assert got == [dt.datetime(2025, 3, 3, 6, 30), dt.datetime(1998, 12, 31, 18, 30), None]
