"""Log files: exact line numbers across file splits, and folder streams."""

import os
import uuid

from pyspark.sql import functions as F

from logsieve.config import work_root
from logsieve.operators.forest import RuleModel
from logsieve.sources.files import read_log_files
from logsieve.sources.topic import ArchiveSink
from logsieve.streaming.files import LogDirToHistory, LogDirToTopic, await_done


def _folder(spark):
    return f"{work_root(spark)}/files-test-{uuid.uuid4().hex[:8]}".removeprefix("file:")


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        for line in lines:
            out.write(line + "\n")


def test_line_numbers_survive_small_splits(spark):
    root = _folder(spark)
    lines_a = [f"150124 1030{i % 60:02d} {i} INFO a.B: line {i}" + ("\r" if i % 3 == 0 else "") for i in range(3000)]
    lines_b = ["", "  padded", "last"]
    _write(f"{root}/a/app.log", lines_a)
    _write(f"{root}/b/app.log", lines_b)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_log_files(spark, [root])
        got = {(r["file_path"].rsplit("/", 2)[-2], r["line_no"]): r["log_line"] for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert df.rdd.getNumPartitions() > 4
    want = {("a", i + 1): line for i, line in enumerate(lines_a)}
    want.update({("b", i + 1): line for i, line in enumerate(lines_b)})
    assert got == want


def test_missing_input_path_is_an_error(spark):
    import pytest

    with pytest.raises(FileNotFoundError):
        read_log_files(spark, [f"{_folder(spark)}/nothing-here"])


def test_folder_stream_takes_matching_files_once(spark):
    root = _folder(spark)
    landing = f"{root}/landing"
    _write(f"{landing}/n1/app.log", ["150124 103000 42 INFO a.B: one", "\r", "  150124 103001 42 WARN a.B: two\r"])
    _write(f"{landing}/n1/app.log.1", ["150124 103000 42 INFO a.B: rotated"])
    sink = ArchiveSink(f"{root}/topic")
    job = LogDirToTopic(sink, landing_root=root)
    await_done(job.start(spark, landing, f"{root}/ck-topic", trigger={"availableNow": True}))
    msgs = sorted((r["file_path"], r["line_no"], bytes(r["value"])) for r in sink.read(spark).collect())
    assert msgs == [
        ("/landing/n1/app.log", 1, b"150124 103000 42 INFO a.B: one"),
        ("/landing/n1/app.log", 3, b"  150124 103001 42 WARN a.B: two"),
    ]
    # A second run with the same checkpoint takes nothing new.
    await_done(job.start(spark, landing, f"{root}/ck-topic", trigger={"availableNow": True}))
    assert sink.read(spark).count() == 2

    hist = LogDirToHistory(spark, RuleModel(), f"{root}/history", landing_root=root)
    await_done(hist.start(spark, landing, f"{root}/ck-history", trigger={"availableNow": True}))
    rows = hist.history.read().orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2, 3]
    assert rows[0]["message"] == "one" and rows[1]["date"] == "" and rows[2]["date"] == ""
    assert rows[0]["log_date"] is not None and rows[1]["log_date"] is None
    assert hist.history.read().where(F.col("file_path").endswith(".1")).count() == 0


def test_access_log_stream_is_independent_of_file_batches(spark):
    from logsieve.operators.access import split_access_lines
    from logsieve.streaming.files import AccessLogStream

    root = _folder(spark)
    # Made-up access-log lines: valid ones, a '-' size, a request without
    # protocol, a lower-case method, a truncated line and a blank one.
    a = [
        'h1.example - - [01/Jul/1995:00:00:01 -0400] "GET / HTTP/1.0" 200 62',
        'h2.example - - [01/Jul/1995:00:00:09 -0400] "GET /missing HTTP/1.0" 404 -',
        'h1.example - - [01/Jul/1995:23:59:59 +0000] "get /x"  200 7',
        'h1.example - - [01/Jul/1995:23:59:59 +0000] "get /x" 200 7',
        'h3.example - - [01/Jul/1995:00:00:0',
        "",
    ]
    b = ['proxy.example - - [02/Jul/1995:10:00:00 +0200] "POST /api?q=1 HTTP/1.1" 500 0']
    _write(f"{root}/landing/a/access-0.log", a)
    _write(f"{root}/landing/b/access-1.log", b)
    job = AccessLogStream(spark, f"{root}/requests", f"{root}/quarantine", landing_root=root)
    await_done(job.start(spark, f"{root}/landing", f"{root}/ck", glob=None,
                         trigger={"availableNow": True}, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in job.requests.read().drop("ingest").select(
        "file_path", "line_no", "host", "event_ts", "method", "path", "protocol", "status", "bytes").collect())
    lines = spark.createDataFrame(
        [("/landing/a/access-0.log", i + 1, line) for i, line in enumerate(a)]
        + [("/landing/b/access-1.log", i + 1, line) for i, line in enumerate(b)],
        "file_path string, line_no long, log_line string",
    )
    good, bad = split_access_lines(lines)
    want = sorted(tuple(r) for r in good.drop("event_date").collect())
    assert got == want and len(got) == 4
    assert job.quarantine.read().count() == bad.count() == 3
    assert len({folder.split("/")[0] for folder in job.requests.manifest.read()[1]}) == 2


def test_path_based_load_and_publish(spark):
    from logsieve.plans.files import load_files_into_history, publish_files
    from logsieve.sources.store import KeyedStore

    root = _folder(spark)
    # Made-up log file lines: one the loose grammar takes, one it drops, one blank.
    _write(f"{root}/in/app.log", ["150124 103000 42 info a.B: up", " 150124 103000 42 INFO a.B: x", ""])
    history = f"{root}/history"
    load_files_into_history(spark, [f"{root}/in"], history, "load-1")
    load_files_into_history(spark, [f"{root}/in"], history, "load-2")
    stored = KeyedStore(spark, history, keys=["file_path", "line_no"]).read()
    assert stored.count() == 2
    assert {r["level"] for r in stored.collect()} == {"info"}
    sink = ArchiveSink(f"{root}/topic")
    publish_files(spark, [f"{root}/in"], sink)
    values = sorted(bytes(r["value"]) for r in sink.read(spark).collect())
    assert values == [b"150124 103000 42 INFO a.B: x", b"150124 103000 42 info a.B: up"]
    import pytest

    with pytest.raises(FileNotFoundError):
        load_files_into_history(spark, [f"{root}/missing"], history, "load-3")
