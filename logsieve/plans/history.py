"""Jobs over the shared history store: filling it from the topic and from files,
answering panels from it, and its maintenance."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.config import fresh_dir
from logsieve.operators import dashboard as panels
from logsieve.operators import history as ops
from logsieve.operators.history import dedupe_history as dedupe
from logsieve.plans.common import (
    ENRICHED_LINES_CTES_SQL, ENRICHED_MESSAGES_CTES_SQL, imported_history, stored_forest, stored_records, tables,
)
from logsieve.plans.dashboard import ANOMALY_BY_PID_SQL, ANOMALY_COUNT_SQL, LOGS_BY_LEVEL_SQL, TOTAL_LOGS_SQL, UNIQUE_PIDS_SQL
from logsieve.plans.files import INGEST_ACCESS_LOGS_SQL, PARSE_LOGS_LOOSE_SQL, PUBLISH_LOG_FILES_SQL
from logsieve.plans.files import load_lines_into_history, load_requests_into_history, published_lines
from logsieve.plans.streams import HISTORY_DDL, STREAM_TOPIC_TO_HISTORY_SQL, run_topic_pipeline
from logsieve.schema import ACCESS_SCHEMA, HISTORY_SCHEMA, RECORD_FIELDS, record_columns_ddl
from logsieve.sources.store import KeyedStore, SnapshotTable
from logsieve.sources.topic import read_topic_archive
from logsieve.streaming.topic import MESSAGE_KEY, TopicPipeline

UNIFIED_COLUMNS = ["origin", "topic_partition", "msg_offset", "file_path", "line_no", *RECORD_FIELDS]
UNIFIED_DDL = record_columns_ddl("origin string", "topic_partition int", "msg_offset bigint", "file_path string",
                                 "line_no bigint")


def dedupe_store(store: KeyedStore) -> DataFrame:
    """Remove repeated records from the history that readers use, in one step.
    Returns the ``doc_id`` of each kept record, the earliest, with its ``copies``."""
    kept = SnapshotTable(store.spark, fresh_dir(store.spark, "kept-records"))
    kept.publish(dedupe(stored_records(store)).select("doc_id", "copies"), version=1, partitions=None)
    store.rewrite(lambda rows: rows.join(kept.read().select("doc_id"), "doc_id", "left_semi"), "deduplicated")
    return kept.read()


def dedupe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the earliest copy of each repeated record of the stored history."""
    return dedupe_store(imported_history(spark, tables_dir))


def retime_store(store: KeyedStore, zone: str) -> None:
    """Put the history that readers use right for sources on the clock of ``zone``, in one step."""
    store.rewrite(lambda rows: ops.retime_history(rows, zone), "retimed")


def retime_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamps and dates of the stored history for sources on New York's clock."""
    store = imported_history(spark, tables_dir)
    retime_store(store, "America/New_York")
    stored = store.read()
    if stored is None:
        return spark.createDataFrame([], "doc_id string, timestamp timestamp, log_date date")
    return stored.select("doc_id", "timestamp", F.col("log_date").cast("date"))


def unified_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed records (the topic ingest) and bulk-loaded file records in one
    history store, read back as the dashboard sees it."""
    pipeline = run_topic_pipeline(spark, tables_dir, ("history",))
    load_lines_into_history(tables(spark, tables_dir, "log_file_lines"), pipeline.history, "load-000000000000")
    stored = pipeline.history.read()
    if stored is None:
        return spark.createDataFrame([], UNIFIED_DDL)
    origin = F.when(F.col("ingest").startswith("load-"), F.lit("file")).otherwise(F.lit("stream"))
    return stored.withColumn("origin", origin).select(*UNIFIED_COLUMNS)


# The columns that web requests add to the history.
REQUEST_FIELDS = T.StructType([f for f in ACCESS_SCHEMA.fields if f.name not in ("file_path", "line_no", "event_ts")])
MIXED_COLUMNS = ["topic_partition", "msg_offset", "file_path", "line_no", *RECORD_FIELDS,
                 *REQUEST_FIELDS.names]


def logs_and_requests(store: KeyedStore) -> DataFrame:
    """All rows of a history store that holds node logs and web requests, with their ``source``."""
    store.widen(REQUEST_FIELDS)
    stored = store.read()
    if stored is None:
        fields = [*HISTORY_SCHEMA.fields, *REQUEST_FIELDS.fields, T.StructField("log_date", T.DateType())]
        stored = store.spark.createDataFrame([], T.StructType(fields))
    # Every parsed request names its host; no log record has one.
    source = F.when(F.col("host").isNotNull(), F.lit("access")).otherwise(F.lit("topic"))
    return stored.select(source.alias("source"), *MIXED_COLUMNS, F.col("log_date").cast("date"))


def add_access_logs_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the web requests into the history that the topic stream fills; the stream
    goes on after the store has grown."""
    pipeline = run_topic_pipeline(spark, tables_dir, ("history",))
    quarantine = KeyedStore(spark, f"{pipeline.root}/bad_requests", date_col=None, keys=["file_path", "line_no"])
    lines = tables(spark, tables_dir, "web_access_lines")
    load_requests_into_history(lines, pipeline.history, quarantine, "requests-000000000000")
    run_topic_pipeline(spark, tables_dir, ("history",), pipeline)
    return logs_and_requests(pipeline.history)


def ship_files_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the log files' lines to the topic, then stream what was published
    into the history store. Returns the stored records."""
    sink = published_lines(spark, tables_dir)
    pipeline = TopicPipeline(spark, stored_forest(spark, tables_dir), fresh_dir(spark, "shipped"), sinks=("history",))
    consume_archive(pipeline, sink.path)
    stored = pipeline.history_table()
    if stored is None:
        return spark.createDataFrame([], HISTORY_DDL)
    return stored.select(*MESSAGE_KEY, *RECORD_FIELDS, F.col("log_date").cast("date"))


def consume_archive(pipeline: TopicPipeline, archive: str) -> None:
    """Take everything published to a topic archive since the last call."""
    stream = read_topic_archive(pipeline.spark, archive, streaming=True)
    pipeline.run_available(stream, f"{pipeline.root}/_checkpoint")


def panel_values(logs: DataFrame) -> DataFrame:
    """``panel``, ``item`` and ``value`` of the dashboard's stat and count panels."""
    value = lambda df, panel, item, n: df.select(F.lit(panel).alias("panel"), item.alias("item"), F.col(n).cast("long").alias("value"))
    found = [value(getattr(panels, name)(logs), name, F.lit(""), column) for name, column in
             (("total_logs", "total_count"), ("anomaly_count", "anomaly_count"), ("unique_pids", "unique_pids"))]
    found.append(value(panels.logs_by_level(logs), "logs_by_level", F.col("Level"), "Count"))
    found.append(value(panels.anomaly_by_pid(logs), "anomaly_by_pid", F.col("PID"), "Count"))
    return functools.reduce(DataFrame.unionByName, found)


def dashboard_from_shared_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panels over one history that the topic stream and a file load both fill;
    the stream goes on after the load."""
    pipeline = run_topic_pipeline(spark, tables_dir, ("history",))
    load_lines_into_history(tables(spark, tables_dir, "log_file_lines"), pipeline.history, "load-000000000000")
    run_topic_pipeline(spark, tables_dir, ("history",), pipeline)
    stored = pipeline.history.read()
    return panel_values(spark.createDataFrame([], UNIFIED_DDL) if stored is None else stored)


def compacted(store: KeyedStore) -> DataFrame:
    """Merge a store's small files; per date its ``records`` and the number of
    files that readers use before and after."""
    before = store.file_report().select("log_date", F.col("files").alias("files_before"))
    # The report is computed before the files that it describes are replaced.
    before = store.spark.createDataFrame(before.collect(), before.schema)
    store.compact()
    after = store.file_report().select(F.col("log_date").alias("day"), "records", F.col("files").alias("files_after"))
    return after.join(F.broadcast(before), F.col("day").eqNullSafe(F.col("log_date")), "left").select(
        F.col("day").alias("log_date"), "records", "files_before", "files_after"
    )


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the history from the topic, then merge the files its batches left."""
    return compacted(run_topic_pipeline(spark, tables_dir, ("history",)).history)


def history_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date of the history that the topic stream fills: records, files and bytes."""
    return run_topic_pipeline(spark, tables_dir, ("history",)).history.file_report()


# Reference SQL (DuckDB over the tables registered as views).

DEDUPE_HISTORY_SQL = """SELECT min(doc_id) AS doc_id, count(*) AS copies FROM history_docs
GROUP BY date, time, pid, level, component, message, msg_len, level_num, "timestamp", is_anomaly"""

UNIFIED_HISTORY_SQL = (
    "WITH RECURSIVE "
    + ENRICHED_MESSAGES_CTES_SQL.replace(
        "__SOURCE__", "(SELECT DISTINCT ON (topic_partition, msg_offset) * FROM log_messages)"
    )
    + f""",
loose AS ({PARSE_LOGS_LOOSE_SQL})
SELECT 'stream' AS origin, topic_partition, msg_offset, CAST(NULL AS VARCHAR) AS file_path,
       CAST(NULL AS BIGINT) AS line_no, date, time, pid, level, component, message, msg_len, level_num,
       "timestamp", label AS is_anomaly FROM scored
UNION ALL
SELECT 'file', NULL, NULL, file_path, line_no, date, time, pid, level, NULL, message, NULL, NULL, NULL, NULL
FROM loose"""
)

DASHBOARD_FROM_SHARED_HISTORY_SQL = (
    UNIFIED_HISTORY_SQL.replace("\nSELECT 'stream' AS origin", ",\nhistory_docs AS (SELECT 'stream' AS origin", 1)
    + f""")
SELECT 'total_logs' AS panel, '' AS item, total_count AS value FROM ({TOTAL_LOGS_SQL})
UNION ALL SELECT 'anomaly_count', '', anomaly_count FROM ({ANOMALY_COUNT_SQL})
UNION ALL SELECT 'unique_pids', '', unique_pids FROM ({UNIQUE_PIDS_SQL})
UNION ALL SELECT 'logs_by_level', "Level", "Count" FROM ({LOGS_BY_LEVEL_SQL})
UNION ALL SELECT 'anomaly_by_pid', "PID", "Count" FROM ({ANOMALY_BY_PID_SQL})"""
)

# Without the partition and offset that publishing gives each line.
SHIPPED_RECORDS_SQL = (
    "WITH RECURSIVE "
    + ENRICHED_LINES_CTES_SQL.replace("__KEYS__", "file_path, line_no").replace("__SOURCE__", f"({PUBLISH_LOG_FILES_SQL})")
    + """
SELECT date, time, pid, level, component, message, msg_len, level_num, "timestamp", label AS is_anomaly,
       CAST("timestamp" AS DATE) AS log_date FROM scored"""
)

ADD_ACCESS_LOGS_TO_HISTORY_SQL = f"""SELECT 'topic' AS source, topic_partition, msg_offset, NULL AS file_path, NULL AS line_no,
       date, time, pid, level, component, message, msg_len, level_num, "timestamp", is_anomaly,
       NULL AS host, NULL AS method, NULL AS path, NULL AS protocol, NULL AS status, NULL AS bytes, log_date
FROM ({STREAM_TOPIC_TO_HISTORY_SQL})
UNION ALL
SELECT 'access', NULL, NULL, file_path, line_no, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, event_ts, NULL,
       host, method, path, protocol, status, bytes, event_date
FROM ({INGEST_ACCESS_LOGS_SQL})"""
