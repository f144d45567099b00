"""Jobs over the log topic read as a batch: decoding, parsing, enrichment,
validation and delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import quality
from logsieve.operators.enrich import enrich_logs as enrich
from logsieve.operators.parse import decode_messages as decode
from logsieve.operators.partitioning import spread_narrow
from logsieve.operators.parse import parse_logs as parse
from logsieve.plans.common import (
    DECODED_LINE_SQL,
    ENRICHED_MESSAGES_CTES_SQL,
    EVENT_TS_SQL,
    HEADER_FIELDS_SQL,
    UNICODE_WHITESPACE_SQL,
    stored_forest,
    tables,
)
from logsieve.plans.streams import run_topic_pipeline
from logsieve.schema import RECORD_FIELDS

MESSAGE_KEY = ["topic_partition", "msg_offset"]
# Heavy hitters are pids writing at least this share of all messages.
HEAVY_HITTER_SHARE = 0.01


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "log_messages")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message's payload as the text line the parser reads."""
    return decode(_messages(spark, tables_dir)).select(*MESSAGE_KEY, "log_line")


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six header fields of every topic message, partial parses kept."""
    parsed = parse(decode(_messages(spark, tables_dir)))
    return parsed.select(*MESSAGE_KEY, "date", "time", "pid", "level", "component", "message")


def enrich_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages with length, numeric level, UTC time and forest label."""
    model = stored_forest(spark, tables_dir)
    records = enrich(parse(decode(spread_narrow(_messages(spark, tables_dir)))), model)
    return records.select(*MESSAGE_KEY, *RECORD_FIELDS)


def quarantine_unparsable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set unusable messages aside in a quarantine table while all messages go on
    to the history, and return the quarantine."""
    stored = run_topic_pipeline(spark, tables_dir, ("history", "quarantine")).quarantine.read()
    if stored is None:
        return spark.createDataFrame([], "topic_partition int, msg_offset long, reason string, log_line string")
    return stored.select(*MESSAGE_KEY, "reason", "log_line")


def parse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, messages that parse cleanly and that break each rule."""
    return quality.parse_quality_report(_messages(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, rows received more than once and offset gaps."""
    return quality.redelivered_messages(_messages(spark, tables_dir))


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines sent as two or more distinct messages, with first and last publish time."""
    return quality.resent_lines(_messages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far publish time trails the event time in the line, by lateness bucket."""
    return quality.late_arrivals(_messages(spark, tables_dir))


def _pids(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = _messages(spark, tables_dir).select("value")
    pid = parse(decode(msgs)).select("pid")
    return pid.where(F.col("pid").isNotNull() & (F.col("pid") != ""))


def approx_unique_pids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1.5% relative standard deviation) of distinct pids."""
    return _pids(spark, tables_dir).agg(F.approx_count_distinct("pid", 0.015).cast("long").alias("estimate"))


def approx_top_pids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pids writing at least 1% of all messages, with their counts.

    Counts per pid are combined on the map side before the shuffle, so the
    hot pid costs no more than any other. The total comes first from a
    row count, which Parquet answers from file footers.
    """
    msgs = _messages(spark, tables_dir)
    total = msgs.count()
    pid = parse(decode(msgs.select("value"))).select("pid")
    counts = pid.where(F.col("pid").isNotNull() & (F.col("pid") != "")).groupBy("pid").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    return counts.where(F.col("approx_count") >= F.lit(total * HEAVY_HITTER_SHARE))


# Reference SQL (DuckDB over the tables registered as views).

DECODE_MESSAGES_SQL = f"SELECT topic_partition, msg_offset, {DECODED_LINE_SQL} AS log_line FROM log_messages"

PARSE_LOGS_SQL = f"""SELECT topic_partition, msg_offset, {HEADER_FIELDS_SQL}
FROM (SELECT *, {DECODED_LINE_SQL} AS line FROM log_messages)"""

ENRICH_LOGS_SQL = (
    "WITH RECURSIVE " + ENRICHED_MESSAGES_CTES_SQL.replace("__SOURCE__", "log_messages")
    + """
SELECT topic_partition, msg_offset, date, time, pid, level, component, message, msg_len, level_num,
       "timestamp", label AS is_anomaly FROM scored"""
)

_CLASSIFIED_SQL = f"""WITH d AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM log_messages),
p AS (SELECT topic_partition, msg_offset, value, line, {HEADER_FIELDS_SQL}
      FROM (SELECT *, {DECODED_LINE_SQL} AS line FROM d)),
c AS (SELECT *, CASE WHEN value IS NULL THEN 'null_payload'
                     WHEN trim(line, {UNICODE_WHITESPACE_SQL}) = '' THEN 'blank'
                     WHEN date = '' OR time = '' OR pid = '' THEN 'no_header'
                     WHEN {EVENT_TS_SQL} IS NULL THEN 'bad_time'
                     WHEN level = '' THEN 'unknown_level'
                     WHEN component = '' THEN 'no_component' END AS reason FROM p)"""

QUARANTINE_UNPARSABLE_LINES_SQL = _CLASSIFIED_SQL + """
SELECT topic_partition, msg_offset, reason, line AS log_line FROM c WHERE reason IS NOT NULL"""

PARSE_QUALITY_REPORT_SQL = _CLASSIFIED_SQL + """
SELECT topic_partition, coalesce(reason, 'ok') AS reason, count(*) AS messages FROM c GROUP BY 1, 2"""

REDELIVERED_MESSAGES_SQL = """SELECT topic_partition, count(*) AS rows, count(DISTINCT msg_offset) AS messages,
       count(*) - count(DISTINCT msg_offset) AS redelivered, max(msg_offset) AS max_offset,
       max(msg_offset) + 1 - count(DISTINCT msg_offset) AS gaps
FROM log_messages GROUP BY topic_partition"""

RESENT_LINES_SQL = f"""WITH d AS (SELECT DISTINCT topic_partition, msg_offset, value, publish_ts
           FROM log_messages WHERE value IS NOT NULL),
l AS (SELECT *, {DECODED_LINE_SQL} AS line FROM d)
SELECT line, count(*) AS copies, timezone('UTC', min(publish_ts)) AS first_publish,
       timezone('UTC', max(publish_ts)) AS last_publish
FROM l WHERE trim(line, {UNICODE_WHITESPACE_SQL}) <> '' GROUP BY value, line HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = f"""WITH d AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM log_messages),
p AS (SELECT publish_ts, {HEADER_FIELDS_SQL} FROM (SELECT *, {DECODED_LINE_SQL} AS line FROM d)),
t AS (SELECT {EVENT_TS_SQL} AS ts, epoch_us(publish_ts) - epoch_us({EVENT_TS_SQL}) AS lag_us FROM p),
b AS (SELECT CASE WHEN ts IS NULL THEN 'no_time' WHEN lag_us < 0 THEN 'ahead'
                  WHEN lag_us < 60000000 THEN '0-59s' WHEN lag_us < 3600000000 THEN '1-59m'
                  WHEN lag_us < 86400000000 THEN '1-23h' ELSE '1d+' END AS bucket,
             CAST(floor(lag_us / 1000000.0) AS BIGINT) AS lag_s FROM t)
SELECT bucket, count(*) AS messages, max(lag_s) AS max_lag_s FROM b GROUP BY bucket"""

APPROX_TOP_PIDS_SQL = f"""WITH p AS (SELECT {HEADER_FIELDS_SQL} FROM (SELECT {DECODED_LINE_SQL} AS line FROM log_messages))
SELECT pid, count(*) AS approx_count FROM p WHERE pid IS NOT NULL AND pid <> '' GROUP BY pid
HAVING count(*) >= (SELECT count(*) FROM log_messages) * 0.01"""
