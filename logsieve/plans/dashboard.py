"""The history dashboard's panels and the filters behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.operators import dashboard as ops
from logsieve.plans.common import EVENT_TS_SQL, history

# The time-series panel's saved request: an inclusive range on the stored
# timestamp, one ad-hoc filter and five targets (two give no points).
SERIES_RANGE = ("2025-03-10T00:00:00Z", "2025-03-17T00:00:00Z")
SERIES_FILTERS = [{"key": "level", "value": ["WARN", "ERROR"]}]
SERIES_TARGETS = ["msg_len", "level_num", "is_anomaly", "pid", "nope"]
# The stat panel counting matches of a filtered series request.
MATCH_FILTERS = [{"key": "level", "value": ["WARN", "ERROR"]}, {"key": "pid", "value": ["2716"]}]
# The one-day range of the time-range filter, given with a +05:30 offset.
DAY_RANGE = ("2025-03-15T00:00:00+05:30", "2025-03-15T23:59:59.999+05:30")
# An ad-hoc filter list exercising every rule: falsy values, wrong types and
# a later filter replacing an earlier one on the same key.
ADHOC_FILTERS = [
    {"key": "level", "value": "INFO"},
    {"key": "level_num", "value": 0},
    {"key": "component", "value": ""},
    {"key": "pid", "value": ["2716", "007"]},
    {"key": "is_anomaly", "value": [-1, "1"]},
    {"key": "level", "value": "ERROR"},
]


def total_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stat panel: every record in history, both record shapes, repeats counted."""
    return ops.total_logs(history(spark, tables_dir))


def anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stat panel: records the model labelled anomalous (-1)."""
    return ops.anomaly_count(history(spark, tables_dir))


def unique_pids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stat panel: distinct pid strings ('007' and '7' differ, '' and NULL count once each)."""
    return ops.unique_pids(history(spark, tables_dir))


def logs_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar chart: records per level value as written."""
    return ops.logs_by_level(history(spark, tables_dir))


def anomaly_by_pid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table panel: the ten pids with the most anomalous records, ties by pid."""
    return ops.anomaly_by_pid(history(spark, tables_dir), k=10)


def raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table panel: the 100 most recently stored records with their recomputed time."""
    return ops.raw_logs(history(spark, tables_dir), n=100)


def tag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard variable: the distinct components, as text."""
    return ops.tag_values(history(spark, tables_dir), "component")


def log_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's event time recomputed from its date and time strings."""
    return ops.log_timestamps(history(spark, tables_dir)).select("doc_id", "event_ts")


def filter_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose stored timestamp lies in one day given with a +05:30 offset."""
    return ops.filter_time_range(history(spark, tables_dir), *DAY_RANGE).select("doc_id")


def filter_adhoc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records passing the ad-hoc filter list under its rules."""
    return ops.filter_adhoc(history(spark, tables_dir), ADHOC_FILTERS).select("doc_id")


def filter_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous records with their pid and timestamp."""
    return ops.filter_anomalies(history(spark, tables_dir), -1).select("doc_id", "pid", "timestamp")


def matching_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stat panel: records a filtered series request selects."""
    return ops.matching_count(history(spark, tables_dir), *SERIES_RANGE, MATCH_FILTERS)


def metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series request in long form: one point per matching record and numeric target."""
    return ops.metric_points(history(spark, tables_dir), SERIES_TARGETS, *SERIES_RANGE, SERIES_FILTERS)


def metric_points_reparsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As metric_points, with event time recomputed from date and time."""
    return ops.metric_points_reparsed(history(spark, tables_dir), SERIES_TARGETS, *SERIES_RANGE, SERIES_FILTERS)


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-series panel: each requested target's sorted points."""
    return ops.metric_series(history(spark, tables_dir), SERIES_TARGETS, *SERIES_RANGE, SERIES_FILTERS)


def error_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph annotations for ERROR records in the panel's range, by recomputed time."""
    return ops.error_annotations(history(spark, tables_dir), "errors", *SERIES_RANGE)


# Reference SQL (DuckDB over the tables registered as views) stating what the
# panels above return; the tests compare each job with it. Times are naive UTC.

TOTAL_LOGS_SQL = "SELECT count(*) AS total_count FROM history_docs"

ANOMALY_COUNT_SQL = "SELECT count(*) FILTER (WHERE is_anomaly = -1) AS anomaly_count FROM history_docs"

UNIQUE_PIDS_SQL = """SELECT count(DISTINCT pid) + coalesce(max(CASE WHEN pid IS NULL THEN 1 ELSE 0 END), 0) AS unique_pids
FROM history_docs"""

LOGS_BY_LEVEL_SQL = 'SELECT level AS "Level", count(*) AS "Count" FROM history_docs GROUP BY level'

ANOMALY_BY_PID_SQL = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pid) AS INT) AS "Rank",
       pid AS "PID", count(*) AS "Count"
FROM history_docs WHERE is_anomaly = -1 GROUP BY pid
ORDER BY count(*) DESC, pid LIMIT 10"""

RAW_LOGS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY doc_id DESC) AS INT) AS "Rank", doc_id,
       coalesce(strftime({EVENT_TS_SQL}, '%Y-%m-%dT%H:%M:%S+00:00'), 'N/A') AS "Timestamp",
       level AS "Level", component AS "Component", message AS "Message"
FROM history_docs ORDER BY doc_id DESC LIMIT 100"""

TAG_VALUES_SQL = "SELECT DISTINCT component AS text FROM history_docs WHERE component IS NOT NULL"

LOG_TIMESTAMPS_SQL = f"SELECT doc_id, {EVENT_TS_SQL} AS event_ts FROM history_docs"

FILTER_TIME_RANGE_SQL = """SELECT doc_id FROM history_docs
WHERE timezone('UTC', "timestamp") BETWEEN TIMESTAMP '2025-03-14 18:30:00' AND TIMESTAMP '2025-03-15 18:29:59.999'"""

FILTER_ADHOC_SQL = """SELECT doc_id FROM history_docs
WHERE level IN ('ERROR') AND pid IN ('2716', '007') AND is_anomaly IN (-1)"""

FILTER_ANOMALIES_SQL = """SELECT doc_id, pid, timezone('UTC', "timestamp") AS "timestamp"
FROM history_docs WHERE is_anomaly = -1"""

_SERIES_WHERE = """timezone('UTC', "timestamp") BETWEEN TIMESTAMP '2025-03-10 00:00:00' AND TIMESTAMP '2025-03-17 00:00:00'
  AND level IN ('WARN', 'ERROR')"""

MATCHING_COUNT_SQL = f"""SELECT count(*) AS doc_count FROM history_docs
WHERE {_SERIES_WHERE} AND pid IN ('2716')"""

METRIC_POINTS_SQL = f"""WITH m AS (SELECT * FROM history_docs WHERE {_SERIES_WHERE})
SELECT target, doc_id, value, ts_ms FROM (
  SELECT 'msg_len' AS target, doc_id, CAST(msg_len AS DOUBLE) AS value, epoch_ms("timestamp") AS ts_ms FROM m
  UNION ALL SELECT 'level_num', doc_id, CAST(level_num AS DOUBLE), epoch_ms("timestamp") FROM m
  UNION ALL SELECT 'is_anomaly', doc_id, CAST(is_anomaly AS DOUBLE), epoch_ms("timestamp") FROM m
) WHERE value IS NOT NULL"""

METRIC_POINTS_REPARSED_SQL = f"""WITH t AS (SELECT *, {EVENT_TS_SQL} AS event_ts FROM history_docs),
m AS (SELECT * FROM t WHERE event_ts BETWEEN TIMESTAMP '2025-03-10 00:00:00' AND TIMESTAMP '2025-03-17 00:00:00'
        AND level IN ('WARN', 'ERROR'))
SELECT target, doc_id, value, ts_ms FROM (
  SELECT 'msg_len' AS target, doc_id, CAST(msg_len AS DOUBLE) AS value, epoch_ms(event_ts) AS ts_ms FROM m
  UNION ALL SELECT 'level_num', doc_id, CAST(level_num AS DOUBLE), epoch_ms(event_ts) FROM m
  UNION ALL SELECT 'is_anomaly', doc_id, CAST(is_anomaly AS DOUBLE), epoch_ms(event_ts) FROM m
) WHERE value IS NOT NULL"""

ERROR_ANNOTATIONS_SQL = f"""SELECT doc_id, 'errors' AS annotation, epoch_ms(event_ts) AS time,
       coalesce(component, 'Unknown Component') AS title, ['error', coalesce(pid, 'N/A')] AS tags,
       coalesce(message, 'No message') AS text
FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM history_docs WHERE level = 'ERROR')
WHERE event_ts BETWEEN TIMESTAMP '2025-03-10 00:00:00' AND TIMESTAMP '2025-03-17 00:00:00'"""
