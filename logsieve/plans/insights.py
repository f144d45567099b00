"""Further monitoring reports over the history store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.operators import incidents, sequences
from logsieve.operators import insights as ops
from logsieve.operators.parse import parse_access_logs
from logsieve.plans.common import EVENT_TS_SQL, history, tables
from logsieve.plans.files import PARSE_ACCESS_LOGS_SQL
from logsieve.plans.history import DEDUPE_HISTORY_SQL

SESSION_GAP_SECONDS = 1800
QUIET_HOURS = 24.0


def message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, errors and anomalies per component and message template."""
    return ops.message_templates(history(spark, tables_dir))


def anomaly_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of anomalous records per pid, split where 30 minutes pass without one."""
    return ops.anomaly_sessions(history(spark, tables_dir), SESSION_GAP_SECONDS)


def silent_pids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pids that logged nothing in the last 24 hours of the history."""
    return ops.silent_pids(history(spark, tables_dir), QUIET_HOURS)


def chunk_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records, errors, components and time span of every storage chunk."""
    return ops.chunk_traces(history(spark, tables_dir))


def unusual_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How surprising the order of each process's records is, per day."""
    return sequences.unusual_sequences(history(spark, tables_dir))


def incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of time in which errors pile up, with what failed meanwhile."""
    requests = parse_access_logs(tables(spark, tables_dir, "web_access_lines"))
    return incidents.incident_report(history(spark, tables_dir), requests)


# Reference SQL (DuckDB over the tables registered as views); times are naive UTC.

MESSAGE_TEMPLATES_SQL = r"""WITH t AS (
  SELECT component, level, is_anomaly, timezone('UTC', "timestamp") AS ts,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(message,
           '[0-9]{1,3}(\.[0-9]{1,3}){3}(:[0-9]+)?', '<ip>', 'g'),
           'ck_-?[0-9]+', '<chunk>', 'g'),
           '/[A-Za-z0-9_.\-/]+', '<path>', 'g'),
           '[0-9]+(\.[0-9]+)?', '<n>', 'g') AS template
  FROM history_docs WHERE message IS NOT NULL)
SELECT component, template, count(*) AS records, count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE is_anomaly = -1) AS anomalies, min(ts) AS first_ts, max(ts) AS last_ts
FROM t GROUP BY component, template"""

ANOMALY_SESSIONS_SQL = """WITH a AS (
  SELECT pid, timezone('UTC', "timestamp") AS ts FROM history_docs
  WHERE is_anomaly = -1 AND "timestamp" IS NOT NULL),
g AS (SELECT pid, ts, CASE WHEN lag(ts) OVER (PARTITION BY pid ORDER BY ts) IS NULL
                             OR ts - lag(ts) OVER (PARTITION BY pid ORDER BY ts) >= INTERVAL 1800 SECOND
                        THEN 1 ELSE 0 END AS new_run FROM a),
s AS (SELECT pid, ts, sum(new_run) OVER (PARTITION BY pid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT pid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS anomalies FROM s GROUP BY pid, run"""

SILENT_PIDS_SQL = """WITH t AS (SELECT pid, timezone('UTC', "timestamp") AS ts FROM history_docs
           WHERE pid IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT pid, count(*) AS records, max(ts) AS last_ts FROM t GROUP BY pid)
SELECT pid, records, last_ts,
       (epoch_us((SELECT max(ts) FROM t)) - epoch_us(last_ts)) / 3600000000.0 AS quiet_hours
FROM p WHERE (epoch_us((SELECT max(ts) FROM t)) - epoch_us(last_ts)) / 3600000000.0 >= 24.0"""

CHUNK_TRACES_SQL = rf"""WITH named AS (
  SELECT unnest(list_distinct(regexp_extract_all(message, '(^|[^A-Za-z0-9_])(ck_-?[0-9]+)', 2))) AS chunk_id,
         level, component, is_anomaly, {EVENT_TS_SQL} AS event_ts
  FROM history_docs WHERE message IS NOT NULL)
SELECT chunk_id, count(*) AS records, count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE is_anomaly = -1) AS anomalies,
       coalesce(list_sort(list(DISTINCT component) FILTER (WHERE component <> '')), []) AS components,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM named GROUP BY chunk_id"""

UNUSUAL_SEQUENCES_SQL = """WITH r AS (
  SELECT pid, timezone('UTC', "timestamp") AS ts, doc_id, (level, component) AS kind FROM history_docs
  WHERE "timestamp" IS NOT NULL AND level IS NOT NULL AND pid <> '' AND component <> ''),
s AS (SELECT pid, CAST(ts AS DATE) AS day, kind AS b, lag(kind) OVER (PARTITION BY pid ORDER BY ts, doc_id) AS a,
             row_number() OVER (PARTITION BY pid ORDER BY ts, doc_id) AS place FROM r),
n AS (SELECT a, b, count(*) AS n_ab, sum(count(*)) OVER (PARTITION BY a) AS n_a FROM s WHERE place > 1 GROUP BY a, b)
SELECT pid, day, count(*) AS steps,
       avg(ln((n_a + (SELECT count(DISTINCT kind) FROM r)) / (n_ab + 1))) AS mean_surprise,
       max(ln((n_a + (SELECT count(DISTINCT kind) FROM r)) / (n_ab + 1))) AS max_surprise
FROM s JOIN n USING (a, b) WHERE place > 1 GROUP BY pid, day"""

INCIDENT_REPORT_SQL = f"""WITH e AS (
  SELECT pid, component, {EVENT_TS_SQL} AS ts FROM history_docs
  WHERE level = 'ERROR' AND doc_id IN (SELECT doc_id FROM ({DEDUPE_HISTORY_SQL}))),
c AS (SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS slot, count(*) AS n FROM e WHERE ts IS NOT NULL GROUP BY 1),
d AS (SELECT day + to_minutes(10 * i) AS slot, day FROM (SELECT DISTINCT date_trunc('day', slot) AS day FROM c), range(144) t(i)),
m AS (SELECT day, slot, coalesce(n, 0) AS n, median(coalesce(n, 0)) OVER (PARTITION BY day) AS mid FROM d LEFT JOIN c USING (slot)),
h AS (SELECT slot, slot - to_minutes(10 * row_number() OVER (ORDER BY slot)) AS run FROM m WHERE n >= 5 AND n >= 5 * mid),
i AS (SELECT min(slot) AS lo, max(slot) + INTERVAL 10 MINUTE AS hi FROM h GROUP BY run),
f AS (SELECT lo, component, min(ts) AS first_ts FROM i JOIN e ON ts >= lo AND ts < hi WHERE component <> '' GROUP BY ALL)
SELECT lo AS incident_start, hi AS incident_end, count(*) AS errors, count(DISTINCT CASE WHEN pid <> '' THEN pid END) AS pids,
       coalesce((SELECT list(component ORDER BY first_ts, component) FROM f WHERE f.lo = i.lo), []) AS components,
       (SELECT count(*) FROM ({PARSE_ACCESS_LOGS_SQL}) WHERE event_ts >= i.lo AND event_ts < i.hi) AS web_requests,
       (SELECT count(*) FROM ({PARSE_ACCESS_LOGS_SQL}) WHERE event_ts >= i.lo AND event_ts < i.hi AND status BETWEEN 500 AND 599) AS web_failures
FROM i JOIN e ON ts >= lo AND ts < hi GROUP BY lo, hi"""
