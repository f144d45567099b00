"""Live panels over the stored live tail, and rebuilding or encoding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.config import fresh_dir
from logsieve.operators import live as ops
from logsieve.plans.common import history, tables
from logsieve.sources.store import SnapshotTable

RECENT_LIMIT = 50


def _tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "live_tail")


def decode_live_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live tail's JSON entries as typed records."""
    return ops.decode_live_tail(_tail(spark, tables_dir))


def recent_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live panel: the newest 50 tail entries."""
    return ops.recent_logs(_tail(spark, tables_dir), RECENT_LIMIT)


def recent_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live panel: anomalous entries among the newest 50 (limit first, then filter)."""
    return ops.recent_anomalies(_tail(spark, tables_dir), RECENT_LIMIT)


def tail_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live stat panel: anomalous entries against all others in the tail."""
    return ops.tail_stats(ops.decode_live_tail(_tail(spark, tables_dir)))


def encode_tail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History records as tail entries: JSON with true nulls and UTC times."""
    return ops.encode_tail_records(history(spark, tables_dir))


def rebuild_tail_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the tail and publish it as one complete snapshot, then read it back."""
    rebuilt = ops.rebuild_tail_from_history(history(spark, tables_dir))
    store = SnapshotTable(spark, fresh_dir(spark, "tail"))
    store.publish(rebuilt, version=0)
    return store.read()


# Reference SQL (DuckDB over the tables registered as views). NaN tokens are
# rewritten to null before DuckDB's strict JSON reader sees them.

_TAIL_FIELDS_SQL = r"""WITH t AS (
  SELECT position, regexp_replace(payload, ':\s*NaN\s*([,}])', ':null\1', 'g') AS p FROM live_tail),
d AS (
  SELECT position, json_extract_string(p, '$.date') AS date, json_extract_string(p, '$.time') AS time,
         json_extract_string(p, '$.pid') AS pid, json_extract_string(p, '$.level') AS level,
         json_extract_string(p, '$.component') AS component, json_extract_string(p, '$.message') AS message,
         TRY_CAST(json_extract_string(p, '$.msg_len') AS DOUBLE) AS ml,
         TRY_CAST(json_extract_string(p, '$.level_num') AS DOUBLE) AS ln,
         TRY_CAST(json_extract_string(p, '$.is_anomaly') AS DOUBLE) AS ia,
         json_extract_string(p, '$.timestamp') AS ts FROM t),
decoded AS (
  SELECT position, date, time, pid, level, component, message,
         CASE WHEN ml = floor(ml) THEN CAST(ml AS INT) END AS msg_len,
         CASE WHEN ln = floor(ln) THEN CAST(ln AS INT) END AS level_num,
         CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN timezone('UTC', TRY_CAST(ts AS TIMESTAMPTZ))
              ELSE TRY_CAST(ts AS TIMESTAMP) END AS "timestamp",
         CASE WHEN ia = floor(ia) THEN CAST(ia AS INT) END AS is_anomaly
  FROM d)"""

DECODE_LIVE_TAIL_SQL = _TAIL_FIELDS_SQL + "\nSELECT * FROM decoded"

RECENT_LOGS_SQL = _TAIL_FIELDS_SQL + "\nSELECT * FROM decoded WHERE position < 50"

RECENT_ANOMALIES_SQL = _TAIL_FIELDS_SQL + "\nSELECT * FROM decoded WHERE position < 50 AND is_anomaly = -1"

TAIL_STATS_SQL = _TAIL_FIELDS_SQL + """
SELECT count(*) FILTER (WHERE is_anomaly = -1) AS anomaly,
       count(*) - count(*) FILTER (WHERE is_anomaly = -1) AS normal FROM decoded"""

REBUILD_TAIL_FROM_HISTORY_SQL = """SELECT CAST(row_number() OVER (ORDER BY doc_id DESC) - 1 AS INT) AS position, doc_id,
       date, time, pid, level, component, message, msg_len, level_num,
       timezone('UTC', "timestamp") AS "timestamp", is_anomaly
FROM history_docs ORDER BY doc_id DESC LIMIT 1000"""
