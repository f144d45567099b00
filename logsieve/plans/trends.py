"""Trend and breakdown reports over the history store."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.config import fresh_dir
from logsieve.operators import trends as ops
from logsieve.plans.common import history
from logsieve.sources.store import SnapshotTable


def log_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly records, errors and anomalies by stored timestamp."""
    return ops.log_trends(history(spark, tables_dir))


def anomaly_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with at least 5 anomalies and 3 times the previous day's hourly mean."""
    return ops.anomaly_spikes(history(spark, tables_dir), min_count=5, factor=3.0, window_hours=24)


def busiest_error_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 minutes with the most ERROR records."""
    return ops.busiest_error_minutes(history(spark, tables_dir), k=20)


def message_length_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact message length statistics per numeric level."""
    return ops.message_length_by_level(history(spark, tables_dir))


def approx_msg_len_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th message-length percentiles per level."""
    return ops.approx_msg_len_quantiles(history(spark, tables_dir))


def daily_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, errors or warnings and anomalies per UTC day and level."""
    return ops.daily_level_counts(history(spark, tables_dir))


def pid_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pid: records, errors, anomalies and first and last timestamp."""
    return ops.pid_activity(history(spark, tables_dir))


def component_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and anomalies per component and level."""
    return ops.component_level_counts(history(spark, tables_dir))


def anomaly_rate_by_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of scored records labelled anomalous, per component."""
    return ops.anomaly_rate_by_component(history(spark, tables_dir))


def metric_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute, hour and day summaries of the dashboard's metrics, each level built
    from the stored one below it, in one table that panels can read."""
    rollups, below = [], None
    for unit in ops.RESOLUTIONS:
        level = ops.minute_rollups(history(spark, tables_dir)) if below is None else ops.coarser_rollups(below, unit)
        table = SnapshotTable(spark, fresh_dir(spark, f"rollups-{unit}"))
        table.publish(level, version=1, partitions=None)
        below = table.read()
        rollups.append(below.select(F.lit(unit).alias("resolution"), "*"))
    stored = SnapshotTable(spark, fresh_dir(spark, "rollups"))
    stored.publish(functools.reduce(DataFrame.unionByName, rollups), version=1, partitions=None)
    return stored.read()


# Reference SQL (DuckDB over the tables registered as views); times are naive UTC.

LOG_TRENDS_SQL = """SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS bucket_start, count(*) AS logs,
       count(*) FILTER (WHERE level_num = 2) AS errors, count(*) FILTER (WHERE is_anomaly = -1) AS anomalies
FROM history_docs WHERE "timestamp" IS NOT NULL GROUP BY 1"""

ANOMALY_SPIKES_SQL = """WITH h AS (
  SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS bucket_start, count(*) AS anomalies
  FROM history_docs WHERE "timestamp" IS NOT NULL AND is_anomaly = -1 GROUP BY 1),
b AS (SELECT a.bucket_start, a.anomalies,
        coalesce((SELECT sum(p.anomalies) FROM h p
                  WHERE p.bucket_start >= a.bucket_start - INTERVAL 24 HOUR AND p.bucket_start < a.bucket_start), 0)
          / 24.0 AS baseline
      FROM h a)
SELECT bucket_start, anomalies, CAST(baseline AS DOUBLE) AS baseline FROM b
WHERE anomalies >= 5 AND anomalies >= 3 * baseline"""

BUSIEST_ERROR_MINUTES_SQL = """WITH c AS (
  SELECT date_trunc('minute', timezone('UTC', "timestamp")) AS minute, count(*) AS errors
  FROM history_docs WHERE level = 'ERROR' AND "timestamp" IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY errors DESC, minute) AS INT) AS rank, minute, errors
FROM c ORDER BY errors DESC, minute LIMIT 20"""

DAILY_LEVEL_COUNTS_SQL = """SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS log_date, level, count(*) AS records,
       count(*) FILTER (WHERE level_num IN (1, 2)) AS errors_or_warnings,
       count(*) FILTER (WHERE is_anomaly = -1) AS anomalies
FROM history_docs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""

PID_ACTIVITY_SQL = """SELECT pid, count(*) AS records, count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE is_anomaly = -1) AS anomalies,
       min(timezone('UTC', "timestamp")) AS first_ts, max(timezone('UTC', "timestamp")) AS last_ts
FROM history_docs WHERE pid IS NOT NULL GROUP BY pid"""

COMPONENT_LEVEL_COUNTS_SQL = """SELECT component, level, count(*) AS records,
       count(*) FILTER (WHERE is_anomaly = -1) AS anomalies
FROM history_docs WHERE component IS NOT NULL GROUP BY 1, 2"""

ANOMALY_RATE_BY_COMPONENT_SQL = """SELECT component, scored, anomalies,
       CASE WHEN scored > 0 THEN anomalies / scored END AS rate FROM (
  SELECT component, count(*) FILTER (WHERE is_anomaly IN (-1, 1)) AS scored,
         count(*) FILTER (WHERE is_anomaly = -1) AS anomalies
  FROM history_docs WHERE component IS NOT NULL GROUP BY component)"""

MESSAGE_LENGTH_BY_LEVEL_SQL = """SELECT level_num, count(*) AS records, min(msg_len) AS min_len, max(msg_len) AS max_len,
       avg(msg_len) AS mean_len, CAST(quantile_disc(msg_len, 0.5) AS INT) AS median_len
FROM history_docs WHERE msg_len IS NOT NULL AND level_num IS NOT NULL GROUP BY level_num"""

METRIC_ROLLUPS_SQL = """WITH points AS (
  SELECT timezone('UTC', "timestamp") AS ts, level, component, unnest(['msg_len', 'level_num', 'is_anomaly']) AS metric,
         unnest([msg_len, level_num, is_anomaly]) AS value
  FROM history_docs WHERE "timestamp" IS NOT NULL)
SELECT resolution, CAST(date_trunc(resolution, ts) AS TIMESTAMP) AS bucket_start, level, component, metric, count(*) AS points,
       min(value) AS min_value, max(value) AS max_value, CAST(sum(value) AS BIGINT) AS sum_value
FROM points, (VALUES ('minute'), ('hour'), ('day')) r(resolution) WHERE value IS NOT NULL GROUP BY ALL"""
