"""Streaming jobs over the log topic, run to completion on the stored topic.

The stored ``log_messages`` table is the topic as a reader receives it, so
each job streams it (as a Parquet topic archive) through the same pipeline a
Kafka source would feed, with an ``availableNow`` trigger, into fresh tables
under the work folder, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.config import fresh_dir, prepare_session
from logsieve.plans.common import DECODED_LINE_SQL, ENRICHED_MESSAGES_CTES_SQL, HEADER_FIELDS_SQL, stored_forest
from logsieve.schema import RECORD_FIELDS, record_columns_ddl
from logsieve.sources import fs
from logsieve.sources.tables import table_path
from logsieve.sources.topic import LOG_TOPIC, read_topic_archive
from logsieve.streaming.topic import MESSAGE_KEY, TopicPipeline


def run_topic_pipeline(spark: SparkSession, tables_dir: str, sinks: tuple[str, ...],
                       pipeline: TopicPipeline | None = None) -> TopicPipeline:
    """Stream the stored topic through the ingest with the given sinks, to completion.

    With a ``pipeline`` that ran before, it goes on where that one stopped.
    """
    prepare_session(spark)
    if pipeline is None:
        pipeline = TopicPipeline(spark, stored_forest(spark, tables_dir), fresh_dir(spark, "topic-ingest"), sinks=sinks)
    # A stream reads folders: the table's own, or the one that holds its single file.
    table = table_path(tables_dir, "log_messages")
    source, glob = (table, None) if fs.is_dir(spark, table) else (tables_dir, "log_messages.parquet")
    stream = read_topic_archive(spark, source, streaming=True, glob=glob, topic=LOG_TOPIC)
    pipeline.run_available(stream, f"{pipeline.root}/_checkpoint")
    return pipeline


HISTORY_DDL = record_columns_ddl("topic_partition int", "msg_offset bigint") + ", log_date date"
OUTCOMES_DDL = ("topic_partition int, msg_offset bigint, level string, timestamp timestamp, is_anomaly int, "
                "log_date date, tail_position int, alerts bigint")
TAIL_DDL = record_columns_ddl("position int", "topic_partition int", "msg_offset bigint")


def topic_pipeline_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history the topic ingest stores, while the same batches feed the live tail."""
    pipeline = run_topic_pipeline(spark, tables_dir, ("history", "tail"))
    stored = pipeline.history_table()
    if stored is None:
        return spark.createDataFrame([], HISTORY_DDL)
    return stored.select(*MESSAGE_KEY, *RECORD_FIELDS, F.col("log_date").cast("date"))


def stream_topic_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest: every distinct message parsed, scored and stored by log_date."""
    return topic_pipeline_history(spark, tables_dir)


def message_outcomes(pipeline: TopicPipeline) -> DataFrame:
    """Every stored message with its place in the live tail, if any, and its number of alerts."""
    spark = pipeline.spark
    stored, tail, alerts = pipeline.history_table(), pipeline.final_tail(), pipeline.alerts_table()
    if stored is None:
        return spark.createDataFrame([], OUTCOMES_DDL)
    key_ddl = "topic_partition int, msg_offset bigint"
    tail = spark.createDataFrame([], f"{key_ddl}, position int") if tail is None else tail
    alerts = spark.createDataFrame([], key_ddl) if alerts is None else alerts
    raised = alerts.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("alerts"))
    places = tail.select(*MESSAGE_KEY, F.col("position").alias("tail_position"))
    return stored.join(places, MESSAGE_KEY, "left").join(raised, MESSAGE_KEY, "left").select(
        *MESSAGE_KEY, "level", "timestamp", "is_anomaly", F.col("log_date").cast("date"), "tail_position",
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
    )


def run_live_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole live job: one run over the topic feeds history, live tail and alerts."""
    return message_outcomes(run_topic_pipeline(spark, tables_dir, ("history", "tail", "alerts")))


def anomaly_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming job: one alert per burst of a process's anomalies, kept current."""
    bursts = run_topic_pipeline(spark, tables_dir, ("bursts",)).bursts.read_or_empty()
    return bursts.select("pid", F.col("start").alias("burst_start"), F.col("end").alias("burst_end"), "anomalies")


def stream_topic_to_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest: the live tail of the newest 1,000 messages once caught up."""
    pipeline = run_topic_pipeline(spark, tables_dir, ("tail",))
    tail = pipeline.final_tail()
    if tail is None:
        return spark.createDataFrame([], TAIL_DDL)
    return tail.select("position", *MESSAGE_KEY, *RECORD_FIELDS)


def stream_tail_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest: anomalous against other entries of the final live tail."""
    pipeline = run_topic_pipeline(spark, tables_dir, ("tail",))
    stats = pipeline.tail_stats.read()
    if stats is None:
        return spark.createDataFrame([(0, 0)], "anomaly bigint, normal bigint")
    return stats


def anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest: one alert per anomalous message."""
    pipeline = run_topic_pipeline(spark, tables_dir, ("alerts",))
    alerts = pipeline.alerts_table()
    cols = [*MESSAGE_KEY, "pid", "level", "component", "message", "timestamp", "publish_ts"]
    if alerts is None:
        return spark.createDataFrame([], "topic_partition int, msg_offset bigint, pid string, level string, "
                                         "component string, message string, timestamp timestamp, "
                                         "publish_ts timestamp")
    return alerts.select(*cols)


def stream_log_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest: hourly counts by event time, late messages included."""
    return run_topic_pipeline(spark, tables_dir, ("trends",)).trends.read_or_empty()


def stream_anomaly_by_pid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest: the current ten pids with the most anomalous messages."""
    pipeline = run_topic_pipeline(spark, tables_dir, ("pids",))
    ranking = pipeline.pid_ranking.read()
    if ranking is None:
        return spark.createDataFrame([], "Rank int, PID string, Count bigint")
    return ranking


def stream_late_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest: one alert per message published more than a day after its event time."""
    pipeline = run_topic_pipeline(spark, tables_dir, ("late",))
    late = pipeline.late.read()
    cols = [*MESSAGE_KEY, "pid", "level", "component", "timestamp", "publish_ts", "lag_seconds"]
    if late is None:
        return spark.createDataFrame([], "topic_partition int, msg_offset bigint, pid string, level string, "
                                         "component string, timestamp timestamp, publish_ts timestamp, "
                                         "lag_seconds double")
    return late.select(*cols)


def stream_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest: running message counts per level as written."""
    return run_topic_pipeline(spark, tables_dir, ("levels",)).levels.read_or_empty()


# Reference SQL (DuckDB over the tables registered as views): the final
# tables of the streaming jobs, computed directly over the distinct messages.

_DISTINCT_MESSAGES_SQL = "(SELECT DISTINCT ON (topic_partition, msg_offset) * FROM log_messages)"
_SCORED_DISTINCT_SQL = "WITH RECURSIVE " + ENRICHED_MESSAGES_CTES_SQL.replace("__SOURCE__", _DISTINCT_MESSAGES_SQL)
_RECORD_COLUMNS_SQL = """date, time, pid, level, component, message, msg_len, level_num, "timestamp\""""

STREAM_TOPIC_TO_HISTORY_SQL = _SCORED_DISTINCT_SQL + f"""
SELECT topic_partition, msg_offset, {_RECORD_COLUMNS_SQL}, label AS is_anomaly,
       CAST("timestamp" AS DATE) AS log_date FROM scored"""

_TAIL_SQL = _SCORED_DISTINCT_SQL + f""",
tail AS (SELECT CAST(row_number() OVER (ORDER BY publish_ts DESC, topic_partition DESC, msg_offset DESC) - 1 AS INT)
                  AS position, topic_partition, msg_offset, {_RECORD_COLUMNS_SQL}, label AS is_anomaly
         FROM scored ORDER BY publish_ts DESC, topic_partition DESC, msg_offset DESC LIMIT 1000)"""

STREAM_TOPIC_TO_TAIL_SQL = _TAIL_SQL + "\nSELECT * FROM tail"

RUN_LIVE_INGEST_SQL = _TAIL_SQL + """
SELECT topic_partition, msg_offset, s.level, s."timestamp", s.label AS is_anomaly, CAST(s."timestamp" AS DATE) AS log_date,
       t.position AS tail_position, CASE WHEN s.label = -1 THEN 1 ELSE 0 END AS alerts
FROM scored s LEFT JOIN tail t USING (topic_partition, msg_offset)"""

STREAM_TAIL_STATS_SQL = _TAIL_SQL + """
SELECT count(*) FILTER (WHERE is_anomaly = -1) AS anomaly,
       count(*) - count(*) FILTER (WHERE is_anomaly = -1) AS normal FROM tail"""

ANOMALY_ALERTS_SQL = _SCORED_DISTINCT_SQL + """
SELECT topic_partition, msg_offset, pid, level, component, message, "timestamp",
       timezone('UTC', publish_ts) AS publish_ts FROM scored WHERE label = -1"""

STREAM_LOG_TRENDS_SQL = _SCORED_DISTINCT_SQL + """
SELECT date_trunc('hour', "timestamp") AS bucket_start, count(*) AS logs,
       count(*) FILTER (WHERE level_num = 2) AS errors, count(*) FILTER (WHERE label = -1) AS anomalies
FROM scored WHERE "timestamp" IS NOT NULL GROUP BY 1"""

STREAM_ANOMALY_BY_PID_SQL = _SCORED_DISTINCT_SQL + """,
c AS (SELECT pid, count(*) AS n FROM scored WHERE label = -1 GROUP BY pid)
SELECT CAST(row_number() OVER (ORDER BY n DESC, pid) AS INT) AS "Rank", pid AS "PID", n AS "Count"
FROM c ORDER BY n DESC, pid LIMIT 10"""

STREAM_LEVEL_COUNTS_SQL = f"""WITH p AS (SELECT {HEADER_FIELDS_SQL}
           FROM (SELECT {DECODED_LINE_SQL} AS line FROM {_DISTINCT_MESSAGES_SQL}))
SELECT level, count(*) AS messages FROM p GROUP BY level"""

STREAM_LATE_ALERTS_SQL = _SCORED_DISTINCT_SQL + """
SELECT topic_partition, msg_offset, pid, level, component, "timestamp", timezone('UTC', publish_ts) AS publish_ts,
       (epoch_us(publish_ts) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds
FROM scored WHERE (epoch_us(publish_ts) - epoch_us("timestamp")) / 1000000.0 > 86400"""

ANOMALY_BURST_ALERTS_SQL = (
    "WITH RECURSIVE "
    + ENRICHED_MESSAGES_CTES_SQL.replace(
        "__SOURCE__", "(SELECT DISTINCT ON (topic_partition, msg_offset) * FROM log_messages)"
    )
    + """,
hits AS (SELECT pid, "timestamp" AS ts, CASE WHEN "timestamp" <= lag("timestamp") OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS apart
  FROM scored WHERE label = -1 AND "timestamp" IS NOT NULL WINDOW w AS (PARTITION BY pid ORDER BY "timestamp")),
runs AS (SELECT pid, ts, sum(apart) OVER (PARTITION BY pid ORDER BY ts) AS run FROM hits)
SELECT pid, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS anomalies FROM runs
GROUP BY pid, run HAVING count(*) >= 3"""
)
