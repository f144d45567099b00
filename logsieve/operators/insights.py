"""Further monitoring views over the history store: message templates,
anomaly sessions per process and processes that went quiet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions import timefmt
from logsieve.operators.dashboard import ANOMALY

# Masks applied in order to turn a message into its template: IPv4 addresses
# (with an optional port), chunk ids, paths, then any remaining number.
TEMPLATE_MASKS = [
    (r"[0-9]{1,3}(\.[0-9]{1,3}){3}(:[0-9]+)?", "<ip>"),
    (r"ck_-?[0-9]+", "<chunk>"),
    (r"/[A-Za-z0-9_.\-/]+", "<path>"),
    (r"[0-9]+(\.[0-9]+)?", "<n>"),
]

# A chunk id that no letter, digit or underscore precedes.
CHUNK_ID = r"(?<![A-Za-z0-9_])ck_-?[0-9]+"

# Width of the time buckets anomaly runs are first found in.
BUCKET_SECONDS = 3600


def message_template(message: Column) -> Column:
    """The message with IPs, chunk ids, paths and numbers masked, in that order."""
    out = message
    for pattern, token in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, token)
    return out


def chunk_traces(logs: DataFrame, label: int = ANOMALY) -> DataFrame:
    """Per chunk id that messages name: records, errors, anomalies, components and
    time span.

    A record counts once for each id it names. Event times come from ``date`` and
    ``time``, so records without a stored timestamp count too. Ids that many records
    name are combined before the shuffle.
    """
    named = logs.select(
        F.explode(F.array_distinct(F.regexp_extract_all("message", F.lit(CHUNK_ID), F.lit(0)))).alias("chunk_id"),
        "level", "component", "is_anomaly", timefmt.log_event_ts(F.col("date"), F.col("time")).alias("event_ts"),
    )
    return named.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("level") == F.lit("ERROR")).alias("errors"),
        F.count_if(F.col("is_anomaly") == F.lit(label)).alias("anomalies"),
        F.sort_array(F.collect_set(F.when(F.col("component") != F.lit(""), F.col("component")))).alias("components"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def message_templates(logs: DataFrame, label: int = ANOMALY) -> DataFrame:
    """Records per (component, message template): volume, errors, anomalies
    and the first and last stored timestamp. Hot templates are combined on
    the map side before the shuffle."""
    templated = logs.where(F.col("message").isNotNull()).withColumn("template", message_template(F.col("message")))
    return templated.groupBy("component", "template").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("level") == F.lit("ERROR")).alias("errors"),
        F.count_if(F.col("is_anomaly") == F.lit(label)).alias("anomalies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def anomaly_sessions(logs: DataFrame, gap_seconds: int = 1800, label: int = ANOMALY,
                     bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Runs of anomalous records per pid: a record within ``gap_seconds``
    (strictly less) of the previous one continues the run.

    Runs are first found inside (pid, hour) buckets, so a pid holding a large
    share of the rows is split over many tasks; runs that meet across a
    bucket edge are then merged over the table of runs, which per pid holds
    at most one run per gap of time plus one per bucket.
    """
    hits = logs.where((F.col("is_anomaly") == F.lit(label)) & F.col("timestamp").isNotNull()).select(
        "pid", F.unix_micros("timestamp").alias("t")
    )
    gap = gap_seconds * 1_000_000
    bucket = F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)).alias("bucket")
    in_bucket = Window.partitionBy("pid", "bucket").orderBy("t")
    local = hits.select("pid", bucket, "t").withColumn(
        "_new", F.coalesce((F.col("t") - F.lag("t").over(in_bucket)) >= F.lit(gap), F.lit(True)).cast("int")
    ).withColumn("_run", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    runs = local.groupBy("pid", "bucket", "_run").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("anomalies")
    )
    by_start = Window.partitionBy("pid").orderBy("start", "end")
    merged = runs.withColumn(
        "_new",
        F.coalesce((F.col("start") - F.lag("end").over(by_start)) >= F.lit(gap), F.lit(True)).cast("int"),
    ).withColumn("_session", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = merged.groupBy("pid", "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("anomalies").alias("anomalies")
    )
    return sessions.select(
        "pid",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        F.col("anomalies").cast("long").alias("anomalies"),
    )


def merge_runs(runs: DataFrame, gap_seconds: int, *keys: str) -> DataFrame:
    """Join the runs (``start``, ``end``, ``anomalies``) of each key that overlap or
    lie at most ``gap_seconds`` apart. The result does not depend on the order in
    which runs were found, nor on how they were joined before."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("start") - F.unix_micros(reached) > gap_seconds * 1_000_000, F.lit(True))
    numbered = runs.withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("anomalies").alias("anomalies")
    ).drop("_run")


def anomaly_runs(logs: DataFrame, gap_seconds: int, label: int = ANOMALY) -> DataFrame:
    """Runs of anomalous records per pid, found per hour first, so that a busy pid is
    spread over tasks; they still have to be merged across hours."""
    hits = logs.where((F.col("is_anomaly") == F.lit(label)) & F.col("timestamp").isNotNull())
    points = hits.select("pid", timefmt.hour_start(F.col("timestamp")).alias("hour"), F.col("timestamp").alias("start"),
                         F.col("timestamp").alias("end"), F.lit(1).cast("long").alias("anomalies"))
    return merge_runs(points, gap_seconds, "pid", "hour").drop("hour")


def silent_pids(logs: DataFrame, quiet_hours: float = 24.0) -> DataFrame:
    """Pids whose latest stored timestamp is at least ``quiet_hours`` before
    the latest timestamp in the whole history."""
    timed = logs.where(F.col("pid").isNotNull() & F.col("timestamp").isNotNull())
    history_end = timed.agg(F.max(F.unix_micros("timestamp"))).scalar()
    per_pid = timed.groupBy("pid").agg(F.count(F.lit(1)).alias("records"), F.max("timestamp").alias("last_ts"))
    quiet = (history_end - F.unix_micros("last_ts")) / F.lit(3_600_000_000.0)
    return per_pid.withColumn("quiet_hours", quiet).where(F.col("quiet_hours") >= F.lit(quiet_hours))
