"""Web access log summaries and the typed request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions import timefmt
from logsieve.operators.dashboard import ranked
from logsieve.operators.parse import parse_access_lines, parse_access_logs

REQUEST_COLUMNS = ["file_path", "line_no", "host", "event_ts", "method", "path", "protocol", "status", "bytes"]


def access_requests(lines: DataFrame) -> DataFrame:
    """Typed requests of the parsable lines plus ``event_date`` (UTC)."""
    parsed = parse_access_logs(lines).select(*REQUEST_COLUMNS)
    return parsed.withColumn("event_date", timefmt.utc_date(F.col("event_ts")))


def split_access_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed requests, quarantined raw lines): every input line lands in one."""
    typed = parse_access_lines(lines)
    good = typed.where(F.col("parsed")).select(*REQUEST_COLUMNS)
    good = good.withColumn("event_date", timefmt.utc_date(F.col("event_ts")))
    bad = typed.where(~F.col("parsed")).select("file_path", "line_no", "log_line")
    return good, bad


def access_traffic_by_hour(requests: DataFrame) -> DataFrame:
    """Requests, bytes, client and server errors and distinct hosts per UTC hour."""
    return requests.groupBy(timefmt.hour_start(F.col("event_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_distinct("host").alias("hosts"),
    )


def access_top_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths (ties by path) with their 404 counts."""
    counts = requests.where(F.col("path").isNotNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 404).alias("not_found"),
    )
    top = ranked(counts, [F.desc("requests"), F.asc("path")], k, rank_col="rank")
    return top.select("rank", "path", "requests", "not_found")


def web_visits(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Group each host's requests into visits; a request at most ``gap_seconds`` after
    the host's previous one continues the visit.

    Log times are whole seconds, so requests are first combined per host and second,
    then joined into runs within each hour. A host with a large share of all requests
    is thereby spread over tasks, and at most 3,600 rows meet in one hour of it; the
    runs left to join per host grow with its days, not with its requests. The entry
    page is the first request's path; among requests of one second, file and line decide.
    """
    seconds = requests.groupBy("host", F.col("event_ts").alias("start")).agg(
        F.col("event_ts").alias("end"),
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce(F.col("bytes"), F.lit(0))).alias("bytes"),
        F.count_if(F.col("status").between(400, 599)).alias("errors"),
        F.min(F.struct("event_ts", "file_path", "line_no", "path")).alias("entry"),
    )
    hourly = _joined_visits(seconds.withColumn("hour", timefmt.hour_start(F.col("start"))), gap_seconds, "host", "hour")
    visits = _joined_visits(hourly, gap_seconds, "host")
    return visits.select("host", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"), "requests",
                         "bytes", "errors", F.col("entry.path").alias("entry_path"))


def _joined_visits(parts: DataFrame, gap_seconds: int, *keys: str) -> DataFrame:
    """Join the parts of visits of each key that lie at most ``gap_seconds`` apart;
    parts of one key do not overlap."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    apart = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = parts.withColumn("_apart", apart).withColumn(
        "_visit", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        *[F.sum(c).alias(c) for c in ("requests", "bytes", "errors")], F.min("entry").alias("entry"),
    ).drop("_visit")
