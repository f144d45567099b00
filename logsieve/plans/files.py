"""Batch jobs over log files (as line tables) and web access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.config import fresh_dir
from logsieve.functions import logline, text, timefmt
from logsieve.operators import access as acc
from logsieve.operators.history import loose_records
from logsieve.operators.parse import clean_lines as clean
from logsieve.operators.parse import parse_access_logs as parse_access
from logsieve.operators.parse import parse_logs_loose as parse_loose
from logsieve.plans.common import UNICODE_WHITESPACE_SQL, tables
from pyspark.sql import types as T

from logsieve.schema import ACCESS_SCHEMA, RECORD_FIELDS, record_columns_ddl
from logsieve.sources import fs
from logsieve.sources.files import read_log_files
from logsieve.sources.store import KeyedStore, fixed_width, history_store, with_storage_id
from logsieve.sources.tables import table_path
from logsieve.sources.topic import ArchiveSink

LINE_KEY = ["file_path", "line_no"]
LEGACY_PREFIX = "/landing/legacy/"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "log_file_lines")


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "web_access_lines")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines stripped of surrounding whitespace, blank ones dropped."""
    return clean(_lines(spark, tables_dir)).select(*LINE_KEY, "line")


def parse_logs_loose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines parsed with the bulk loader's grammar; non-matching lines dropped."""
    return parse_loose(_lines(spark, tables_dir)).select(*LINE_KEY, "date", "time", "pid", "level", "message")


def log_timestamps_year_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times of legacy files, whose dates are written year first."""
    legacy = _lines(spark, tables_dir).where(F.col("file_path").startswith(LEGACY_PREFIX))
    line = F.col("log_line")
    date_text = logline.header_field(line, "date")
    time_text = logline.header_field(line, "time")
    return legacy.select(
        *LINE_KEY,
        date_text.alias("date_text"),
        time_text.alias("time_text"),
        timefmt.log_event_ts(date_text, time_text, date_order="ymd").alias("event_ts"),
    )


def load_lines_into_history(lines: DataFrame, store: KeyedStore, ingest: str) -> None:
    """Append the loose records of a line table to a history store as one ingest.

    Loading the same lines again under a new ingest appends them again; the
    load does not de-duplicate.
    """
    records = loose_records(lines).select(*LINE_KEY, *RECORD_FIELDS)
    records = with_storage_id(records, ingest, ["file_path", fixed_width(F.col("line_no"))])
    store.write_batch(records.withColumn("log_date", timefmt.utc_date(F.col("timestamp"))), ingest)


def load_files_into_history(spark: SparkSession, paths: list[str], history_root: str, ingest: str) -> None:
    """Backfill a history store from log files (missing paths are an error)."""
    store = history_store(spark, history_root, keys=LINE_KEY)
    load_lines_into_history(read_log_files(spark, paths), store, ingest)


def load_requests_into_history(lines: DataFrame, store: KeyedStore, quarantine: KeyedStore, ingest: str) -> None:
    """Append the requests of web access lines to a history store as one ingest, under
    their own time; lines that do not parse go to the quarantine.

    The store gets the columns of requests first. Loading the same ingest again adds nothing.
    """
    good, bad = acc.split_access_lines(lines)
    requests = good.withColumnsRenamed({"event_ts": "timestamp", "event_date": "log_date"})
    store.widen(T.StructType([f for f in ACCESS_SCHEMA.fields if f.name != "event_ts"]))
    store.write_batch(with_storage_id(requests, ingest, ["file_path", fixed_width(F.col("line_no"))]), ingest)
    quarantine.write_batch(bad, ingest)


def publish_files(spark: SparkSession, paths: list[str], sink) -> None:
    """Send every non-blank stripped line of the files to a topic sink."""
    lines = clean(read_log_files(spark, paths))
    sink.write(lines.select(*LINE_KEY, text.encode_utf8(F.col("line")).alias("value")))


def bulk_load_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append loosely parsed records to a history store, then read what was stored."""
    fs.require(spark, [table_path(tables_dir, "log_file_lines")])
    store = history_store(spark, fresh_dir(spark, "history"), keys=LINE_KEY)
    load_lines_into_history(_lines(spark, tables_dir), store, "load-000000000000")
    stored = store.read()
    if stored is None:
        return spark.createDataFrame([], record_columns_ddl("file_path string", "line_no bigint"))
    return stored.select(*LINE_KEY, *RECORD_FIELDS)


def published_lines(spark: SparkSession, tables_dir: str) -> ArchiveSink:
    """A new topic archive with every non-blank stripped line of the files as a
    keyless UTF-8 message. A :class:`~logsieve.sources.topic.KafkaSink` takes the
    same DataFrame."""
    fs.require(spark, [table_path(tables_dir, "log_file_lines")])
    lines = clean(_lines(spark, tables_dir))
    sink = ArchiveSink(fresh_dir(spark, "topic"))
    sink.write(lines.select(*LINE_KEY, text.encode_utf8(F.col("line")).alias("value")), batch_id=0)
    return sink


def publish_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the log files' lines, in the order of each file."""
    return published_lines(spark, tables_dir).read(spark).select(*LINE_KEY, "value")


def parse_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request records of the web access log lines that parse."""
    return parse_access(_access(spark, tables_dir)).select(*acc.REQUEST_COLUMNS)


def ingest_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed request table (by event_date) and the quarantine; return the former."""
    good, bad = acc.split_access_lines(_access(spark, tables_dir))
    root = fresh_dir(spark, "access")
    requests = KeyedStore(spark, f"{root}/requests", date_col="event_date", keys=LINE_KEY)
    quarantine = KeyedStore(spark, f"{root}/quarantine", date_col=None, keys=LINE_KEY)
    requests.write_batch(good, "load-000000000000")
    quarantine.write_batch(bad, "load-000000000000")
    stored = requests.read()
    if stored is None:
        return spark.createDataFrame([], T.StructType([*ACCESS_SCHEMA.fields, T.StructField("event_date", T.DateType())]))
    return stored.select(*acc.REQUEST_COLUMNS, F.col("event_date").cast("date"))


def access_traffic_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests, bytes, client and server errors and distinct hosts."""
    return acc.access_traffic_by_hour(parse_access(_access(spark, tables_dir)))


def access_top_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested paths with their 404 counts."""
    return acc.access_top_paths(parse_access(_access(spark, tables_dir)), k=10)


def web_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per host, ended by more than 30 minutes without a request."""
    return acc.web_visits(parse_access(_access(spark, tables_dir)))


# Reference SQL (DuckDB over the tables registered as views).

CLEAN_LINES_SQL = f"""SELECT file_path, line_no, trim(log_line, {UNICODE_WHITESPACE_SQL}) AS line
FROM log_file_lines WHERE trim(log_line, {UNICODE_WHITESPACE_SQL}) <> ''"""

# The loose grammar in RE2 syntax; "." matches anything but LF there.
_LOOSE_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_LOOSE_RE = (
    r"^(\p{Nd}+)" + _LOOSE_WS + r"(\p{Nd}+)" + _LOOSE_WS + r"(\p{Nd}+)" + _LOOSE_WS
    + r"([\p{L}\p{N}_]+)" + _LOOSE_WS + r"(.+)"
)

PARSE_LOGS_LOOSE_SQL = f"""WITH l AS (SELECT file_path, line_no, regexp_replace(log_line, '\\r$', '') AS line FROM log_file_lines)
SELECT file_path, line_no, regexp_extract(line, '{_LOOSE_RE}', 1) AS date,
       regexp_extract(line, '{_LOOSE_RE}', 2) AS time, regexp_extract(line, '{_LOOSE_RE}', 3) AS pid,
       regexp_extract(line, '{_LOOSE_RE}', 4) AS level, regexp_extract(line, '{_LOOSE_RE}', 5) AS message
FROM l WHERE regexp_matches(line, '{_LOOSE_RE}')"""

BULK_LOAD_LOG_FILES_SQL = f"""SELECT file_path, line_no, date, time, pid, level, CAST(NULL AS VARCHAR) AS component,
       message, CAST(NULL AS INT) AS msg_len, CAST(NULL AS INT) AS level_num,
       CAST(NULL AS TIMESTAMP) AS "timestamp", CAST(NULL AS INT) AS is_anomaly
FROM ({PARSE_LOGS_LOOSE_SQL})"""

LOG_TIMESTAMPS_YEAR_FIRST_SQL = f"""WITH p AS (
  SELECT file_path, line_no, regexp_extract(log_line, '^([0-9]{{6}})', 1) AS date_text,
         regexp_extract(log_line, '^[0-9]{{6}}[ \\t\\n\\x0B\\f\\r]+([0-9]{{6}})', 1) AS time_text
  FROM log_file_lines WHERE starts_with(file_path, '/landing/legacy/'))
SELECT file_path, line_no, date_text, time_text,
  CASE WHEN regexp_full_match(date_text, '[0-9]{{6}}') AND regexp_full_match(time_text, '[0-9]{{6}}')
        AND TRY_CAST(substr(time_text, 1, 2) AS INT) < 24 AND TRY_CAST(substr(time_text, 3, 2) AS INT) < 60
        AND TRY_CAST(substr(time_text, 5, 2) AS INT) < 60
   THEN try_strptime((CASE WHEN TRY_CAST(substr(date_text, 1, 2) AS INT) >= 69 THEN '19' ELSE '20' END)
          || date_text || time_text, '%Y%m%d%H%M%S') - INTERVAL 330 MINUTE END AS event_ts
FROM p"""

PUBLISH_LOG_FILES_SQL = f"""SELECT file_path, line_no, encode(trim(log_line, {UNICODE_WHITESPACE_SQL})) AS value
FROM log_file_lines WHERE trim(log_line, {UNICODE_WHITESPACE_SQL}) <> ''"""

_ACCESS_RE = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"([^"]*)" ([0-9]{3}) ([0-9]+|-)$'
)

PARSE_ACCESS_LOGS_SQL = f"""WITH m AS (
  SELECT file_path, line_no, regexp_extract(log_line, '{_ACCESS_RE}', ['host', 'ident', 'usr', 't', 'req', 'status', 'size']) AS g
  FROM web_access_lines WHERE regexp_matches(log_line, '{_ACCESS_RE}')),
t AS (SELECT *, timezone('UTC', try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z')) AS event_ts,
             string_split(g.req, ' ') AS parts FROM m)
SELECT file_path, line_no, g.host AS host, event_ts,
       CASE WHEN len(parts) IN (2, 3) THEN parts[1] END AS method,
       CASE WHEN len(parts) IN (2, 3) THEN parts[2] END AS path,
       CASE WHEN len(parts) = 3 THEN parts[3] END AS protocol,
       CAST(g.status AS INT) AS status, CASE WHEN g.size <> '-' THEN TRY_CAST(g.size AS BIGINT) END AS bytes
FROM t WHERE event_ts IS NOT NULL"""

INGEST_ACCESS_LOGS_SQL = f"""SELECT *, CAST(event_ts AS DATE) AS event_date FROM ({PARSE_ACCESS_LOGS_SQL})"""

ACCESS_TRAFFIC_BY_HOUR_SQL = f"""SELECT date_trunc('hour', event_ts) AS hour, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, count(DISTINCT host) AS hosts
FROM ({PARSE_ACCESS_LOGS_SQL}) GROUP BY 1"""

ACCESS_TOP_PATHS_SQL = f"""WITH c AS (SELECT path, count(*) AS requests, count(*) FILTER (WHERE status = 404) AS not_found
           FROM ({PARSE_ACCESS_LOGS_SQL}) WHERE path IS NOT NULL GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INT) AS rank, path, requests, not_found
FROM c ORDER BY requests DESC, path LIMIT 10"""

WEB_VISITS_SQL = f"""WITH r AS (
  SELECT *, CASE WHEN event_ts <= lag(event_ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS apart
  FROM ({PARSE_ACCESS_LOGS_SQL}) WINDOW w AS (PARTITION BY host ORDER BY event_ts, file_path, line_no)),
v AS (SELECT *, sum(apart) OVER (PARTITION BY host ORDER BY event_ts, file_path, line_no) AS visit FROM r)
SELECT host, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
       list(path ORDER BY event_ts, file_path, line_no)[1] AS entry_path
FROM v GROUP BY host, visit"""
