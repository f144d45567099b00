"""Shared helpers for the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.config import fresh_dir, prepare_session
from logsieve.functions.text import UNICODE_WHITESPACE
from logsieve.functions.timefmt import utc_date
from logsieve.operators.forest import ForestModel
from logsieve.schema import RECORD_FIELDS, record_columns_ddl
from logsieve.sources import fs
from logsieve.sources.store import KeyedStore, history_store
from logsieve.sources.tables import read_table, table_path


def tables(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the deployment, in a session prepared for the jobs."""
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history collection."""
    return tables(spark, tables_dir, "history_docs")


def imported_history(spark: SparkSession, tables_dir: str) -> KeyedStore:
    """A new history store holding the stored collection."""
    store = history_store(spark, fresh_dir(spark, "history"), keys=["doc_id"])
    rows = history(spark, tables_dir).select("doc_id", *RECORD_FIELDS)
    store.write_batch(rows.withColumn("log_date", utc_date(F.col("timestamp"))), "load-000000000000")
    return store


def stored_records(store: KeyedStore) -> DataFrame:
    """``doc_id`` and the record fields of all rows of a history store."""
    rows = store.read()
    if rows is None:
        return store.spark.createDataFrame([], record_columns_ddl("doc_id string"))
    return rows.select("doc_id", *RECORD_FIELDS)


_FORESTS: dict[tuple, ForestModel] = {}


def stored_forest(spark: SparkSession, tables_dir: str) -> ForestModel:
    """The deployment's forest, loaded and broadcast once per application
    (and again only when the stored table changes)."""
    prepare_session(spark)
    path = table_path(tables_dir, "anomaly_forest")
    key = (spark.sparkContext.applicationId, path, fs.modified(spark, path))
    if key not in _FORESTS:
        _FORESTS[key] = ForestModel.load(spark, path)
    return _FORESTS[key]


# Fragments of the reference SQL (DuckDB) used by the jobs' SQL constants.

# Event time recomputed from ddMMyy ``date`` and HHmmss ``time`` at UTC+05:30 (naive UTC).
EVENT_TS_SQL = """(CASE WHEN regexp_full_match(date, '[0-9]{6}') AND regexp_full_match(time, '[0-9]{6}')
      AND TRY_CAST(substr(time, 1, 2) AS INT) < 24 AND TRY_CAST(substr(time, 3, 2) AS INT) < 60
      AND TRY_CAST(substr(time, 5, 2) AS INT) < 60
 THEN try_strptime((CASE WHEN TRY_CAST(substr(date, 5, 2) AS INT) >= 69 THEN '19' ELSE '20' END)
        || substr(date, 5, 2) || substr(date, 3, 2) || substr(date, 1, 2) || time, '%Y%m%d%H%M%S')
      - INTERVAL 330 MINUTE END)"""

# A binary payload as text; invalid bytes read as U+FFFD, one per byte.
DECODED_LINE_SQL = """(CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value)
 ELSE replace(decode(value, 'replace'), '?', chr(65533)) END)"""

# The six header fields of ``line`` (ASCII digits, word characters and whitespace).
_WS = r"[ \t\n\x0B\f\r]"
HEADER_FIELDS_SQL = (
    r"regexp_extract(line, '^([0-9]{6})', 1) AS date, "
    rf"regexp_extract(line, '^[0-9]{{6}}{_WS}+([0-9]{{6}})', 1) AS time, "
    rf"regexp_extract(line, '^[0-9]{{6}}{_WS}+[0-9]{{6}}{_WS}+([0-9]+)', 1) AS pid, "
    rf"regexp_extract(line, '{_WS}(INFO|WARN|ERROR)', 1) AS level, "
    rf"regexp_extract(line, '^[0-9]{{6}}{_WS}+[0-9]{{6}}{_WS}+[0-9]+{_WS}+[A-Za-z0-9_]+{_WS}+([A-Za-z0-9_.$*]+):', 1)"
    r" AS component, "
    rf"regexp_extract(line, '^[^:]*:{_WS}+([^\n\r\x{{85}}\x{{2028}}\x{{2029}}]*)', 1) AS message"
)

# Parsed and enriched records of ``parsed`` rows (from HEADER_FIELDS_SQL),
# without the model label.
ENRICHED_FIELDS_SQL = f"""date, time, pid, level, component, message,
 CAST(length(message) AS INT) AS msg_len,
 CAST(CASE level WHEN 'INFO' THEN 0 WHEN 'WARN' THEN 1 WHEN 'ERROR' THEN 2 END AS INT) AS level_num,
 {EVENT_TS_SQL} AS "timestamp\""""

# Isolation-forest scores of the distinct rows of a ``features(f_pid,
# f_msg_len, f_level_num)`` relation: every tree walked from root to leaf.
FOREST_SCORES_SQL = """forest AS (SELECT DISTINCT * FROM anomaly_forest),
forest_walk AS (
  SELECT f.f_pid, f.f_msg_len, f.f_level_num, n.tree, n.node, false AS done
  FROM features f CROSS JOIN (SELECT tree, node FROM forest WHERE node = 0) n
  UNION ALL
  SELECT w.f_pid, w.f_msg_len, w.f_level_num, w.tree, coalesce(c.node, w.node), c.node IS NULL
  FROM forest_walk w JOIN forest n ON n.tree = w.tree AND n.node = w.node
  LEFT JOIN forest c ON c.tree = w.tree
   AND c.node = CASE WHEN (CASE n.feature WHEN 'pid' THEN w.f_pid WHEN 'msg_len' THEN w.f_msg_len
                           ELSE w.f_level_num END) < n.split THEN n.left_node ELSE n.right_node END
  WHERE n.feature IS NOT NULL AND NOT w.done),
forest_scores AS (
  SELECT w.f_pid, w.f_msg_len, w.f_level_num,
         pow(2.0, -avg(n.depth + CASE WHEN n.node_size <= 1 THEN 0.0 WHEN n.node_size = 2 THEN 1.0
              ELSE 2.0 * (ln(n.node_size - 1) + 0.5772156649) - 2.0 * (n.node_size - 1) / n.node_size END)
              / (2.0 * (ln(255) + 0.5772156649) - 2.0 * 255 / 256)) AS score,
         (SELECT max(cutoff) FROM forest) AS cutoff
  FROM forest_walk w JOIN forest n ON n.tree = w.tree AND n.node = w.node
  WHERE n.feature IS NULL OR w.done GROUP BY w.f_pid, w.f_msg_len, w.f_level_num)"""

# Forest score and label of the rows of ``__RECORDS__`` (with pid, msg_len,
# level_num): CTEs ``features``, the forest walk and ``scored``.
SCORED_RECORDS_CTES_SQL = (
    """features AS (SELECT DISTINCT TRY_CAST(pid AS DOUBLE) AS f_pid, CAST(msg_len AS DOUBLE) AS f_msg_len,
         CAST(level_num AS DOUBLE) AS f_level_num
  FROM __RECORDS__ WHERE regexp_full_match(pid, '[0-9]+') AND level_num IS NOT NULL AND msg_len IS NOT NULL),
"""
    + FOREST_SCORES_SQL
    + """,
scored AS (
  SELECT r.*, s.score,
         CAST(CASE WHEN s.score IS NULL THEN 0 WHEN s.score > s.cutoff THEN -1 ELSE 1 END AS INT) AS label
  FROM __RECORDS__ r LEFT JOIN forest_scores s
    ON regexp_full_match(r.pid, '[0-9]+') AND r.level_num IS NOT NULL AND r.msg_len IS NOT NULL
   AND s.f_pid = TRY_CAST(r.pid AS DOUBLE) AND s.f_msg_len = r.msg_len AND s.f_level_num = r.level_num)"""
)

# The enrich_logs records of the rows of ``__SOURCE__`` (binary ``value``
# plus the key columns ``__KEYS__``): CTEs ``parsed``, ``enriched`` and the
# scoring CTEs, ending in ``scored`` (with ``label``).
ENRICHED_LINES_CTES_SQL = (
    """parsed AS (SELECT __KEYS__, """
    + HEADER_FIELDS_SQL
    + """ FROM (SELECT *, """
    + DECODED_LINE_SQL
    + """ AS line FROM __SOURCE__)),
enriched AS (SELECT __KEYS__, """
    + ENRICHED_FIELDS_SQL
    + """ FROM parsed),
"""
    + SCORED_RECORDS_CTES_SQL.replace("__RECORDS__", "enriched")
)

MESSAGE_KEYS_SQL = "topic_partition, msg_offset, publish_ts"

# As above for the messages in ``__SOURCE__`` (topic columns).
ENRICHED_MESSAGES_CTES_SQL = ENRICHED_LINES_CTES_SQL.replace("__KEYS__", MESSAGE_KEYS_SQL)

# Characters stripped as surrounding whitespace, as a DuckDB string expression.
UNICODE_WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"
