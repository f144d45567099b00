"""Dashboard queries over the history store.

``logs`` is any DataFrame with the record columns (``schema.RECORD_FIELDS``)
and a storage-order id (``doc_id`` by default), such as the stored history.
All queries are single scans with partial (map-side) aggregation; top-k
results use ``orderBy(...).limit(k)``, which plans as a per-partition top-k
followed by a bounded merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions import timefmt

ANOMALY = -1


# ---------------------------------------------------------------- filters


def _bound(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return timefmt.literal_instant(str(value))


def filter_time_range(logs: DataFrame, start, end, ts_col: str = "timestamp") -> DataFrame:
    """Rows with ``start <= ts <= end`` (both inclusive); NULL times never match.

    Bounds are ISO 8601 text (``Z``, an offset, or none for UTC) or datetimes.
    When the table is partitioned by ``log_date`` a matching date predicate is
    added so that whole partitions are pruned.
    """
    lo, hi = _bound(start), _bound(end)
    cond = F.col(ts_col).between(lo, hi)
    if "log_date" in logs.columns and ts_col == "timestamp":
        cond = cond & F.col("log_date").between(timefmt.utc_date(lo), timefmt.utc_date(hi))
    return logs.where(cond)


def _is_falsy(value) -> bool:
    if value is None or value is False:
        return True
    if isinstance(value, (int, float)) and not isinstance(value, bool) and value == 0:
        return True
    if isinstance(value, (str, list, tuple, dict)) and len(value) == 0:
        return True
    return False


def effective_filters(filters: Iterable[dict]) -> dict[str, list]:
    """Apply the ad-hoc filter rules: skip falsy keys and values, wrap scalars,
    and let the last filter on a key replace earlier ones."""
    out: dict[str, list] = {}
    for f in filters or []:
        key, value = f.get("key"), f.get("value")
        if _is_falsy(key) or _is_falsy(value):
            continue
        out[key] = list(value) if isinstance(value, (list, tuple)) else [value]
    return out


def _typed_values(field_type: T.DataType, values: list) -> list:
    """The values that can equal a field of this type; matching is type-strict."""
    kept = []
    for v in values:
        if v is None or isinstance(v, bool):
            continue
        if isinstance(field_type, T.StringType) and isinstance(v, str):
            kept.append(v)
        elif isinstance(field_type, (T.IntegerType, T.LongType, T.ShortType)) and isinstance(v, (int, float)):
            if float(v).is_integer():
                kept.append(int(v))
        elif isinstance(field_type, (T.DoubleType, T.FloatType)) and isinstance(v, (int, float)):
            kept.append(float(v))
        elif isinstance(field_type, T.TimestampType) and isinstance(v, dt.datetime):
            kept.append(v)
    return kept


def adhoc_predicate(logs: DataFrame, filters: Iterable[dict]) -> Column:
    """AND of ``field IN values`` over the effective filters.

    An unknown field matches nothing, a value of the wrong type never
    matches, and NULL fields never match.
    """
    types = {f.name: f.dataType for f in logs.schema.fields}
    cond = F.lit(True)
    for key, values in effective_filters(filters).items():
        if key not in types:
            cond = cond & F.lit(False)
            continue
        typed = _typed_values(types[key], values)
        cond = cond & (F.col(key).isin(typed) if typed else F.lit(False))
    return cond


def filter_adhoc(logs: DataFrame, filters: Iterable[dict]) -> DataFrame:
    """Rows passing the ad-hoc filter list (see :func:`adhoc_predicate`)."""
    return logs.where(adhoc_predicate(logs, filters))


def filter_anomalies(logs: DataFrame, label: int = ANOMALY) -> DataFrame:
    """Rows whose model label equals ``label``; NULL never matches."""
    return logs.where(F.col("is_anomaly") == F.lit(label))


# ------------------------------------------------------------- stat panels


def total_logs(logs: DataFrame) -> DataFrame:
    """One row: the number of records, 0 when empty."""
    return logs.agg(F.count(F.lit(1)).alias("total_count"))


def anomaly_count(logs: DataFrame, label: int = ANOMALY) -> DataFrame:
    """One row: the number of records labelled ``label``."""
    return logs.agg(F.count_if(F.col("is_anomaly") == F.lit(label)).alias("anomaly_count"))


def unique_pids(logs: DataFrame) -> DataFrame:
    """Distinct pid strings; '' is one value and NULL, if present, one more."""
    has_null = F.max(F.when(F.col("pid").isNull(), F.lit(1)).otherwise(F.lit(0)))
    return logs.agg((F.count_distinct("pid") + F.coalesce(has_null, F.lit(0))).cast("long").alias("unique_pids"))


def logs_by_level(logs: DataFrame) -> DataFrame:
    """Records per level value as written; NULL forms its own group."""
    return logs.groupBy(F.col("level").alias("Level")).agg(F.count(F.lit(1)).alias("Count"))


def tag_values(logs: DataFrame, key: str | None) -> DataFrame:
    """Distinct non-NULL values of one field, as text; no rows for an empty or unknown key."""
    schema = T.StructType([T.StructField("text", T.StringType())])
    if not key or key not in logs.columns:
        return logs.sparkSession.createDataFrame([], schema)
    values = logs.select(F.col(key).cast("string").alias("text")).where(F.col("text").isNotNull())
    return values.distinct()


# ------------------------------------------------------------------ tables


def ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "Rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank; a bounded top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def anomaly_by_pid(logs: DataFrame, k: int = 10, label: int = ANOMALY) -> DataFrame:
    """The ``k`` pids with the most records labelled ``label``; ties by pid ascending."""
    counts = filter_anomalies(logs, label).groupBy(F.col("pid").alias("PID")).agg(F.count(F.lit(1)).alias("Count"))
    top = ranked(counts, [F.desc("Count"), F.asc("PID")], k)
    return top.select("Rank", "PID", "Count")


def log_timestamps(logs: DataFrame, date_order: str = "dmy") -> DataFrame:
    """Add ``event_ts``, recomputed from the ``date`` and ``time`` strings."""
    return logs.withColumn("event_ts", timefmt.log_event_ts(F.col("date"), F.col("time"), date_order))


def raw_logs(logs: DataFrame, n: int = 100, id_col: str = "doc_id") -> DataFrame:
    """The ``n`` most recently stored records (greatest id first), time recomputed."""
    top = ranked(logs, [F.desc(id_col)], n)
    ts = timefmt.log_event_ts(F.col("date"), F.col("time"))
    return top.select(
        "Rank",
        F.col(id_col),
        F.coalesce(timefmt.iso_utc(ts), F.lit("N/A")).alias("Timestamp"),
        F.col("level").alias("Level"),
        F.col("component").alias("Component"),
        F.col("message").alias("Message"),
    )


# ------------------------------------------------------------- time series


def numeric_targets(logs: DataFrame, targets: Iterable[str]) -> list[str]:
    """Requested targets that name numeric fields; others yield no points."""
    numeric = {
        f.name for f in logs.schema.fields
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.DoubleType, T.FloatType))
    }
    seen: list[str] = []
    for t in targets:
        if t in numeric and t not in seen:
            seen.append(t)
    return seen


def metric_points(logs: DataFrame, targets: Iterable[str], start, end, filters=(),
                  id_col: str = "doc_id", ts_col: str = "timestamp") -> DataFrame:
    """One point per matching record and numeric target: (target, id, value, ts_ms).

    The long form scales with the data: there is no per-target collection.
    """
    matched = filter_adhoc(filter_time_range(logs, start, end, ts_col), filters)
    names = numeric_targets(logs, targets)
    schema = T.StructType([
        T.StructField("target", T.StringType()),
        T.StructField(id_col, logs.schema[id_col].dataType),
        T.StructField("value", T.DoubleType()),
        T.StructField("ts_ms", T.LongType()),
    ])
    if not names:
        return logs.sparkSession.createDataFrame([], schema)
    pairs = F.array(*[F.struct(F.lit(n).alias("target"), F.col(n).cast("double").alias("value")) for n in names])
    exploded = matched.select(
        F.col(id_col), timefmt.epoch_millis(F.col(ts_col)).alias("ts_ms"), F.explode(pairs).alias("p")
    )
    return exploded.select(
        F.col("p.target").alias("target"), F.col(id_col), F.col("p.value").alias("value"), "ts_ms"
    ).where(F.col("value").isNotNull())


def metric_points_reparsed(logs: DataFrame, targets: Iterable[str], start, end, filters=(),
                           id_col: str = "doc_id") -> DataFrame:
    """As :func:`metric_points`, with event time recomputed from date and time."""
    reparsed = log_timestamps(event_time_prefilter(logs, start, end)).drop("log_date")
    return metric_points(reparsed, targets, start, end, filters, id_col, ts_col="event_ts")


def metric_series(logs: DataFrame, targets: Sequence[str], start, end, filters=(),
                  id_col: str = "doc_id") -> DataFrame:
    """One row per requested target (in request order) with its sorted datapoints.

    A whole series lands in one row, as the panel expects; use
    :func:`metric_points` for unbounded ranges.
    """
    spark = logs.sparkSession
    points = metric_points(logs, targets, start, end, filters, id_col)
    series = points.groupBy("target").agg(
        F.array_sort(F.collect_list(F.struct("ts_ms", F.col(id_col).alias("id"), "value"))).alias("_pts")
    )
    wanted = spark.createDataFrame(
        [(i + 1, t) for i, t in enumerate(targets)], "target_order int, target string"
    )
    # No broadcast hint: the series rows hold every point, so the join is left
    # to adaptive execution, which broadcasts only after measuring them.
    joined = wanted.join(series, "target", "left")
    datapoints = F.transform(
        F.coalesce(F.col("_pts"), F.array().cast(series.schema["_pts"].dataType)),
        lambda p: F.struct(p["value"].alias("value"), p["ts_ms"].alias("ts_ms")),
    )
    return joined.select("target_order", "target", datapoints.alias("datapoints"))


def matching_count(logs: DataFrame, start, end, filters=()) -> DataFrame:
    """One row: records in the inclusive range that pass the ad-hoc filters."""
    matched = filter_adhoc(filter_time_range(logs, start, end), filters)
    return matched.agg(F.count(F.lit(1)).alias("doc_count"))


# ------------------------------------------------------------- annotations


def event_time_prefilter(logs: DataFrame, start, end) -> DataFrame:
    """Rows that may have a recomputed event time in ``[start, end]``.

    Wherever the stored timestamp is set it equals the time recomputed from
    ``date`` and ``time``, so rows whose stored timestamp lies outside the
    range cannot match; rows without one (bulk loads) are kept for the exact
    check. The predicate reaches the Parquet scan and, on the history store,
    prunes ``log_date`` partitions while keeping the NULL-date partition.
    """
    lo, hi = _bound(start), _bound(end)
    cond = F.col("timestamp").between(lo, hi) | F.col("timestamp").isNull()
    if "log_date" in logs.columns:
        cond = cond & (F.col("log_date").between(timefmt.utc_date(lo), timefmt.utc_date(hi))
                       | F.col("log_date").isNull())
    return logs.where(cond)


def error_annotations(logs: DataFrame, name: str, start, end, id_col: str = "doc_id") -> DataFrame:
    """ERROR records whose recomputed event time lies in the inclusive range."""
    errors = event_time_prefilter(logs, start, end).where(F.col("level") == F.lit("ERROR"))
    recs = log_timestamps(errors)
    hits = recs.where(F.col("event_ts").between(_bound(start), _bound(end)))
    return hits.select(
        F.col(id_col),
        F.lit(name).alias("annotation"),
        timefmt.epoch_millis(F.col("event_ts")).alias("time"),
        F.coalesce(F.col("component"), F.lit("Unknown Component")).alias("title"),
        F.array(F.lit("error"), F.coalesce(F.col("pid"), F.lit("N/A"))).alias("tags"),
        F.coalesce(F.col("message"), F.lit("No message")).alias("text"),
    )
