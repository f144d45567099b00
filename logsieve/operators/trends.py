"""Time-bucketed and grouped summaries of the history store.

Every summary is one partial-then-final hash aggregation, so a hot key (one
pid writing a tenth of all lines, one busy hour) is combined on the map side
before the shuffle. Exact medians are taken from per-group value histograms
rather than by sorting a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions import timefmt
from logsieve.operators.dashboard import ANOMALY, ranked
from logsieve.schema import NUMERIC_FIELDS

_SECONDS_PER_HOUR = 3600


def log_trends(logs: DataFrame, label: int = ANOMALY) -> DataFrame:
    """Per UTC hour of the stored timestamp: logs, errors and anomalies."""
    timed = logs.where(F.col("timestamp").isNotNull())
    return timed.groupBy(timefmt.hour_start(F.col("timestamp")).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("level_num") == 2).alias("errors"),
        F.count_if(F.col("is_anomaly") == F.lit(label)).alias("anomalies"),
    )


def anomaly_spikes(logs: DataFrame, min_count: int = 5, factor: float = 3.0,
                   window_hours: int = 24, label: int = ANOMALY) -> DataFrame:
    """Hours whose anomaly count is at least ``min_count`` and ``factor`` times
    the mean of the preceding ``window_hours`` hours (missing hours count 0).

    Each hour's count is spread to the hours it is a baseline for and summed
    there, so the baseline is an equi-join rather than an ordered window over
    the whole series.
    """
    hour = F.floor(F.unix_seconds(F.col("timestamp")) / _SECONDS_PER_HOUR).cast("long")
    hourly = (
        logs.where(F.col("timestamp").isNotNull() & (F.col("is_anomaly") == F.lit(label)))
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("anomalies"))
    )
    spread = hourly.select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + window_hours)).alias("hour"),
        F.col("anomalies").alias("part"),
    ).groupBy("hour").agg(F.sum("part").alias("preceding"))
    candidates = hourly.where(F.col("anomalies") >= min_count)
    joined = candidates.join(spread, "hour", "left")
    baseline = F.coalesce(F.col("preceding"), F.lit(0)).cast("double") / F.lit(float(window_hours))
    out = joined.select(
        F.timestamp_seconds(F.col("hour") * _SECONDS_PER_HOUR).alias("bucket_start"),
        F.col("anomalies"),
        baseline.alias("baseline"),
    )
    return out.where(F.col("anomalies") >= F.lit(factor) * F.col("baseline"))


def busiest_error_minutes(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` UTC minutes with the most ERROR records, ties by earlier minute."""
    errors = logs.where((F.col("level") == F.lit("ERROR")) & F.col("timestamp").isNotNull())
    counts = errors.groupBy(timefmt.minute_start(F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("errors")
    )
    top = ranked(counts, [F.desc("errors"), F.asc("minute")], k, rank_col="rank")
    return top.select("rank", "minute", "errors")


def daily_level_counts(logs: DataFrame, label: int = ANOMALY) -> DataFrame:
    """Records, errors or warnings and anomalies per UTC day and level."""
    timed = logs.where(F.col("timestamp").isNotNull())
    return timed.groupBy(timefmt.utc_date(F.col("timestamp")).alias("log_date"), F.col("level")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("level_num").isin(1, 2)).alias("errors_or_warnings"),
        F.count_if(F.col("is_anomaly") == F.lit(label)).alias("anomalies"),
    )


def pid_activity(logs: DataFrame, label: int = ANOMALY) -> DataFrame:
    """Per pid: records, ERROR records, anomalies and first and last stored time."""
    return logs.where(F.col("pid").isNotNull()).groupBy("pid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("level") == F.lit("ERROR")).alias("errors"),
        F.count_if(F.col("is_anomaly") == F.lit(label)).alias("anomalies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def component_level_counts(logs: DataFrame, label: int = ANOMALY) -> DataFrame:
    """Records and anomalies per (component, level) of streamed records."""
    return logs.where(F.col("component").isNotNull()).groupBy("component", "level").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("is_anomaly") == F.lit(label)).alias("anomalies"),
    )


def anomaly_rate_by_component(logs: DataFrame, label: int = ANOMALY) -> DataFrame:
    """Scored records, anomalies and their share per component."""
    counts = logs.where(F.col("component").isNotNull()).groupBy("component").agg(
        F.count_if(F.col("is_anomaly").isin(-1, 1)).alias("scored"),
        F.count_if(F.col("is_anomaly") == F.lit(label)).alias("anomalies"),
    )
    rate = F.when(F.col("scored") > 0, F.col("anomalies").cast("double") / F.col("scored"))
    return counts.withColumn("rate", rate)


def _length_histogram(logs: DataFrame) -> DataFrame:
    """(level_num, msg_len, n): bounded by the distinct message lengths per level."""
    scored = logs.where(F.col("msg_len").isNotNull() & F.col("level_num").isNotNull())
    return scored.groupBy("level_num", "msg_len").agg(F.count(F.lit(1)).alias("n"))


def message_length_by_level(logs: DataFrame) -> DataFrame:
    """Exact count, min, max, mean and lower median of msg_len per level_num."""
    hist = _length_histogram(logs)
    per_level = Window.partitionBy("level_num")
    cum = hist.withColumns(
        {
            "cum": F.sum("n").over(per_level.orderBy("msg_len").rowsBetween(Window.unboundedPreceding, 0)),
            "total": F.sum("n").over(per_level),
        }
    )
    return cum.groupBy("level_num").agg(
        F.first("total").alias("records"),
        F.min("msg_len").alias("min_len"),
        F.max("msg_len").alias("max_len"),
        (F.sum(F.col("msg_len") * F.col("n")) / F.first("total")).cast("double").alias("mean_len"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("msg_len"))).alias("median_len"),
    )


def approx_msg_len_quantiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of msg_len per level_num (mergeable sketches)."""
    scored = logs.where(F.col("msg_len").isNotNull() & F.col("level_num").isNotNull())
    q = F.percentile_approx("msg_len", [0.5, 0.9, 0.99], accuracy)
    out = scored.groupBy("level_num").agg(q.alias("q"))
    return out.select(
        "level_num",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# Seconds of each resolution of the stored rollups.
RESOLUTIONS = {"minute": 60, "hour": 3600, "day": 86400}
_ROLLUP_KEYS = ["level", "component", "metric"]


def minute_rollups(logs: DataFrame, metrics: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Per UTC minute, level, component and metric: ``points``, ``min_value``,
    ``max_value`` and ``sum_value`` of the values that are not NULL."""
    timed = logs.where(F.col("timestamp").isNotNull())
    points = timed.select(
        timefmt.minute_start(F.col("timestamp")).alias("bucket_start"), "level", "component",
        F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("int").alias("value")) for m in metrics))).alias("point"),
    )
    values = points.select("bucket_start", "level", "component", "point.*").where(F.col("value").isNotNull())
    return values.groupBy("bucket_start", *_ROLLUP_KEYS).agg(
        F.count("value").alias("points"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum(F.col("value").cast("long")).alias("sum_value"),
    )


def coarser_rollups(rollups: DataFrame, resolution: str) -> DataFrame:
    """Rollups of a longer ``resolution`` from those of a shorter one."""
    return rollups.groupBy(timefmt.bucket_start(F.col("bucket_start"), RESOLUTIONS[resolution]).alias("bucket_start"), *_ROLLUP_KEYS).agg(
        F.sum("points").alias("points"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
    )


def rollup_series(rollups: DataFrame, metric: str, resolution: str, condition: Column | None = None) -> DataFrame:
    """A panel's series from stored rollups: per bucket the ``points`` and the mean,
    least and greatest value of a metric, over the rows that ``condition`` selects
    by level, component and time."""
    rows = rollups.where((F.col("resolution") == resolution) & (F.col("metric") == metric))
    return (rows if condition is None else rows.where(condition)).groupBy("bucket_start").agg(
        F.sum("points").alias("points"), (F.sum("sum_value") / F.sum("points")).alias("mean_value"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
    )
