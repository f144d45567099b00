"""Checks on the message stream: redelivery, re-sent lines, lateness and
header validation.

Redelivered copies share ``(topic_partition, msg_offset)`` and are identical,
so "distinct messages" means one row per that key. De-duplication is a hash
shuffle on the key, which has no hot values, and runs after each job has
reduced a message to the few columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions import text, timefmt
from logsieve.operators.parse import decode_messages, parse_logs
from logsieve.operators.partitioning import spread_narrow

MESSAGE_KEY = ["topic_partition", "msg_offset"]

# Validation rules in the order they are checked; the first broken one is the reason.
REASONS = ["null_payload", "blank", "no_header", "bad_time", "unknown_level", "no_component"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset); redelivered copies are identical."""
    return messages.dropDuplicates(MESSAGE_KEY)


def rejection_reason(value: Column, line: Column) -> Column:
    """The first validation rule a message breaks, or NULL when it is usable."""
    date, time_, pid = (F.col(c) for c in ("date", "time", "pid"))
    ts = timefmt.log_event_ts(date, time_)
    return (
        F.when(value.isNull(), F.lit("null_payload"))
        .when(text.is_blank(line), F.lit("blank"))
        .when((date == "") | (time_ == "") | (pid == ""), F.lit("no_header"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(F.col("level") == "", F.lit("unknown_level"))
        .when(F.col("component") == "", F.lit("no_component"))
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded line, header fields and ``reason``.

    Redelivered copies are identical, so classification runs before any
    de-duplication and each job then de-duplicates only the small columns
    it keeps, instead of shuffling whole payloads.
    """
    parsed = parse_logs(decode_messages(spread_narrow(messages)))
    return parsed.withColumn("reason", rejection_reason(F.col("value"), F.col("log_line")))


def quarantine_unparsable(messages: DataFrame) -> DataFrame:
    """Rejected messages with the first rule each breaks and the decoded line."""
    classified = classify_messages(messages)
    rejected = classified.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason", "log_line")
    return rejected.dropDuplicates(MESSAGE_KEY)


def parse_quality_report(messages: DataFrame) -> DataFrame:
    """Per topic partition and reason ('ok' when usable), the number of distinct messages."""
    classified = classify_messages(messages)
    reasons = classified.select(*MESSAGE_KEY, F.coalesce(F.col("reason"), F.lit("ok")).alias("reason"))
    distinct = reasons.dropDuplicates(MESSAGE_KEY)
    return distinct.groupBy("topic_partition", "reason").agg(F.count(F.lit(1)).alias("messages"))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Per partition: rows, distinct offsets, redelivered rows, greatest offset and gaps."""
    stats = messages.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("msg_offset").alias("messages"),
        F.max("msg_offset").alias("max_offset"),
    )
    return stats.select(
        "topic_partition",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("redelivered"),
        "max_offset",
        (F.col("max_offset") + 1 - F.col("messages")).alias("gaps"),
    )


def resent_lines(messages: DataFrame) -> DataFrame:
    """Payloads sent as two or more distinct messages, byte for byte."""
    distinct = distinct_messages(messages.select(*MESSAGE_KEY, "value", "publish_ts"))
    decoded = distinct.where(F.col("value").isNotNull()).withColumn("line", text.decode_utf8(F.col("value")))
    useful = decoded.where(~text.is_blank(F.col("line")))
    grouped = useful.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("publish_ts").alias("first_publish"),
        F.max("publish_ts").alias("last_publish"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        text.decode_utf8(F.col("value")).alias("line"), "copies", "first_publish", "last_publish"
    )


def lateness_bucket(lag_s: Column, ts: Column) -> Column:
    """The lateness class of a lag in seconds; 'no_time' without an event time."""
    return (
        F.when(ts.isNull(), F.lit("no_time"))
        .when(lag_s < 0, F.lit("ahead"))
        .when(lag_s < 60, F.lit("0-59s"))
        .when(lag_s < 3600, F.lit("1-59m"))
        .when(lag_s < 86400, F.lit("1-23h"))
        .otherwise(F.lit("1d+"))
    )


def late_arrivals(messages: DataFrame) -> DataFrame:
    """How far publish time trails the event time written in the line."""
    parsed = parse_logs(decode_messages(spread_narrow(messages)))
    ts = timefmt.log_event_ts(F.col("date"), F.col("time"))
    lag_us = F.unix_micros(F.col("publish_ts")) - F.unix_micros(ts)
    # Parsed first, then de-duplicated on the key and two small columns.
    staged = parsed.select(*MESSAGE_KEY, ts.alias("ts"), lag_us.alias("lag_us")).dropDuplicates(MESSAGE_KEY)
    lag_s = F.col("lag_us") / F.lit(1_000_000.0)
    bucketed = staged.select(
        lateness_bucket(lag_s, F.col("ts")).alias("bucket"),
        F.floor(F.col("lag_us") / F.lit(1_000_000)).alias("lag_floor"),
    )
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("messages"), F.max("lag_floor").cast("long").alias("max_lag_s")
    )
