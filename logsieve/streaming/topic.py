"""Structured Streaming jobs over the log topic.

One micro-batch of messages is decoded, parsed, enriched and scored once,
de-duplicated against what earlier batches stored, and then fed to every
enabled sink:

* ``history``  - the keyed history store, partitioned by ingest and log_date;
* ``tail``     - the live tail, a complete snapshot of the newest messages;
* ``alerts``   - one row per anomalous message;
* ``trends``   - hourly counts by event time, kept as a snapshot table;
* ``pids``     - anomalous message counts per pid and the current top ten;
* ``levels``   - running message counts per level;
* ``quarantine`` - messages whose header cannot be used, with the first rule
  each breaks (they still flow to history unchanged);
* ``bursts``   - one alert per burst of anomalies of a pid, which grows with it;
* ``late``     - one alert per message published more than a day after the
  event time in its line.

All writes are idempotent per batch id, so the at-least-once replay of
``foreachBatch`` after a failure leaves every table unchanged. State lives in
tables, not in the driver: running counts are merged with the previous
snapshot, and the set of stored message keys is the history store (or a
key ledger when no history is kept).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logsieve.functions import timefmt
from logsieve.operators.dashboard import ANOMALY, ranked
from logsieve.operators.enrich import enrich_logs
from logsieve.operators.insights import anomaly_runs, merge_runs
from logsieve.operators.live import TAIL_CAPACITY, newest_records, tail_stats
from logsieve.operators.parse import decode_messages, parse_logs
from logsieve.operators.quality import rejection_reason
from logsieve.schema import RECORD_FIELDS
from logsieve.sources.store import (
    KeyedStore,
    SnapshotTable,
    batch_ingest,
    fixed_width,
    history_store,
    with_storage_id,
)

MESSAGE_KEY = ["topic_partition", "msg_offset"]


def arrival_order() -> list:
    """Newest first: publish time, then topic partition, then offset."""
    return [F.desc("publish_ts"), F.desc("topic_partition"), F.desc("msg_offset")]


SINKS = ("history", "tail", "alerts", "trends", "pids", "levels", "quarantine", "late", "bursts")
# A pid's anomalies at most so far apart are one run; a run of so many is a burst.
BURST_GAP_SECONDS = 1800
BURST_ANOMALIES = 3
# A message whose event time trails its publish time by more than this is late.
LATE_AFTER_SECONDS = 86400

TREND_SCHEMA = T.StructType([
    T.StructField("bucket_start", T.TimestampType()),
    T.StructField("logs", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("anomalies", T.LongType()),
])
RUN_SCHEMA = T.StructType([
    T.StructField("pid", T.StringType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("end", T.TimestampType()),
    T.StructField("anomalies", T.LongType()),
])
PID_COUNT_SCHEMA = T.StructType([T.StructField("pid", T.StringType()), T.StructField("count", T.LongType())])
LEVEL_COUNT_SCHEMA = T.StructType([T.StructField("level", T.StringType()), T.StructField("messages", T.LongType())])


def enrich_messages(messages: DataFrame, model) -> DataFrame:
    """Messages as stored history records: keys, the ten fields, publish time,
    log_date, and ``reason`` (the first validation rule the message breaks,
    NULL when it is usable) with the decoded ``log_line`` for the quarantine."""
    records = enrich_logs(parse_logs(decode_messages(messages)), model)
    return records.select(
        *MESSAGE_KEY, *RECORD_FIELDS, "publish_ts",
        timefmt.utc_date(F.col("timestamp")).alias("log_date"),
        rejection_reason(F.col("value"), F.col("log_line")).alias("reason"),
        "log_line",
    )


class TopicPipeline:
    """Parse, enrich and score topic messages into the enabled sinks under ``root``.

    ``history_root`` names a history store elsewhere, which other jobs may fill too.
    """

    def __init__(self, spark: SparkSession, model, root: str, sinks: Iterable[str] = ("history", "tail"),
                 run: str = "stream", tail_capacity: int = TAIL_CAPACITY, top_pids: int = 10,
                 label: int = ANOMALY, mirrors: Iterable = (), compact_every: int | None = None,
                 history_root: str | None = None):
        unknown = set(sinks) - set(SINKS)
        if unknown:
            raise ValueError(f"unknown sinks {sorted(unknown)}")
        self.spark, self.model, self.root = spark, model, root.rstrip("/")
        self.sinks, self.run = set(sinks), run
        self.tail_capacity, self.top_pids, self.label = tail_capacity, top_pids, label
        # Further targets that receive each batch's new history rows (FormatSink).
        self.mirrors = list(mirrors)
        # Every this many batches, the history's batch folders are compacted.
        self.compact_every = compact_every
        self.history = history_store(spark, history_root or f"{self.root}/history")
        self.ledger = KeyedStore(spark, f"{self.root}/ledger", date_col=None)
        self.alerts = KeyedStore(spark, f"{self.root}/alerts", date_col=None)
        self.quarantine = KeyedStore(spark, f"{self.root}/quarantine", date_col=None)
        self.late = KeyedStore(spark, f"{self.root}/late", date_col=None)
        self.tail = SnapshotTable(spark, f"{self.root}/tail")
        self.tail_stats = SnapshotTable(spark, f"{self.root}/tail_stats")
        self.trends = SnapshotTable(spark, f"{self.root}/trends", TREND_SCHEMA)
        self.pid_counts = SnapshotTable(spark, f"{self.root}/pid_counts", PID_COUNT_SCHEMA)
        self.pid_ranking = SnapshotTable(spark, f"{self.root}/pid_ranking")
        # All runs, as late messages may still complete or join them, and those long enough for an alert.
        self.runs = SnapshotTable(spark, f"{self.root}/anomaly_runs", RUN_SCHEMA)
        self.bursts = SnapshotTable(spark, f"{self.root}/bursts", RUN_SCHEMA)
        self.levels = SnapshotTable(spark, f"{self.root}/level_counts", LEVEL_COUNT_SCHEMA)

    # ------------------------------------------------------------ per batch

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        ingest = batch_ingest(self.run, batch_id)
        ledger = self.history if "history" in self.sinks else self.ledger
        # Drop redelivered messages first (a shuffle on the message key, which
        # also spreads the batch over the cluster), so only new messages are
        # parsed and scored.
        new_messages = ledger.unseen(messages.select(*MESSAGE_KEY, "publish_ts", "value"), ingest, batch_id)
        fresh = enrich_messages(new_messages, self.model).persist()
        try:
            if "history" in self.sinks:
                stored = with_storage_id(fresh, ingest, [
                    fixed_width(F.unix_micros("publish_ts")), fixed_width(F.col("topic_partition"), 10),
                    fixed_width(F.col("msg_offset")),
                ])
                self.history.write_batch(stored.drop("publish_ts", "reason", "log_line"), ingest)
                for mirror in self.mirrors:
                    mirror.write(stored.drop("publish_ts", "reason", "log_line", "doc_id"), batch_id)
            else:
                self.ledger.write_batch(fresh.select(*MESSAGE_KEY), ingest)
            ledger.record_marks()
            if "tail" in self.sinks:
                self._update_tail(fresh, batch_id)
            if "alerts" in self.sinks:
                alerts = fresh.where(F.col("is_anomaly") == F.lit(self.label)).select(
                    *MESSAGE_KEY, "pid", "level", "component", "message", "timestamp", "publish_ts"
                )
                self.alerts.write_batch(alerts, ingest)
            if "trends" in self.sinks:
                self._update_trends(fresh, batch_id)
            if "pids" in self.sinks:
                self._update_pids(fresh, batch_id)
            if "levels" in self.sinks:
                self._update_levels(fresh, batch_id)
            if "bursts" in self.sinks:
                self._update_bursts(fresh, batch_id)
            if "quarantine" in self.sinks:
                rejected = fresh.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason", "log_line")
                self.quarantine.write_batch(rejected, ingest)
            if "late" in self.sinks:
                lag = (F.unix_micros("publish_ts") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
                late = fresh.where(lag > F.lit(LATE_AFTER_SECONDS)).select(
                    *MESSAGE_KEY, "pid", "level", "component", "timestamp", "publish_ts",
                    lag.alias("lag_seconds"),
                )
                self.late.write_batch(late, ingest)
            if "history" in self.sinks and self.compact_every and (batch_id + 1) % self.compact_every == 0:
                self.history.compact(f"{batch_id:012d}")
        finally:
            fresh.unpersist()

    def _update_tail(self, fresh: DataFrame, batch_id: int) -> None:
        cols = [*MESSAGE_KEY, *RECORD_FIELDS, "publish_ts"]
        previous = self.tail.read_before(batch_id)
        candidates = fresh.select(*cols)
        if previous is not None:
            kept = previous.select(*cols).join(candidates.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
            candidates = candidates.unionByName(kept)
        tail = newest_records(candidates, arrival_order(), self.tail_capacity)
        self.tail.publish(tail.select("position", *cols), batch_id)
        stats = tail_stats(self.tail.read(batch_id), self.label)
        self.tail_stats.publish(stats, batch_id)

    def _merge_counts(self, table: SnapshotTable, batch_counts: DataFrame, keys: list[str],
                      batch_id: int) -> DataFrame:
        previous = table.read_before(batch_id)
        if previous is None:
            previous = table.empty()
        values = [c for c in batch_counts.columns if c not in keys]
        merged = previous.unionByName(batch_counts).groupBy(*keys).agg(
            *[F.sum(c).cast("long").alias(c) for c in values]
        )
        table.publish(merged, batch_id, partitions=None)
        return table.read(batch_id)

    def _update_trends(self, fresh: DataFrame, batch_id: int) -> None:
        timed = fresh.where(F.col("timestamp").isNotNull())
        counts = timed.groupBy(timefmt.hour_start(F.col("timestamp")).alias("bucket_start")).agg(
            F.count(F.lit(1)).alias("logs"),
            F.count_if(F.col("level_num") == 2).alias("errors"),
            F.count_if(F.col("is_anomaly") == F.lit(self.label)).alias("anomalies"),
        )
        self._merge_counts(self.trends, counts, ["bucket_start"], batch_id)

    def _update_pids(self, fresh: DataFrame, batch_id: int) -> None:
        counts = fresh.where(F.col("is_anomaly") == F.lit(self.label)).groupBy("pid").agg(
            F.count(F.lit(1)).alias("count")
        )
        merged = self._merge_counts(self.pid_counts, counts, ["pid"], batch_id)
        top = ranked(
            merged.select(F.col("pid").alias("PID"), F.col("count").alias("Count")),
            [F.desc("Count"), F.asc("PID")], self.top_pids,
        )
        self.pid_ranking.publish(top.select("Rank", "PID", "Count"), batch_id)

    def _update_bursts(self, fresh: DataFrame, batch_id: int) -> None:
        runs = anomaly_runs(fresh, BURST_GAP_SECONDS, self.label)
        previous = self.runs.read_before(batch_id)
        runs = runs if previous is None else previous.unionByName(runs)
        self.runs.publish(merge_runs(runs, BURST_GAP_SECONDS, "pid"), batch_id, partitions=None)
        self.bursts.publish(self.runs.read(batch_id).where(F.col("anomalies") >= BURST_ANOMALIES), batch_id, partitions=None)

    def _update_levels(self, fresh: DataFrame, batch_id: int) -> None:
        counts = fresh.groupBy("level").agg(F.count(F.lit(1)).alias("messages"))
        self._merge_counts(self.levels, counts, ["level"], batch_id)

    # -------------------------------------------------------------- running

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
        """Start the job on a streaming DataFrame of messages.

        ``trigger`` defaults to a 10-second processing-time trigger; pass
        ``{"availableNow": True}`` for a backfill that stops when caught up.
        """
        writer = messages.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    def run_available(self, messages: DataFrame, checkpoint: str) -> None:
        """Consume everything available now, then stop."""
        query = self.start(messages, checkpoint, {"availableNow": True})
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # -------------------------------------------------------------- results

    def history_table(self) -> DataFrame | None:
        df = self.history.read()
        return None if df is None else df.drop("ingest")

    def final_tail(self) -> DataFrame | None:
        return self.tail.read()

    def alerts_table(self) -> DataFrame | None:
        df = self.alerts.read()
        return None if df is None else df.drop("ingest")
