"""Structured Streaming jobs over landing folders of log files.

The file source takes each new file once and records taken files in the
checkpoint. Lines of each micro-batch get exact line numbers inside
``foreachBatch`` (see :func:`logsieve.sources.files.number_lines`), and every
write goes to the batch's own ``ingest`` folder, which a replay of a batch
already stored skips, so a replayed batch leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsieve.functions import text, timefmt
from logsieve.operators.access import split_access_lines
from logsieve.operators.enrich import enrich_logs
from logsieve.operators.parse import parse_logs
from logsieve.schema import RECORD_FIELDS
from logsieve.sources import files
from logsieve.sources.store import KeyedStore, batch_ingest, fixed_width, history_store, with_storage_id

LINE_KEY = ["file_path", "line_no"]


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def await_done(query: StreamingQuery) -> None:
    """Wait for a query to stop and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class LogDirToHistory:
    """Parse and enrich landed log files straight into the history store.

    Every line of a taken file gives one record, blank and malformed lines
    included; dates are read day-first like the topic path.
    """

    def __init__(self, spark: SparkSession, model, history_root: str, landing_root: str | None = None,
                 run: str = "files"):
        self.model, self.run, self.landing_root = model, run, landing_root
        self.history = history_store(spark, history_root, keys=LINE_KEY)

    def process_batch(self, raw: DataFrame, batch_id: int) -> None:
        lines = files.relative_paths(files.number_lines(raw), self.landing_root)
        records = enrich_logs(parse_logs(lines), self.model)
        out = records.select(*LINE_KEY, *RECORD_FIELDS, timefmt.utc_date(F.col("timestamp")).alias("log_date"))
        ingest = batch_ingest(self.run, batch_id)
        out = with_storage_id(out, ingest, ["file_path", fixed_width(F.col("line_no"))])
        self.history.write_batch(out, ingest)

    def start(self, spark: SparkSession, folder: str, checkpoint: str, glob: str = "*.log",
              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
        stream = files.stream_log_files(spark, folder, glob, max_files_per_trigger)
        return _run(stream, self.process_batch, checkpoint, trigger)


class LogDirToTopic:
    """Split landed log files into lines and publish each non-empty line.

    The message value is the line with trailing CR and LF removed and
    nothing else changed; lines holding only CR/LF are skipped.
    """

    def __init__(self, sink, landing_root: str | None = None):
        self.sink, self.landing_root = sink, landing_root

    def process_batch(self, raw: DataFrame, batch_id: int) -> None:
        lines = files.relative_paths(files.number_lines(raw), self.landing_root)
        body = text.strip_line_ending(F.col("log_line"))
        messages = lines.where(body != F.lit("")).select(*LINE_KEY, text.encode_utf8(body).alias("value"))
        self.sink.write(messages, batch_id)

    def start(self, spark: SparkSession, folder: str, checkpoint: str, glob: str = "*.log",
              trigger: dict | None = None, max_files_per_trigger: int | None = None,
              clean_source: str | None = None) -> StreamingQuery:
        stream = files.stream_log_files(spark, folder, glob, max_files_per_trigger, clean_source)
        return _run(stream, self.process_batch, checkpoint, trigger)


class AccessLogStream:
    """Append typed requests of landed access-log files; quarantine the rest."""

    def __init__(self, spark: SparkSession, requests_root: str, quarantine_root: str,
                 landing_root: str | None = None, run: str = "access"):
        self.run, self.landing_root = run, landing_root
        self.requests = KeyedStore(spark, requests_root, date_col="event_date", keys=LINE_KEY)
        self.quarantine = KeyedStore(spark, quarantine_root, date_col=None, keys=LINE_KEY)

    def process_batch(self, raw: DataFrame, batch_id: int) -> None:
        lines = files.relative_paths(files.number_lines(raw), self.landing_root).persist()
        try:
            good, bad = split_access_lines(lines)
            ingest = batch_ingest(self.run, batch_id)
            self.requests.write_batch(good, ingest)
            self.quarantine.write_batch(bad, ingest)
        finally:
            lines.unpersist()

    def start(self, spark: SparkSession, folder: str, checkpoint: str, glob: str | None = "*.log",
              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
        stream = files.stream_log_files(spark, folder, glob, max_files_per_trigger)
        return _run(stream, self.process_batch, checkpoint, trigger)
