"""The log topic: reading messages and publishing lines.

Messages carry ``topic``, ``topic_partition``, ``msg_offset``, ``publish_ts``
and a binary ``value``. They come from Kafka (when its connector is on the
class path) or from a topic archive: Parquet files with the same columns,
readable as a batch or as a file stream.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.sources import fs

from logsieve.schema import TOPIC_SCHEMA

TOPIC_COLUMNS = ["topic", "topic_partition", "msg_offset", "publish_ts", "value"]

# The topic the storage nodes publish their log lines to.
LOG_TOPIC = "chunkstore-logs"
# So many lines of a file follow each other in one topic partition.
BLOCK_LINES = 1 << 16


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the message layout used here."""
    return df.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("publish_ts"),
        "value",
    )


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               streaming: bool = True, max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Messages of one topic, all partitions. Needs the Kafka connector."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return from_kafka(reader.load())


def read_topic_archive(spark: SparkSession, path: str, streaming: bool = False, glob: str | None = None,
                       max_files_per_trigger: int | None = None, topic: str | None = None) -> DataFrame:
    """Messages stored as Parquet with the topic layout (a file or a folder),
    optionally only those of one topic."""
    if not streaming:
        df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    else:
        reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df.select(*TOPIC_COLUMNS)


class KafkaSink:
    """Keyless messages to a Kafka topic (at-least-once).

    Every in-sync replica must acknowledge a write (``acks=all``); extra
    producer settings pass through as ``kafka.*`` options.
    """

    def __init__(self, servers: str, topic: str, **producer: str):
        self.servers, self.topic = servers, topic
        self.producer = {"kafka.acks": "all", **producer}

    def write(self, messages: DataFrame, batch_id: int | None = None) -> None:
        out = messages.select(F.lit(None).cast("binary").alias("key"), "value")
        writer = out.write.format("kafka").option("kafka.bootstrap.servers", self.servers)
        writer.option("topic", self.topic).options(**self.producer).save()


def with_offsets(lines: DataFrame, first: DataFrame, partitions: int, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``topic_partition`` and ``msg_offset`` to ``lines`` (``file_path``, ``line_no``, ...).

    Offsets continue from ``first`` (``topic_partition``, ``next_offset``) without
    gaps, and the lines of a file keep their order within each partition. All tasks
    number their lines at once: files are cut into blocks, blocks are counted, and
    sums over the counts say where each block begins. A large file is spread over
    all partitions, and no task sorts more than a block at a time.
    """
    block = ["file_path", "block"]
    cut = lines.withColumn("block", F.floor(F.col("line_no") / block_lines))
    sizes = cut.groupBy(*block).agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("topic_partition", F.pmod(F.xxhash64(*block), F.lit(partitions)).cast("int"))
    earlier = Window.partitionBy("topic_partition").orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(first, "topic_partition", "left")
    starts = starts.select(*block, "topic_partition", (F.coalesce("next_offset", F.lit(0)) + F.col("earlier")).alias("start"))
    place = F.row_number().over(Window.partitionBy(*block).orderBy("line_no")) - 1
    numbered = cut.withColumn("place", place).join(starts, block)
    return numbered.withColumn("msg_offset", F.col("start") + F.col("place")).drop("block", "place", "start")


class ArchiveSink:
    """Lines (``file_path``, ``line_no``, ``value``) appended as messages to a
    Parquet topic archive, one folder per batch.

    A batch id whose folder is already complete is skipped, so a replayed
    micro-batch leaves the archive unchanged; nothing is overwritten. Messages
    get topic, partition, offset and publish time as a broker would give them, so
    :func:`read_topic_archive` reads the archive as a topic. An archive has one
    writer at a time. A batch that failed halfway and is written again gives the
    same lines the same offsets, so consumers recognise what they have seen.
    """

    def __init__(self, path: str, topic: str = LOG_TOPIC, partitions: int = 4):
        self.path, self.topic, self.partitions = path.rstrip("/"), topic, partitions

    def _complete(self, spark: SparkSession) -> list[str]:
        names = sorted(n for n in fs.list_dirs(spark, self.path) if n.startswith("batch="))
        return [f"{self.path}/{n}" for n in names if fs.exists(spark, f"{self.path}/{n}/_SUCCESS")]

    def write(self, messages: DataFrame, batch_id: int | None = None) -> None:
        spark = messages.sparkSession
        complete = self._complete(spark)
        if batch_id is None:
            name = f"load-{uuid.uuid4().hex[:16]}"
        else:
            name = f"{batch_id:012d}"
            if any(p.rsplit("/", 1)[-1].startswith(f"batch={name}-") for p in complete):
                return
        first = spark.createDataFrame([], "topic_partition int, next_offset long")
        if complete:
            first = self.read(spark).groupBy("topic_partition").agg((F.max("msg_offset") + 1).alias("next_offset"))
        now = F.lit(dt.datetime.now(dt.timezone.utc))
        numbered = with_offsets(messages, first, self.partitions).withColumns({"topic": F.lit(self.topic), "publish_ts": now})
        numbered = numbered.sortWithinPartitions("topic_partition", "msg_offset")
        numbered.select(*TOPIC_COLUMNS, "file_path", "line_no").write.parquet(f"{self.path}/batch={name}-{uuid.uuid4().hex[:16]}")

    def read(self, spark: SparkSession) -> DataFrame:
        first: dict[str, str] = {}
        for path in self._complete(spark):
            batch = path.rsplit("/", 1)[-1].rsplit("-", 1)[0]
            first.setdefault(batch, path)
        if not first:
            raise FileNotFoundError(f"no complete batch under {self.path}")
        return spark.read.option("basePath", self.path).parquet(*first.values()).drop("batch")
