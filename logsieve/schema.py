"""Column layouts shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a stored log record, in storage order.
RECORD_FIELDS = [
    "date",
    "time",
    "pid",
    "level",
    "component",
    "message",
    "msg_len",
    "level_num",
    "timestamp",
    "is_anomaly",
]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("pid", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("component", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("msg_len", T.IntegerType()),
        T.StructField("level_num", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("is_anomaly", T.IntegerType()),
    ]
)

# A record in the history store, whoever wrote it: topic messages carry their
# topic key, lines of loaded or landed files their place in the file.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *RECORD_SCHEMA.fields,
    ]
)

# Numeric record fields: the only ones that yield metric points.
NUMERIC_FIELDS = ["msg_len", "level_num", "is_anomaly"]

# A message as a topic reader delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# One line of a log file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("log_line", T.StringType()),
    ]
)

# The stored isolation forest: one row per node.
FOREST_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("split", T.DoubleType()),
        T.StructField("left_node", T.IntegerType()),
        T.StructField("right_node", T.IntegerType()),
        T.StructField("node_size", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("cutoff", T.DoubleType()),
    ]
)

ACCESS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def record_columns_ddl(*leading: str) -> str:
    """DDL of ``leading`` column definitions followed by the ten record fields."""
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields]
    return ", ".join([*leading, *fields])
