"""Turning raw lines and topic messages into parsed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions import access as acc
from logsieve.functions import logline, text


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``log_line``: the binary payload decoded as UTF-8. No row is dropped."""
    return messages.withColumn("log_line", text.decode_utf8(F.col(value)))


def clean_lines(lines: DataFrame, source: str = "log_line") -> DataFrame:
    """Add ``line``, the source stripped of surrounding whitespace; drop empty ones."""
    stripped = lines.withColumn("line", text.strip_whitespace(F.col(source)))
    return stripped.where(F.col("line") != F.lit(""))


def parse_logs(lines: DataFrame, source: str = "log_line") -> DataFrame:
    """Add the six header fields, each found independently; never drops a row."""
    line = F.col(source)
    return lines.withColumns({name: logline.header_field(line, name) for name in logline.HEADER_PATTERNS})


def parse_logs_loose(lines: DataFrame, source: str = "log_line") -> DataFrame:
    """Keep lines matching the bulk loader's grammar and add its five fields.

    A file read in text mode hands over each line without its CR, so one
    trailing CR is removed before matching; nothing else is trimmed.
    """
    line = text.drop_one_trailing_cr(F.col(source))
    staged = lines.withColumn("_loose_line", line)
    matched = staged.where(logline.loose_match(F.col("_loose_line")))
    return matched.select("*", *logline.loose_fields(F.col("_loose_line"))).drop("_loose_line")


def parse_access_lines(lines: DataFrame, source: str = "log_line") -> DataFrame:
    """Add the typed Common Log Format fields and ``parsed`` (whether the line parses)."""
    line = F.col(source)
    staged = lines.withColumns(
        {
            "_ok": line.rlike(acc.ACCESS_PATTERN),
            "_time": acc.access_group(line, "time"),
            "_request": acc.access_group(line, "request"),
        }
    )
    event_ts = acc.access_event_ts(F.col("_time"))
    typed = staged.select(
        "*",
        F.when(F.col("_ok"), acc.access_group(line, "host")).alias("host"),
        F.when(F.col("_ok"), event_ts).alias("event_ts"),
        *[F.when(F.col("_ok"), c).alias(c_name) for c, c_name in
          zip(acc.request_parts(F.col("_request")), ["method", "path", "protocol"])],
        F.when(F.col("_ok"), acc.access_group(line, "status").cast("int")).alias("status"),
        F.when(F.col("_ok"), acc.size_bytes(acc.access_group(line, "size"))).alias("bytes"),
    )
    typed = typed.withColumn("parsed", F.col("_ok") & F.col("event_ts").isNotNull())
    return typed.drop("_ok", "_time", "_request")


def parse_access_logs(lines: DataFrame, source: str = "log_line") -> DataFrame:
    """Typed request rows of the lines that parse; others are dropped."""
    return parse_access_lines(lines, source).where(F.col("parsed")).drop("parsed")
