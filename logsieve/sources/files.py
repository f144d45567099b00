"""Log files as line tables, batch and streaming.

Spark's text source yields lines but no line numbers. Numbers are restored
exactly and without moving a whole file into one task: within one file
split, lines arrive in order and ``monotonically_increasing_id`` (taken right
above the scan) rises by one per line; per-split line counts, summed over the
earlier splits of the same file, give each split's first line number.
Lines are split on LF only, so a CR stays part of its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.sources import fs

LINE_SEPARATOR = "\n"


def _text_reader(reader, glob: str | None):
    reader = reader.format("text").option("lineSep", LINE_SEPARATOR).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def raw_lines(df: DataFrame) -> DataFrame:
    """Lines of a text scan with their file and split position."""
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("log_line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """(file_path, line_no, log_line) from raw lines of a text scan.

    Must be applied to a batch DataFrame whose rows still come straight from
    the scan (no shuffle in between).
    """
    with_id = raw.withColumn("_row", F.monotonically_increasing_id())
    splits = with_id.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = with_id.join(splits, ["file_path", "_block"])
    line_no = F.col("_before") + (F.col("_row") - F.col("_first_row")) + 1
    return numbered.select("file_path", line_no.cast("long").alias("line_no"), "log_line")


def read_log_files(spark: SparkSession, paths: list[str] | str, glob: str | None = None) -> DataFrame:
    """Batch: every line of the given files or folders, with exact line numbers.

    A path that does not exist is an error.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    fs.require(spark, paths)
    df = _text_reader(spark.read, glob).load(paths)
    return number_lines(raw_lines(df))


def stream_log_files(spark: SparkSession, folder: str, glob: str | None = "*.log",
                     max_files_per_trigger: int | None = None, clean_source: str | None = None) -> DataFrame:
    """Streaming: raw lines of files as they land in ``folder`` (each file once).

    Files are matched by name with ``glob``. Number the lines of each
    micro-batch with :func:`number_lines` inside ``foreachBatch``.
    ``clean_source`` ("archive" or "delete") removes taken files only when
    asked for.
    """
    reader = _text_reader(spark.readStream, glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
    return raw_lines(reader.load(folder))


def relative_paths(lines: DataFrame, root: str | None) -> DataFrame:
    """Report file paths below ``root`` as absolute paths from that root."""
    if not root:
        return lines
    prefix = root.rstrip("/")
    path = F.regexp_replace(F.col("file_path"), r"^file:(//)?", "")
    bare_prefix = prefix.removeprefix("file://").removeprefix("file:")
    rel = F.when(path.startswith(bare_prefix), F.substring(path, len(bare_prefix) + 1, 1 << 30)).otherwise(path)
    return lines.withColumn("file_path", rel)
