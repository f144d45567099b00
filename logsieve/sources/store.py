"""Stores written by the jobs: snapshot tables and the keyed history store.

Both stores only ever add folders. Every write of a version or batch goes to
a new attempt folder; Spark's job commit writes ``_SUCCESS`` into it when it
is whole, and readers use the first complete attempt of each version or
batch. A replayed micro-batch whose attempt is already complete is skipped,
and an attempt cut short by a failure is never read, so readers see a whole
old version or a whole new one, never a mix, and nothing is deleted.

``SnapshotTable`` publishes a table as numbered versions
(``<root>/snapshot-<n>-<attempt>``).

``KeyedStore`` appends micro-batches to a Parquet table laid out as
``<root>/ingest=<batch>/attempt=<id>/<date>=<d>``; rows whose key is already
stored by another batch can be dropped first (:meth:`KeyedStore.unseen`). Its
manifest lists the folders in use. Small files are merged day by day into
``<root>/merged/part=<id>/<date>=<d>``; one change of the manifest then puts the
merged folders in the place of the old ones, which no reader opens or lists again.
"""

from __future__ import annotations

import functools
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.schema import HISTORY_SCHEMA
from logsieve.sources import fs
from logsieve.sources.manifest import Manifest

_PREFIX = "snapshot-"
# Merged files have about this size; folders below it are merged again when more arrives.
FILE_BYTES = 128 << 20
# Batches touching more topic partitions than this look up stored keys by a
# join with their offset ranges instead of a pushed-down OR predicate.
_MAX_RANGE_PREDICATES = 512
# Messages of a batch that one task de-duplicates, about 150 MB.
_TASK_MESSAGES = 500_000


_MARKS_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("max_offset", T.LongType()),
])


def _attempt_id() -> str:
    """A fresh attempt name; the leading letter keeps partition values text."""
    return "a" + uuid.uuid4().hex[:16]


def _complete(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/_SUCCESS")


class SnapshotTable:
    """A small table published as numbered, complete versions (see the module notes)."""
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _complete_versions(self) -> dict[int, str]:
        """Version number -> path of its first complete attempt."""
        out: dict[int, str] = {}
        for name in sorted(fs.list_dirs(self.spark, self.root)):
            if not name.startswith(_PREFIX):
                continue
            version = int(name[len(_PREFIX):].split("-")[0])
            path = f"{self.root}/{name}"
            if version not in out and _complete(self.spark, path):
                out[version] = path
        return out

    def _attempt(self, version: int) -> str | None:
        """Path of the first complete attempt of one version, found directly."""
        done = fs.glob_dirs(self.spark, f"{self.root}/{_PREFIX}{version:012d}-*/_SUCCESS")
        return done[0].rsplit("/", 1)[0] if done else None

    def versions(self) -> list[int]:
        return sorted(self._complete_versions())

    def latest(self, before: int | None = None) -> int | None:
        if before is not None and before > 0 and self._attempt(before - 1) is not None:
            return before - 1
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or newest complete version; None when there is none."""
        if version is None:
            version = self.latest()
        path = None if version is None else self._attempt(version)
        if path is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def read_or_empty(self, version: int | None = None) -> DataFrame:
        df = self.read(version)
        return self.empty() if df is None else df

    def read_before(self, version: int) -> DataFrame | None:
        """The newest complete version older than ``version`` (None when there is none).

        A micro-batch builds on this, so replaying batch ``n`` rebuilds
        version ``n`` from the same input.
        """
        previous = self.latest(before=version)
        return None if previous is None else self.read(previous)

    def empty(self) -> DataFrame:
        if self.schema is None:
            raise ValueError(f"no snapshot under {self.root}")
        return self.spark.createDataFrame([], self.schema)

    def publish(self, df: DataFrame, version: int, partitions: int | None = 1) -> bool:
        """Write ``version`` unless a complete attempt of it exists; True if written."""
        if self._attempt(version) is not None:
            return False
        out = df.coalesce(partitions) if partitions else df
        out.write.parquet(f"{self.root}/{_PREFIX}{version:012d}-{_attempt_id()}")
        return True


class KeyedStore:
    """An append-only table keyed by ``keys`` (a topic message by default).

    With a ``schema`` (the data columns), every read returns exactly these
    columns and those added since (:meth:`widen`), NULL where a batch lacks
    them, and no file footer is read to find out which columns exist.
    """

    def __init__(self, spark: SparkSession, root: str, date_col: str | None = "log_date",
                 keys: list[str] | None = None, schema: T.StructType | None = None):
        self.spark, self.root, self.date_col = spark, root.rstrip("/"), date_col
        self.schema = schema
        self.keys = keys or ["topic_partition", "msg_offset"]
        self.manifest = Manifest(spark, self.root)
        # Highest stored offset per topic partition, one version per batch.
        self.marks = SnapshotTable(spark, f"{self.root}/_marks", _MARKS_SCHEMA)

    def exists(self) -> bool:
        """Whether the store holds any rows."""
        return bool(self.manifest.read()[1])

    def _parts(self, merge_schema: bool, folders: Iterable[str] | None = None) -> list[DataFrame]:
        """The live ``folders`` (all by default): batches as written, and merged ones."""
        live = sorted(self.manifest.read()[1] if folders is None else folders)
        parts = []
        for base, column, own in ((f"{self.root}/merged", "part", True), (self.root, "attempt", False)):
            paths = [f"{self.root}/{p}" for p in live if p.startswith("merged/") == own]
            if paths:
                parts.append(self._reader(merge_schema, column).option("basePath", base).parquet(*paths))
        return parts

    def read(self, merge_schema: bool = True, folders: Iterable[str] | None = None) -> DataFrame | None:
        """All stored rows, or those of some live ``folders``; None if there are none.

        ``merge_schema`` merges batches of different shapes (streamed messages and
        bulk-loaded file lines) by column name. It reads every file footer; a store
        known to hold one shape can turn it off, and one with a fixed schema never
        needs it.
        """
        parts = [part.drop("attempt", "part") for part in self._parts(merge_schema, folders)]
        return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None

    def _reader(self, merge_schema: bool, *folders: str) -> DataFrameReader:
        """A reader of the fixed schema, with the columns in folder names, or of what the files hold."""
        if self.schema is None:
            return self.spark.read.option("mergeSchema", str(merge_schema).lower())
        fields = [*self.schema.fields, *self._added_columns(), *(T.StructField(name, T.StringType()) for name in ("ingest", *folders))]
        if self.date_col:
            fields.append(T.StructField(self.date_col, T.DateType()))
        return self.spark.read.schema(T.StructType(fields))

    def widen(self, columns: T.StructType) -> None:
        """Add data columns for everyone who uses the store.

        What is stored is not rewritten: rows without the columns have NULL there.
        Columns come before the first batch that has them, so that merging and
        rewriting keep them. A column that exists with another type is an error.
        """
        if self.schema is None:
            return
        own = {field.name: field.dataType.simpleString() for field in self.schema.fields}
        for field in columns.fields:
            path, kind = f"{self.root}/_columns/{field.name}", field.dataType.simpleString()
            if field.name not in own:
                fs.create_text(self.spark, path, kind)
            found = own.get(field.name) or fs.read_text(self.spark, path)
            if found != kind:
                raise ValueError(f"column {field.name} is {found} in this store, not {kind}")

    def _added_columns(self) -> list[T.StructField]:
        names = sorted(n for n in fs.list_names(self.spark, f"{self.root}/_columns") if not n.startswith((".", "_")))
        kinds = [fs.read_text(self.spark, f"{self.root}/_columns/{name}") for name in names]
        return [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in zip(names, kinds)]

    def file_report(self) -> DataFrame:
        """``records``, ``files`` and ``bytes`` of each date, from the files that readers use."""
        if not self.date_col:
            raise ValueError("the store has no dates")
        columns = [F.col(self.date_col).cast("date").alias(self.date_col), "_metadata.file_path", "_metadata.file_size"]
        parts = [part.select(*columns) for part in self._parts(merge_schema=False)]
        if not parts:
            return self.spark.createDataFrame([], f"{self.date_col} date, records long, files long, bytes long")
        files = functools.reduce(DataFrame.unionByName, parts).groupBy(self.date_col, "file_path", "file_size").agg(F.count("*").alias("n"))
        return files.groupBy(self.date_col).agg(F.sum("n").alias("records"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))

    def compact(self, name: str = "merged") -> bool:
        """Merge each date's small files; True if there were any.

        Dates whose files are few and large are left as they are, so a run rewrites
        only what has arrived since the last one, and at most one file's worth of
        older rows a date. Readers see the old files until all dates are merged,
        then the new ones. Writers may go on meanwhile. A run that stops halfway
        changes nothing, and another run that merged the same files first wins.
        Replaced files stay until an operator removes them.
        """
        small: dict[str, list[tuple[str, int, int]]] = {}
        for folder, (files, size) in self.manifest.read()[1].items():
            if size < FILE_BYTES:
                day = folder.rsplit("/", 1)[1] if self.date_col else ""
                small.setdefault(day, []).append((folder, files, size))
        chosen = [found for found in small.values() if sum(files for _, files, _ in found) > 1]
        old = [folder for found in chosen for folder, _, _ in found]
        rows = self.read(folders=old)
        if rows is None:
            return False
        # A date with more than one file's worth of rows is dealt to several tasks.
        most = -(-max(sum(size for _, _, size in found) for found in chosen) // FILE_BYTES)
        share = [F.lit(0)]
        if most > 1:
            days = {found[0][0].rsplit("=", 1)[1]: -(-sum(size for _, _, size in found) // FILE_BYTES) for found in chosen}
            several = [F.lit(x) for day, n in days.items() if n > 1 for x in (day, n)]
            day = F.coalesce(F.col(self.date_col).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")) if self.date_col else F.lit(next(iter(days)))
            parts = F.coalesce(F.try_element_at(F.create_map(*several), day), F.lit(1))
            share = [F.pmod(F.xxhash64(*(k for k in self.keys if k in rows.columns)), parts)]
        tasks = 1 + 2 * sum(size for found in chosen for _, _, size in found) // FILE_BYTES
        return self._replace(rows.repartition(tasks, *([self.date_col] if self.date_col else []), *share), old, name)

    def rewrite(self, change: Callable[[DataFrame], DataFrame], name: str = "rewritten") -> bool:
        """Put ``change`` of all rows in the place of the rows, in one step.

        False, with nothing changed, if other files were replaced meanwhile. Batches
        that arrive meanwhile stay as they are. An empty store stays empty.
        """
        old = list(self.manifest.read()[1])
        rows = self.read(folders=old)
        if rows is None:
            return False
        changed = change(rows)
        return self._replace(changed.hint("rebalance", self.date_col) if self.date_col else changed, old, name)

    def _replace(self, rows: DataFrame, old: list[str], name: str) -> bool:
        # A replayed batch must find that it was stored, although its folder is not live any more.
        for batch in {folder.split("/")[0] for folder in old if not folder.startswith("merged/")}:
            fs.create_text(self.spark, f"{self.root}/{batch}/_LISTED", "")
        folder = f"merged/part={name}-{_attempt_id()}"
        self._write(rows, folder)
        return self.manifest.commit(self._sizes(folder), old)

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Sorting inside each task keeps one open file per task and makes
        # the key columns' Parquet statistics selective.
        sort_cols = [c for c in [self.date_col, *self.keys] if c and c in rows.columns]
        writer = rows.sortWithinPartitions(*sort_cols).write
        (writer.partitionBy(self.date_col) if self.date_col else writer).parquet(f"{self.root}/{folder}")

    def _sizes(self, folder: str) -> dict[str, list[int]]:
        """The folders with data that one write left: one for each date, if the store has dates."""
        found = [folder]
        if self.date_col:
            found = [f"{folder}/{day}" for day in fs.list_dirs(self.spark, f"{self.root}/{folder}") if not day.startswith(("_", "."))]
        sizes = {f: fs.data_size(self.spark, f"{self.root}/{f}") for f in found}
        return {f: size for f, size in sizes.items() if size[0]}

    def unseen(self, batch: DataFrame, ingest: str, batch_id: int | None = None) -> DataFrame:
        """Rows of ``batch`` whose key no other ingest has stored, one per key.

        Offsets only grow within a topic partition, so each partition's
        highest stored offset (kept per batch in a small table) settles most
        batches without reading the store: when every partition's offsets in
        the batch lie above its mark, nothing can be a repeat. Otherwise
        stored keys are looked up only inside the overlapping partitions'
        offset ranges; that predicate reaches the Parquet scan, so files of
        older offsets are skipped by their statistics.
        """
        if self.keys != ["topic_partition", "msg_offset"]:
            raise ValueError("key look-up by offset ranges needs topic message keys")
        # Offset ranges per topic partition (copies do not change them); a
        # small table, cached until the batch's marks are recorded.
        ranges = batch.groupBy("topic_partition").agg(
            F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"), F.count(F.lit(1)).alias("messages")
        ).persist()
        self._pending_marks = (batch_id, ranges)
        # Dealt by key before copies are dropped: else each reading task would sort
        # all it reads, which for a large file is the whole batch.
        messages = ranges.agg(F.sum("messages")).first()[0] or 0
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-messages // _TASK_MESSAGES))
        batch = batch.repartition(tasks, *self.keys).dropDuplicates(self.keys)
        # One row per topic partition present in the batch; fetched only up to the cap.
        bounds = ranges.limit(_MAX_RANGE_PREDICATES + 1).collect()
        if not bounds:
            return batch
        if batch_id is not None and self._marks_cover_store(batch_id, ingest):
            marks = self.marks.read_before(batch_id)
            if marks is None:
                return batch
            if len(bounds) <= _MAX_RANGE_PREDICATES:
                present = [r["topic_partition"] for r in bounds]
                rows = marks.where(F.col("topic_partition").isin(present)).collect()
                high = {r["topic_partition"]: r["max_offset"] for r in rows}
                overlapping = any(
                    r["topic_partition"] in high and r["lo"] <= high[r["topic_partition"]] for r in bounds
                )
            else:
                hits = ranges.join(marks, "topic_partition").where(F.col("lo") <= F.col("max_offset"))
                overlapping = bool(hits.limit(1).count())
            if not overlapping:
                return batch
        stored = self.read()
        if stored is None:
            return batch
        others = stored.where(F.col("ingest") != F.lit(ingest)).select(*self.keys)
        if len(bounds) <= _MAX_RANGE_PREDICATES:
            cond: Column = F.lit(False)
            for row in bounds:
                cond = cond | (
                    (F.col("topic_partition") == F.lit(row["topic_partition"]))
                    & F.col("msg_offset").between(F.lit(row["lo"]), F.lit(row["hi"]))
                )
            seen = others.where(cond)
        else:
            seen = others.join(ranges, "topic_partition").where(
                F.col("msg_offset").between(F.col("lo"), F.col("hi"))
            ).select(*self.keys)
        return batch.join(seen, self.keys, "left_anti")

    def _marks_cover_store(self, batch_id: int, ingest: str) -> bool:
        """True when the marks account for every stored message: the previous
        batch recorded its marks (each batch records them after storing, and
        a store has one streaming writer), or nothing is stored yet."""
        if batch_id > 0:
            return self.marks._attempt(batch_id - 1) is not None
        return all(folder.startswith(f"ingest={ingest}/") for folder in self.manifest.read()[1])

    def record_marks(self) -> None:
        """After the batch is stored, publish the marks including its offsets."""
        batch_id, ranges = getattr(self, "_pending_marks", (None, None))
        if batch_id is None:
            return
        highs = ranges.select("topic_partition", F.col("hi").alias("max_offset"))
        previous = self.marks.read_before(batch_id)
        merged = highs if previous is None else previous.unionByName(highs)
        merged = merged.groupBy("topic_partition").agg(F.max("max_offset").alias("max_offset"))
        self.marks.publish(merged, batch_id)
        ranges.unpersist()
        self._pending_marks = (None, None)

    def write_batch(self, rows: DataFrame, ingest: str) -> bool:
        """Store this ingest's rows unless they are stored already; True if stored now."""
        done = fs.glob_dirs(self.spark, f"{self.root}/ingest={ingest}/attempt=*/_SUCCESS")
        if done:
            # An earlier run wrote the rows; it may have stopped before listing them. The order matters:
            # a batch that is replaced meanwhile is marked before it leaves the manifest.
            folder = f"ingest={ingest}/{done[0].rsplit('/', 2)[1]}"
            live = self.manifest.read()[1]
            if any(f.startswith(folder) for f in live) or fs.exists(self.spark, f"{self.root}/ingest={ingest}/_LISTED"):
                return False
        else:
            folder = f"ingest={ingest}/attempt={_attempt_id()}"
            # Rebalance by date: adaptive execution merges small dates into
            # one task and splits a busy date over several, so each batch
            # writes few files per date without one task holding a hot day.
            self._write(rows.hint("rebalance", self.date_col) if self.date_col else rows, folder)
        sizes = self._sizes(folder)
        if sizes:
            self.manifest.commit(sizes)
        return not done or bool(sizes)


def history_store(spark: SparkSession, root: str, keys: list[str] | None = None) -> KeyedStore:
    """The log history under ``root``, the same table for every writer and reader:
    the topic stream, landed files and bulk loads."""
    return KeyedStore(spark, root, keys=keys, schema=HISTORY_SCHEMA)


def with_storage_id(rows: DataFrame, ingest: str, order: list) -> DataFrame:
    """Add ``doc_id``: text that sorts in storage order, whoever writes.

    It starts with the time of the write in microseconds, then has the ingest and
    ``order`` (columns rendered at fixed width so text order is value order).
    """
    parts = [F.lit(f"{time.time_ns() // 1000:017d}"), F.lit(ingest)]
    for col in order:
        if isinstance(col, str):
            parts.append(F.col(col))
        else:
            parts.append(col)
    return rows.withColumn("doc_id", F.concat_ws("/", *parts))


def fixed_width(col, width: int = 20):
    """A non-negative integer column as zero-padded text."""
    return F.lpad(col.cast("string"), width, "0")


def batch_ingest(run: str, batch_id: int) -> str:
    """The ingest value of a micro-batch; stable across replays of that batch."""
    return f"{run}-{batch_id:012d}"


class FormatSink:
    """Appends each batch to any Spark data source (a document store's
    connector, JDBC, ...), given its format name and options.

    Such targets have no attempt folders, so a replayed micro-batch may be
    appended twice (at-least-once); the Parquet stores above are the
    exactly-once record.
    """

    def __init__(self, fmt: str, **options: str):
        self.fmt, self.options = fmt, options

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        rows.write.format(self.fmt).options(**self.options).mode("append").save()
