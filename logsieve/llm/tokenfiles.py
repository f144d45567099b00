"""Token ids as flat binary files for training loaders.

One file set per partition, in ascending ``doc_id`` order:

* ``<name>.bin``: token ids, unsigned 16-bit (32-bit for vocabularies beyond
  65,536 entries), little-endian, without any header;
* ``<name>.idx``: unsigned 64-bit offsets into it, one per document and one for
  the end;
* ``<name>.ids``: the signed 64-bit ``doc_id`` of each document.

A manifest (Parquet) names the file sets that count. A task that is tried again
writes new names, so files of lost attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.config import fresh_dir
from logsieve.llm.common import documents, tokenizer_file, written
from logsieve.llm.hub import library_encoder
from logsieve.sources.fs import qualified

MANIFEST = "part int, name string, n_docs long, n_tokens long"
#: Stands for a null ``doc_id`` in the files.
NO_ID = -(2**63)
READ_DOCUMENTS = 2048


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, wide: bool = False) -> DataFrame:
    """Encode ``docs`` and write them below ``folder``, a path or URI that all
    executors reach; returns the manifest with ``base``, the number of ids in
    all files before.

    A null or empty text is ``end_id`` alone. Repeated rows are all written; a
    null ``doc_id`` comes first. Other columns are ignored.
    """
    width = "<u4" if wide else "<u2"
    folder = qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        encoder, end, at, n_docs = library_encoder(tokenizer, keep_space=True), np.array([end_id], width).tobytes(), 0, 0
        with (
            store.open_output_stream(f"{root}/{name}.bin") as tokens,
            store.open_output_stream(f"{root}/{name}.idx") as offsets,
            store.open_output_stream(f"{root}/{name}.ids") as ids,
        ):
            offsets.write(np.zeros(1, "<u8").tobytes())
            for batch in batches:
                ends = []
                for found in encoder.encode([t or "" for t in batch.column("text").to_pylist()]):
                    tokens.write(np.frombuffer(found, "<u4").astype(width).tobytes() + end)
                    at += len(found) // 4 + 1
                    ends.append(at)
                offsets.write(np.array(ends, "<u8").tobytes())
                ids.write(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs += len(ends)
        if n_docs:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "n_docs": [n_docs], "n_tokens": [at]})

    # Rows of one frequent doc_id may spread over several partitions.
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    manifest = written(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file set
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped where it is local, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


def read_token_files(manifest: DataFrame, folder: str, wide: bool = False) -> DataFrame:
    """Documents of the files in ``manifest``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` as little-endian unsigned
    32-bit integers."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    folder = qualified(manifest.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            path = f"{root}/{row['name']}"
            tokens = _mapped(store, f"{path}.bin", "<u4" if wide else "<u2")
            offsets, doc_ids = _mapped(store, f"{path}.idx", "<u8").astype(np.int64), _mapped(store, f"{path}.ids", "<i8")
            for a in range(0, row["n_docs"], READ_DOCUMENTS):
                ends = offsets[a : a + READ_DOCUMENTS + 1]
                some = np.array(doc_ids[a : a + READ_DOCUMENTS])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(some, mask=some == NO_ID),
                        pa.array(row["base"] + ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.array([tokens[x:y].astype("<u4").tobytes() for x, y in zip(ends, ends[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    # The manifest is tiny, its files are not: each file set is a task of its own.
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, schema)


def binary_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written as token files and read back, as counts and checksums."""
    docs = documents(spark, tables_dir)
    folder = fresh_dir(spark, "token-files")
    manifest = write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
