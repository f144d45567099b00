"""Packing tokenised documents into training sequences of fixed length.

The packing is planned on the counts of piece lengths alone, at most one
number per length, so the plan is as small for a huge corpus as for a small
one and still covers every document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.common import documents, tokenizer_file, written
from logsieve.llm.hub import library_encoder

SEQUENCE_TOKENS = 4096
END_ID = 1


class _Stock:
    """Pieces still to be placed, with an index of the sums that two or three
    available lengths reach."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.index()

    def index(self) -> None:
        n = len(self.left)
        spectrum = np.fft.rfft(self.left > 0, 4 * n)
        self.pair, self.triple = (np.fft.irfft(spectrum**k, 4 * n)[:n] > 0.5 for k in (2, 3))

    def exact_pair(self, total: int) -> tuple[int, ...]:
        if total < 2 or not self.pair[total]:
            return ()
        low = np.arange(1, total // 2 + 1)
        fits = low[(self.left[low] > 0) & (self.left[total - low] > (2 * low == total))]
        return (total - int(fits[0]), int(fits[0])) if len(fits) else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths that add up to ``gap``."""
        if self.left[gap] > 0:
            return (gap,)
        if found := self.exact_pair(gap):
            return found
        if gap < 3 or not self.triple[gap]:
            return ()
        first = np.arange(1, gap - 1)
        for a in first[(self.left[first] > 0) & self.pair[gap - first]][::-1]:
            self.left[a] -= 1
            found = self.exact_pair(gap - int(a))
            self.left[a] += 1
            if found:
                return int(a), *found
        self.triple[gap] = False
        return ()


def plan_packing(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """``(copies, lengths)`` rows that use every piece exactly once.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the last index is the
    sequence length. From the longest piece down, a gap is filled exactly by
    one, two or three available pieces; where none fit exactly, the longest
    piece that fits goes in and the rest of the gap is tried again. Each
    combination is used as often as its scarcest length allows.
    """
    stock = _Stock(counts)
    limit, plan = len(counts) - 1, []
    for longest in range(limit, 0, -1):
        while stock.left[longest] > 0:
            if len(plan) % 16 == 0:  # lengths have run out since
                stock.index()
            lengths, gap = [longest], limit - longest
            stock.left[longest] -= 1
            while gap:
                found = stock.exact(gap)
                if not found:
                    fitting = np.flatnonzero(stock.left[1 : gap + 1])
                    if not len(fitting):
                        break
                    found = (int(fitting[-1]) + 1,)
                for n in found:
                    stock.left[n] -= 1
                    gap -= n
                lengths += found
            need = Counter(lengths)
            more = min(int(stock.left[n]) // k for n, k in need.items())
            for n, k in need.items():
                stock.left[n] -= more * k
            plan.append((1 + more, tuple(lengths)))
    return plan


def slots(plan: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """The plan by piece: pieces ``first``, ``first + 1``, ... of a length go
    to sequences ``sequence``, ``sequence + 1``, ... at ``offset``."""
    rows, used, sequence = [], Counter(), 0
    for copies, lengths in plan:
        offset = 0
        for n in lengths:
            rows.append((n, used[n], sequence, offset))
            used[n] += copies
            offset += n
        sequence += copies
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64").sort_values(
        ["length", "first"], ignore_index=True
    )


def token_pieces(docs: DataFrame, tokenizer: str, limit: int, end_id: int, with_ids: bool) -> DataFrame:
    """The tokens of each document, cut into pieces of at most ``limit``.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    fields += ", ids binary" if with_ids else ""
    names = [f.split()[0] for f in fields.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = library_encoder(tokenizer, keep_space=False), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * limit)):
                    piece = ids[at : at + 4 * limit]
                    n = len(piece) // 4
                    row = (doc_id, k, at // 4, n, zlib.crc32(piece), part, seen[n])
                    rows.append((*row, piece) if with_ids else row)
                    seen[n] += 1
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=arrow)

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    arrow = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in fields.split(", ")])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, fields)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    limit: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into as few sequences of ``limit`` tokens as the
    exact-fill plan finds.

    A document is its token ids and ``end_id``. Only documents longer than a
    sequence are cut. Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its place there), and with ``with_ids`` the
    ids as little-endian unsigned 32-bit integers.

    A null or empty text is the end id alone. Repeated rows are packed as often
    as they occur; a null ``doc_id`` stays null. Other columns are ignored. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer, limit, end_id, with_ids), "token-pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = np.zeros(limit + 1, np.int64)
    for n, k in per_part.groupBy("length").agg(F.sum("n")).collect():  # at most ``limit`` rows
        counts[n] = k
    table = slots(plan_packing(counts))
    plan = spark.sparkContext.broadcast([table[c].to_numpy() for c in table.columns])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        lengths, first, sequence, offset = plan.value
        starts, wanted = pair_order(lengths, first), pair_order(length.to_numpy(), nth.to_numpy())
        at = np.searchsorted(starts, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + nth.to_numpy() - first[at], "offset": offset[at]})

    placed = pieces.join(bases, ["length", "part"]).withColumn("place", place("length", F.col("base") + F.col("nth")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))


def pair_order(length: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """One sortable number for a length (below 2**20) and a piece number."""
    return (length.astype(np.int64) << 43) + nth


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus, packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
