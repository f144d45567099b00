"""Groups of near copies: documents whose five-word sequences mostly agree.

Two documents link when their sets of five-word sequences have a Jaccard
similarity of 0.8 or more; groups are what links connect. The search is exact:

* All sequences have one common order, rare ones first. Linked documents must
  share sequences early in that order, so only a prefix of each set is looked
  up. A document whose prefix holds frequent sequences takes a longer prefix,
  and then more of it must agree before a pair is verified.
* Documents with equal sets are one node from the start. Next, each node is
  compared with the most central node it shares prefix entries with. In large
  groups that settles nearly everything; only pairs that are not connected yet
  are searched further, so no group is expanded into all its pairs.
* Before a pair is formed, sizes and a parity bitmap of both sets bound their
  overlap from above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.common import documents, written
from logsieve.llm.components import connected, open_pairs
from logsieve.llm.shingles import shingle_sets

SIMILAR_PERCENT = 80
MORE_MATCHES = 8
VERIFY_COST = 4
FREQUENT_PER_TASK = 1 << 15
FREQUENT_TOTAL = 1 << 16
COUNTED_AT_ONCE = 1 << 22
HEAD = 4
BITMAP_WORDS = 8


def frequent_sequences(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent sequences of the corpus (sorted hashes) and their counts.

    Every task counts all its sequences and reports the most frequent ones, so
    the summary has a fixed size. It only sets the common order: what it misses
    costs time, not links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, pending, size = pd.Series(dtype="int64"), [], 0

        def fold() -> pd.Series:
            found, times = np.unique(np.concatenate([*pending, np.empty(0, np.uint64)]), return_counts=True)
            often = times > 2
            total = kept.add(pd.Series(times[often], found[often].view(np.int64)), fill_value=0).astype("int64")
            return total.nlargest(FREQUENT_PER_TASK)

        for batch in batches:
            for found in shingle_sets(batch.column("text").to_pylist()):
                pending.append(found)
                size += len(found)
                if size > COUNTED_AT_ONCE:
                    kept, pending, size = fold(), [], 0
        kept = fold()
        yield pa.RecordBatch.from_arrays([pa.array(kept.index, pa.int64()), pa.array(kept.to_numpy())], ["token", "n"])

    found = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "token").limit(FREQUENT_TOTAL).toPandas()
    tokens = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], top["n"].to_numpy(np.int64)[order]


def least_matches(n):
    """Entries that must agree at least, for a set of ``n`` (a number or column)."""
    return n // 20 + 1 if isinstance(n, int) else F.floor(n / 20) + 1


def ordered_prefix(found: np.ndarray, frequent: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, int]:
    """A set's prefix in the common order, and how many entries of it must agree.

    With a prefix ``m - 1`` longer than the shortest sound one, ``m`` entries
    agree in any linked pair. ``m`` is at least ``least_matches`` and chosen by
    the estimated cost: entries looked up, plus pairs to verify.
    """
    n, weight = len(found), np.zeros(len(found), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
        weight = np.where(frequent[at] == found, times[at], 0)
        if weight.any():
            order = np.argsort(weight, kind="stable")
            found, weight = found[order], weight[order]
    shortest = n - -(-SIMILAR_PERCENT * n // 100)
    first = least_matches(n)
    matches = np.arange(first, min(first + MORE_MATCHES, n - shortest) + 1)
    met = np.cumsum(weight)[shortest + matches - 1]
    best = int((shortest + matches + met + VERIFY_COST * met / matches).argmin()) + first
    return found[: shortest + best], best


def parity_bitmap(found: np.ndarray) -> np.ndarray:
    """Each entry flips one bit, so two bitmaps differ in at most as many bits as
    the sets differ in entries."""
    flips = np.bincount((found >> np.uint64(20)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``node`` (a hash of the whole set; null for an
    empty one), ``n`` (its size), ``needed``, ``prefix`` and ``bitmap``."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_sequences(docs))
    fields = "doc_id long, text_hash long, node long, n long, needed int, prefix array<long>, bitmap array<long>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column("text").to_pylist()):
                if len(found):
                    prefix, needed = ordered_prefix(found, *frequent.value)
                    rows.append((set_hash(found), len(found), needed, prefix.view(np.int64), parity_bitmap(found)))
                else:
                    rows.append((None, 0, 0, None, None))
            nodes, sizes, needed, prefixes, bitmaps = zip(*rows, strict=True) if rows else ((),) * 5
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(needed, pa.int32()),
                    pa.array(prefixes, longs),
                    pa.array(bitmaps, longs),
                ],
                ["doc_id", "text_hash", "node", "n", "needed", "prefix", "bitmap"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(describe, fields)


def set_hash(found: np.ndarray) -> int:
    """A 64-bit hash of a sorted set."""
    import xxhash

    return xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63


def node_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``members`` (the whole set) of the ``wanted`` nodes, read from one document each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text").to_pylist()))
            rows = [(n, s.tobytes()) for n, s in zip(batch.column("node").to_pylist(), sets, strict=True)]
            nodes, members = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(members, pa.binary())], ["node", "members"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_hash"] == wanted["text_hash"])
    return texts.join(wanted, same).select("node", "text").mapInArrow(read, "node long, members binary")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            n = (len(x) + len(y)) // 8
            merged = np.sort(np.concatenate([np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")]), kind="stable")
            common = int((merged[1:] == merged[:-1]).sum())
            out.append(100 * common >= SIMILAR_PERCENT * (n - common))
        return pd.Series(out, dtype=bool)

    left, right = (sets.select(F.col("node").alias(k), F.col("members").alias(f"{k}_set")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("a_set", "b_set")).select("a", "b").distinct()


def _may_link(a: str, b: str) -> Column:
    """False only where sizes or bitmaps rule a link out."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum(F.bit_count(F.col(f"{a}.bitmap")[k].bitwiseXOR(F.col(f"{b}.bitmap")[k])) for k in range(BITMAP_WORDS))
    unlike = (100 - SIMILAR_PERCENT) * (n + m)
    return (100 * F.least(n, m) >= SIMILAR_PERCENT * F.greatest(n, m)) & ((100 + SIMILAR_PERCENT) * differ <= unlike)


def link_sets(docs: DataFrame, described: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the nodes of ``described`` that have a link."""
    nodes = described.where("node is not null").dropDuplicates(["node"])
    # Prefix entries that several nodes have.
    entry = Window.partitionBy("token")
    entries = nodes.select("node", F.explode("prefix").alias("token")).withColumn("k", F.count("*").over(entry))
    shared = written(entries.where("k > 1").drop("k"), "shared-entries")

    met = shared.groupBy("node").agg(F.count("*").alias("met"))
    # A linked set is at least 0.8 times as large, and asks for its own least matches.
    enough = F.col("met") >= least_matches(F.ceil(F.col("n") * SIMILAR_PERCENT / 100))
    known = nodes.join(met, "node").where(enough).select(
        "node", "n", "needed", "bitmap", "doc_id", "text_hash", F.slice("prefix", 1, HEAD).alias("head"), "prefix",
        (F.col("met") / F.size("prefix")).alias("share"),
    )
    known = written(known, "nodes")
    shared = written(shared.join(known.select("node"), "node", "left_semi"), "shared-entries")
    sets = written(node_sets(docs, known.select("node", "doc_id", "text_hash")), "sets")

    # One comparison per node: with the most central node it shares entries with.
    central = shared.join(known.select("node", "share"), "node").groupBy("token").agg(
        F.max_by("node", F.struct("share", "node")).alias("hub")
    )
    hubs = shared.join(central, "token").where("node != hub").groupBy("node", "hub").agg(F.count("*").alias("k"))
    nearest = hubs.groupBy("node").agg(F.max_by("hub", F.struct("k", "hub")).alias("b")).withColumnRenamed("node", "a")
    first = written(verified(nearest, sets), "hub-links")
    groups = connected(first)

    common = F.array_intersect("x.head", "y.head")
    # A pair that agrees early is formed once, at its first common entry.
    early = (F.size(common) == 0) | (F.get(common, F.lit(0)) == F.col("x.token"))
    pairs = open_pairs(shared, groups, known.select("node", "n", "bitmap", "head"), _may_link("x", "y") & early)
    left, right = (
        known.select(F.col("node").alias(k), F.col("prefix").alias(f"{k}_prefix"), F.col("needed").alias(f"{k}_needed"))
        for k in "ab"
    )
    agree = F.size(F.array_intersect("a_prefix", "b_prefix")) >= F.least("a_needed", "b_needed")
    candidates = pairs.join(left, "a").join(right, "b").where(agree).select("a", "b")
    return connected(first.unionByName(verified(candidates, sets)))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``node``, ``n_shingles`` and ``component_id`` (the
    smallest ``doc_id`` that links reach) of every document.

    Documents without words have no shingles and stand alone, as do null texts.
    Repeated rows stay and are in one group; null ids take part but never name a
    group that has other ids. Other columns are ignored.
    """
    described = written(document_sets(docs), "document-sets")
    groups = link_sets(docs, described)
    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    nodes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = nodes.join(names, "component").select("node", "component", "component_id")
    return described.join(named, "node", "left").select(
        "doc_id", "text_hash", "node", F.col("n").alias("n_shingles"), "component",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one of smallest ``doc_id``.
    Documents without words or text all stay, and so do all columns. Of repeated
    rows with the same id and text one stays; an empty table stays empty."""
    rows = written(near_copy_groups(docs), "groups").where("component is not null")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    best = rows.groupBy("component").agg(F.min(order).alias("best"), F.count("*").alias("k")).where("k > 1")
    copies = rows.join(best, "component").select("doc_id", "text_hash", (order == F.col("best")).alias("first"))
    copies = copies.groupBy("doc_id", "text_hash").agg(F.max("first").alias("first"), F.count("*").alias("k"))
    # The row travels as one column, so that no name of its columns can clash.
    whole = docs.select(F.struct(*docs.columns).alias("row"))
    key = F.col("row.doc_id").cast("long").eqNullSafe(copies["doc_id"]) & (F.xxhash64("row.text") == copies["text_hash"])
    marked = whole.join(copies, key, "left").where(F.coalesce("first", F.lit(True)))
    once = marked.where(F.coalesce("k", F.lit(1)) == 1)
    again = marked.where("k > 1").dropDuplicates(["doc_id", "text_hash"])
    return once.unionByName(again).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document of the corpus belongs to."""
    return near_copy_groups(documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")
