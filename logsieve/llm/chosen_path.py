"""Near copies of documents, found by branching them along chosen minwise tokens.

Two documents link when their sets of two-word sequences have a Jaccard
similarity of 0.8 or more. The search is a chosen-path set similarity join:

* A tree picks two minwise tokens of every document; each leads to the branch of
  the documents that picked the same one, which branches in two again by other
  tokens. Documents agree in a minwise token as often as their sets do, so similar
  ones share a branch with 92% or more, and others hardly ever.
* A small branch is compared exhaustively. A large one branches again, until its
  documents have been told apart. What is left at the greatest depth is compared,
  too.
* Several independent trees repeat this, so that hardly any link is missed.

Documents with equal sets are one node. Each node is first compared with the most
central ones it shares branches with, and with some others of large branches.
Large groups of copies are connected then, and count in a branch only with the
documents that are still apart.
Candidates whose minwise tokens agree often enough are confirmed on their whole sets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import documents, written
from logsieve.llm.components import connected, open_pairs
from logsieve.llm.near_copies import BITMAP_WORDS, SIMILAR_PERCENT, parity_bitmap, set_hash, verified
from logsieve.llm.shingles import BLOCK_BYTES, mix, word_hashes

TREES = 5
BRANCHES = 2
#: Tokens on the shortest and on the longest path.
FIRST_DEPTH = 2
DEPTH = 4
#: A branch is small if at most so many documents lie outside its largest group.
SMALL = 16
#: Documents that each one is compared with before groups are known.
NEAREST = 4
#: Of all 40 minwise tokens, linked documents agree in 32 on average, and in fewer than this once in 30 million pairs.
LEAST_AGREED = 17

_draw = np.random.default_rng(13)
_FLIPS, _FACTORS = _draw.integers(1, 2**63, (2, TREES * DEPTH * BRANCHES), dtype=np.uint64)
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def two_word_sets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Each text's distinct two-word sequences as sorted hashes, and its minwise
    tokens. A single word is a sequence; without words there are no tokens."""
    block: list[bytes] = []
    size = 0
    for k, text in enumerate(texts):
        block.append((text or "").encode())
        size += len(block[-1])
        if size < BLOCK_BYTES and k + 1 < len(texts):
            continue
        words, at = word_hashes(block)
        pairs = mix(words[:-1] * _NEXT + words[1:])
        sets = [np.unique(pairs[a : b - 1]) if b - a > 1 else words[a:b] for a, b in zip(at, at[1:])]
        filled = [found for found in sets if len(found)]
        if filled:
            tokens, starts = np.concatenate(filled), np.cumsum([0, *map(len, filled[:-1])])
            least = [np.minimum.reduceat((tokens ^ a) * (b | np.uint64(1)), starts) for a, b in zip(_FLIPS, _FACTORS, strict=True)]
            rows = iter(np.array(least).T)
        for found in sets:
            yield found, next(rows) if len(found) else None
        block, size = [], 0


def described_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``node`` (a hash of the whole set; null for an
    empty one), ``n`` (its size), ``tokens`` (minwise ones) and ``bitmap``."""
    longs = pa.list_(pa.int64())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, tokens, bitmaps = [], [], [], []
            for found, least in two_word_sets(batch.column("text").to_pylist()):
                nodes.append(set_hash(found) if len(found) else None)
                sizes.append(len(found))
                tokens.append(None if least is None else least.view(np.int64))
                bitmaps.append(parity_bitmap(found) if len(found) else None)
            columns = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(tokens, longs), pa.array(bitmaps, longs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *columns], ["doc_id", "text_hash", "node", "n", "tokens", "bitmap"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(describe, "doc_id long, text_hash long, node long, n long, tokens array<long>, bitmap array<long>")


def whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``members`` (the whole set) of the ``wanted`` nodes, read from one document each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [found.tobytes() for found, _ in two_word_sets(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(members, pa.binary())], ["node", "members"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_hash"] == wanted["text_hash"])
    # The wanted documents grow with the corpus, so both sides are dealt by key at every size.
    return texts.join(wanted.hint("merge"), same).select("node", "text").mapInArrow(read, "node long, members binary")


def branches(entries: DataFrame, depth: int) -> DataFrame:
    """``entries`` (``tree``, ``path``, ``node``, ``tokens``) moved on to the branches
    that their tokens lead to at ``depth``."""

    def branch(k: int) -> Column:
        token = F.get("tokens", F.col("tree") * (DEPTH * BRANCHES) + depth * BRANCHES + k)
        return F.xxhash64("tree", "path", F.lit(k), token)

    return entries.select("tree", F.explode(F.array(*map(branch, range(BRANCHES)))).alias("path"), "node", "tokens")


def _may_link() -> Column:
    """False only where sizes or bitmaps rule out a link between the sides ``x`` and ``y``."""
    n, m = F.col("x.n"), F.col("y.n")
    differ = sum(F.bit_count(F.col("x.bitmap")[k].bitwiseXOR(F.col("y.bitmap")[k])) for k in range(BITMAP_WORDS))
    return (100 * F.least(n, m) >= SIMILAR_PERCENT * F.greatest(n, m)) & (
        (100 + SIMILAR_PERCENT) * differ <= (100 - SIMILAR_PERCENT) * (n + m)
    )


def likely(known: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that agree in enough minwise tokens."""
    left, right = (known.select(F.col("node").alias(k), F.col("tokens").alias(f"{k}_tokens")) for k in "ab")
    places = F.sequence(F.lit(0), F.lit(TREES * DEPTH * BRANCHES - 1))
    agreed = F.size(F.filter(places, lambda i: F.get("a_tokens", i) == F.get("b_tokens", i)))
    return written(pairs.join(left, "a").join(right, "b").where(agreed >= LEAST_AGREED).select("a", "b"), "candidates")


def paired_sets(docs: DataFrame, known: DataFrame, pairs: DataFrame, present: DataFrame | None = None) -> DataFrame:
    """The whole sets of the nodes in ``pairs``; those ``present`` are not read again."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if present is not None:
        wanted = wanted.join(present.select("node"), "node", "left_anti")
    wanted = written(known.join(wanted, "node").select("node", "doc_id", "text_hash"), "wanted")
    return written(whole_sets(docs, wanted), "sets")


def first_partners(entries: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that may link: each node with the central ones it shares most branches
    with, and with some others of large branches."""
    random = F.max_by("node", F.xxhash64("path", "node"))
    offered = F.array_compact(F.array(F.max_by("node", F.struct("met", "node")), F.when(F.count("*") > SMALL, random)))
    others = entries.join(known.select("node", "met"), "node").groupBy("path").agg(offered.alias("others"))
    shared = entries.join(others, "path").select("node", F.explode("others").alias("other")).where("node != other")
    # At most two for each of the node's branches.
    ranked = F.sort_array(F.collect_list(F.struct("k", "other")), asc=False)
    nearest = shared.groupBy("node", "other").agg(F.count("*").alias("k")).groupBy("node").agg(F.slice(ranked, 1, NEAREST).alias("nearest"))
    pairs = nearest.select("node", F.explode("nearest.other").alias("other"))
    x, y = (known.select("node", "n", "bitmap").alias(side) for side in "xy")
    met = pairs.join(x, F.col("x.node") == pairs["node"]).join(y, (F.col("y.node") == F.col("other")) & _may_link())
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def linked_sets(docs: DataFrame, described: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the nodes of ``described`` that have a link."""
    nodes = described.where("node is not null").dropDuplicates(["node"])
    paths = nodes.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), F.lit(0).cast("long").alias("path"), "node", "tokens")
    for depth in range(FIRST_DEPTH):
        paths = branches(paths, depth)
    paths = paths.drop("tokens")
    crowds = paths.groupBy("path").agg(F.count("*").alias("crowd")).where("crowd > 1")
    entries = written(paths.join(crowds, "path"), "branches")
    known = written(nodes.join(entries.groupBy("node").agg(F.sum("crowd").alias("met")), "node"), "nodes")

    first = likely(known, first_partners(entries, known))
    sets = paired_sets(docs, known, first)
    links = written(verified(first, sets), "links")
    groups = written(connected(links), "linked-groups")

    small = []
    for depth in range(FIRST_DEPTH, DEPTH + 1):
        placed = entries.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
        sizes = placed.groupBy("path", "group").agg(F.count("*").alias("k"))
        apart = sizes.groupBy("path").agg((F.sum("k") - F.max("k")).alias("apart")).where("apart > 0")
        entries = written(entries.select("tree", "path", "node").join(apart, "path"), "branches")
        ready = entries if depth == DEPTH else entries.where(F.col("apart") <= SMALL)
        small.append(ready.select(F.col("path").alias("token"), "node"))
        if depth < DEPTH:
            crowded = entries.where(F.col("apart") > SMALL).join(known.select("node", "tokens"), "node")
            entries = branches(crowded, depth)
    compared = functools.reduce(DataFrame.unionByName, small)
    # A pair is formed once, at the first of the branches that it shares.
    met = compared.groupBy("node").agg(F.sort_array(F.collect_list("token")).alias("branches"))
    once = F.get(F.array_intersect("x.branches", "y.branches"), F.lit(0)) == F.col("x.token")
    rest = likely(known, open_pairs(compared, groups, known.select("node", "n", "bitmap").join(met, "node"), _may_link() & once))
    sets = sets.unionByName(paired_sets(docs, known, rest, present=sets))
    return connected(links.unionByName(verified(rest, sets)))


def copy_groups(docs: DataFrame) -> DataFrame:
    """The group of near copies that each row of ``docs`` belongs to.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest ``doc_id`` that links reach) and ``kept`` (true for that document).

    Letter case A-Z is ignored. Null texts and texts without words have no
    sequences and stand alone. Repeated rows stay and share a group. Null ids take
    part but never name a group that has other ids. Other columns are ignored.
    """
    described = written(described_sets(docs), "document-sets")
    groups = linked_sets(docs, described)
    least = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    least = least.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = least.groupBy("component").agg(F.min("least").alias("name"))
    named = described.join(least.join(names, "component").select("node", "name"), "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("name"))
    return named.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def kept_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it stays."""
    return copy_groups(documents(spark, tables_dir))
