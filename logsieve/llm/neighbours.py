"""Nearest neighbours of vectors through a tiny projected index.

Vectors are projected onto a few random directions drawn from the normal
distribution, which is 2-stable: the squared projected distance of two vectors,
divided by their squared true distance, follows a chi-square distribution. A
kd-tree orders the projected points; a search verifies true distances in the
order of projected distance and stops once the chi-square test says that a
nearer vector would have turned up by now.

The tree's upper part deals the points to cells of a few thousand, each worked
on as a unit; a query first searches its own cell, then only the cells within
reach of what it found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.config import prepare_session
from logsieve.llm.common import written
from logsieve.sources.tables import read_table

DIRECTIONS = 8
CONFIDENCE = 0.98
CELL_ROWS = 4096
LEAF_ROWS = 64
SAMPLE_ROWS = 50_000


def chi_square(x: np.ndarray | float, freedom: int = DIRECTIONS) -> np.ndarray | float:
    """Distribution function for an even number of degrees of freedom."""
    half = np.asarray(x) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def stopping_factor(confidence: float) -> float:
    """Squared projected over squared true distance at which a search stops."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < confidence else (low, middle)
    return high


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, DIRECTIONS))


def split_tree(points: np.ndarray, leaves: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Halve ``points`` along their widest direction until there are ``leaves``
    (a power of two). Returns the leaf of each point and the leaves' boxes."""
    groups = [np.arange(len(points))]
    low, high = [np.full(points.shape[1], -np.inf)], [np.full(points.shape[1], np.inf)]
    while len(groups) < leaves:
        halves, lows, highs = [], [], []
        for rows, a, b in zip(groups, low, high, strict=True):
            part = points[rows]
            axis = int(np.ptp(part, axis=0).argmax()) if len(rows) else 0
            cut = float(np.median(part[:, axis])) if len(rows) else 0.0
            left = part[:, axis] < cut
            below, above = b.copy(), a.copy()
            below[axis], above[axis] = min(cut, b[axis]), max(cut, a[axis])
            halves += [rows[left], rows[~left]]
            lows += [a, above]
            highs += [below, b]
        groups, low, high = halves, lows, highs
    leaf = np.empty(len(points), np.int64)
    for k, rows in enumerate(groups):
        leaf[rows] = k
    return leaf, np.array(low), np.array(high)


def box_distance(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance of a projected point to each box."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(1)


def vectors_of(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 1))


class Cell:
    """The points of one cell under a kd-tree of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        leaves = 1 << max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF_ROWS)))
        leaf, self.low, self.high = split_tree(vectors @ directions(vectors.shape[1]), leaves)
        order = np.argsort(leaf, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.at = np.searchsorted(leaf[order], np.arange(leaves + 1))

    def search(self, vector: np.ndarray, k: int, factor: float, within: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and squared distances of the ``k`` nearest points found, if any
        nearer than ``within`` (squared) may exist."""
        reach = box_distance(self.low, self.high, vector @ directions(len(vector)))
        ids, near = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(reach, kind="stable"):
            if reach[leaf] > factor * within:
                break
            rows = slice(self.at[leaf], self.at[leaf + 1])
            ids = np.concatenate([ids, self.ids[rows]])
            near = np.concatenate([near, ((self.vectors[rows] - vector) ** 2).sum(1)])
            best = np.lexsort((ids, near))[:k]
            ids, near = ids[best], near[best]
            if len(near) == k:
                within = min(within, near[-1])
        return ids, near


def _search_cells(points: DataFrame, queries: DataFrame, k: int, factor: float) -> DataFrame:
    """``query``, ``vec_id``, ``near`` of each query in its ``cell``. Points come
    before queries within a cell, and queries stream past the built tree."""
    both = points.select("cell", F.lit(0).alias("role"), "vec_id", F.lit(0.0).alias("within"), "embedding").unionByName(
        queries.select("cell", F.lit(1).alias("role"), "vec_id", "within", "embedding")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, vectors, cell = None, [], [], None
        for batch in batches:
            cells, roles = batch.column("cell").to_numpy(), batch.column("role").to_numpy()
            numbers, rows = batch.column("vec_id").to_numpy(), vectors_of(batch.column("embedding"))
            within, found = batch.column("within").to_numpy(), []
            turns = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1) | np.diff(roles, prepend=-1)) if len(cells) else []
            for a, b in zip(turns, [*turns[1:], len(cells)], strict=True):
                if cells[a] != current:
                    current, ids, vectors, cell = cells[a], [], [], None
                if roles[a] == 0:
                    ids.append(numbers[a:b])
                    vectors.append(rows[a:b])
                    continue
                if cell is None:
                    cell = Cell(np.concatenate(ids), np.concatenate(vectors)) if ids else Cell(numbers[:0], rows[:0])
                for i in range(a, b):
                    found.append((numbers[i], *cell.search(rows[i], k, factor, within[i])))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found])),
                        pa.array(np.concatenate([x for _, x, _ in found])),
                        pa.array(np.concatenate([d for _, _, d in found])),
                    ],
                    ["query", "vec_id", "near"],
                )

    dealt = both.repartition("cell").sortWithinPartitions("cell", "role")
    return dealt.mapInArrow(search, "query long, vec_id long, near double")


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("near", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared: no null,
    infinite or NaN component, not all zero, and of the most common length.
    Repeated rows count once."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.where(fine & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (size["n"] if size else 0)).select("vec_id", "embedding").distinct()


def nearest_neighbours(table: DataFrame, is_query: F.Column, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` nearest other vectors found for each query row of ``table``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance; ties go to the smaller ``vec_id``. Vectors that cannot be compared
    take no part. Of identical vectors only the ``k + 1`` smallest ids can appear
    in a result, so no more are indexed. Other columns are ignored.
    """
    spark = table.sparkSession
    rows = usable_vectors(table)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = written(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n"), "points")
    asked = written(
        rows.where(is_query).withColumn("query", F.min("vec_id").over(Window.partitionBy("embedding"))), "queries"
    )

    # The upper tree: cell borders from a bounded sample; every point is indexed.
    total = points.count()
    sample = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(10**6)) < int(10**6 * min(1, SAMPLE_ROWS / max(1, total))))
    drawn = vectors_of(sample.select("embedding").toArrow().column(0).combine_chunks())
    cells = 1 << max(0, math.ceil(math.log2(max(1, total) / CELL_ROWS)))
    project = directions(drawn.shape[1])
    _, low, high = split_tree(drawn @ project, cells)
    borders, factor = spark.sparkContext.broadcast((low, high)), stopping_factor(confidence)

    @F.pandas_udf("long")
    def home(vectors):
        low, high = borders.value
        spots = np.stack(vectors.to_numpy()).astype(np.float64) @ project
        return pd.Series([int(box_distance(low, high, p).argmin()) for p in spots])

    @F.pandas_udf("array<long>")
    def reached(vectors, within, own):
        low, high = borders.value
        spots = np.stack(vectors.to_numpy()).astype(np.float64) @ project
        near = [np.flatnonzero(box_distance(low, high, p) <= factor * w) for p, w in zip(spots, within)]
        return pd.Series([cells[cells != o] for cells, o in zip(near, own)])

    placed = written(points.withColumn("cell", home("embedding")), "cells")
    one_each = asked.where(F.col("vec_id") == F.col("query")).select("vec_id", "embedding")
    at_home = one_each.withColumns({"cell": home("embedding"), "within": F.lit(math.inf)})
    first = written(_search_cells(placed, at_home, k + 1, factor), "home-neighbours")
    bound = first.groupBy("query").agg(F.max("near").alias("farthest"), F.count("*").alias("n"))
    farther = at_home.drop("within").join(bound, F.col("vec_id") == F.col("query"), "left")
    farther = farther.withColumn("within", F.when(F.col("n") > k, F.col("farthest")).otherwise(math.inf))
    farther = farther.withColumn("cell", F.explode(reached("embedding", "within", "cell")))
    found = _nearest(first.unionByName(_search_cells(placed, farther, k + 1, factor)), k + 1).drop("rank")
    each = asked.select(F.col("vec_id").alias("query_id"), "query").join(found, "query").where("query_id != vec_id")
    ranked = _nearest(each.drop("query").withColumnRenamed("query_id", "query"), k)
    return ranked.select(F.col("query").alias("query_id"), "rank", "vec_id", F.sqrt("near").alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    prepare_session(spark)
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
