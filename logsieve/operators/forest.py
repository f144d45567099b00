"""Anomaly models over the features (pid, msg_len, level_num).

Two models share one interface, ``label(pid, msg_len, level_num) -> Column``
on double features, returning -1 (anomalous) or 1 (normal):

* :class:`RuleModel`, a fixed rule used as a stand-in where no trained model
  is available;
* :class:`ForestModel`, an isolation forest (Liu, Ting and Zhou, ICDM 2008)
  stored as a node table. Scoring runs in an Arrow-batched pandas UDF that
  walks all trees at once with NumPy; the node table is bounded by
  ``trees * (2 ** (max_depth + 1) - 1)`` rows and is broadcast once.

Training (:func:`train_isolation_forest`) samples each tree by seeded hashes
of a row id, so the same seed gives the same forest however the input is
partitioned, and grows the trees in parallel with ``applyInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.config import work_root
from logsieve.functions import logline
from logsieve.schema import FOREST_SCHEMA

FEATURES = ["pid", "msg_len", "level_num"]
EULER_GAMMA = 0.5772156649
# Rows a tree is grown on; scores are relative to a search among so many, however few there were.
SAMPLE_SIZE = 256
# Upper bound on stored forest rows accepted for broadcast: 1,000 trees of depth 8.
MAX_FOREST_NODES = 1000 * 511


def average_path_length(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


class RuleModel:
    """Fixed rule: anomalous when an ERROR message has 26+ characters or any has 38+."""

    def label(self, pid: Column, msg_len: Column, level_num: Column) -> Column:
        hit = ((level_num == 2) & (msg_len >= 26)) | (msg_len >= 38)
        return F.when(hit, F.lit(-1)).otherwise(F.lit(1))

    def score(self, pid: Column, msg_len: Column, level_num: Column) -> Column:
        return F.lit(None).cast("double")


def _pack_forest(rows: pd.DataFrame) -> dict:
    """Flat NumPy arrays for a node table: one global index per (tree, node)."""
    rows = rows.drop_duplicates(["tree", "node"]).sort_values(["tree", "node"]).reset_index(drop=True)
    trees = rows["tree"].to_numpy()
    if len(rows) == 0:
        raise ValueError("the forest has no nodes")
    key = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(trees, rows["node"].to_numpy()))}
    feat = np.array([FEATURES.index(f) if isinstance(f, str) else -1 for f in rows["feature"]], dtype=np.int8)
    # A missing split compares false (the walk goes right); a missing or
    # unknown child ends the walk at the node itself.
    split = rows["split"].astype("float64").to_numpy()
    left = np.full(len(rows), -1, dtype=np.int32)
    right = np.full(len(rows), -1, dtype=np.int32)
    for i, (t, ln, rn, f) in enumerate(zip(trees, rows["left_node"], rows["right_node"], feat)):
        if f >= 0:
            left[i] = key.get((int(t), int(ln)), -1) if pd.notna(ln) else -1
            right[i] = key.get((int(t), int(rn)), -1) if pd.notna(rn) else -1
    sizes = rows["node_size"].to_numpy()
    depth = rows["depth"].to_numpy().astype("float64")
    leaf_h = depth + np.array([average_path_length(float(s)) for s in sizes])
    tree_ids = sorted({int(t) for t in trees})
    roots = np.array([key[(t, 0)] for t in tree_ids], dtype=np.int32)
    cutoffs = rows["cutoff"].dropna().unique()
    levels = _structural_depth(roots, feat, left, right)
    full_feat, full_split, full_h = _complete_trees(roots, feat, split, left, right, leaf_h, levels)
    return {
        "levels": levels,
        "full_feat": full_feat,
        "full_split": full_split,
        "full_h": full_h,
        "norm": average_path_length(SAMPLE_SIZE),
        "cutoff": float(cutoffs[0]) if len(cutoffs) else None,
    }


# Deepest tree accepted when compiling to complete-tree arrays (2**levels slots per tree).
MAX_LEVELS = 20


def _structural_depth(roots, feat, left, right) -> int:
    """Edges on the longest root-to-leaf walk, following child links; a link
    back to a node already on the walk ends it there."""
    deepest = 0
    for root in roots:
        stack = [(int(root), 0, frozenset([int(root)]))]
        while stack:
            node, d, seen = stack.pop()
            deepest = max(deepest, d)
            if d >= MAX_LEVELS:
                raise ValueError(f"a tree is deeper than {MAX_LEVELS} levels")
            if feat[node] >= 0:
                for child in (int(left[node]), int(right[node])):
                    if child >= 0 and child not in seen:
                        stack.append((child, d + 1, seen | {child}))
    return deepest


def _complete_trees(roots, feat, split, left, right, leaf_h, levels):
    """Each tree as a complete binary tree of ``levels`` levels.

    Slot ``i`` has children ``2i+1`` (value < split) and ``2i+2``. A leaf
    above the bottom becomes a chain of pass-through slots (split -inf, so
    every value goes right) ending in its path length; a missing child ends
    the walk at its parent, whose path length fills the missing side; a
    missing split sends every value right.
    """
    inner = (1 << levels) - 1
    n_trees = len(roots)
    full_feat = np.zeros((n_trees, max(inner, 1)), dtype=np.int8)
    full_split = np.full((n_trees, max(inner, 1)), -np.inf)
    full_h = np.zeros((n_trees, 1 << levels))

    def fill(t, slot, node, h_here, path):
        """Fill ``slot`` (and its subtree) for ``node``; -1 passes ``h_here`` down.

        A node reached again on the same walk (a cyclic link) ends the walk
        at its parent, like a missing child.
        """
        if node >= 0 and node in path:
            node = -1
        if slot >= inner:
            full_h[t, slot - inner] = h_here if node < 0 else leaf_h[node]
            return
        if node < 0 or feat[node] < 0:
            h = h_here if node < 0 else leaf_h[node]
            full_split[t, slot] = -np.inf
            fill(t, 2 * slot + 1, -1, h, path)
            fill(t, 2 * slot + 2, -1, h, path)
            return
        full_feat[t, slot] = feat[node]
        full_split[t, slot] = -np.inf if np.isnan(split[node]) else split[node]
        own = leaf_h[node]
        fill(t, 2 * slot + 1, int(left[node]), own, path | {node})
        fill(t, 2 * slot + 2, int(right[node]), own, path | {node})

    for t, root in enumerate(roots):
        fill(t, 0, int(root), leaf_h[root], frozenset())
    return full_feat, full_split, full_h


def _forest_walker():
    """The scoring walk as a closure, so that Spark ships it to Python workers
    by value and executors need only NumPy, not this package."""

    def walk(packed: dict, x: np.ndarray) -> np.ndarray:
        """Anomaly score of each row of ``x`` (n x 3); NaN where a feature is missing.

        Rows with equal features are scored once. All trees are walked
        together over complete-tree arrays: one gather of the feature, one
        of the split and one of the row's value per level.
        """
        scores = np.full(x.shape[0], np.nan)
        valid = ~np.isnan(x).any(axis=1)
        if not valid.any():
            return scores
        uniq, inverse = np.unique(x[valid], axis=0, return_inverse=True)
        feat, split, full_h = packed["full_feat"], packed["full_split"], packed["full_h"]
        n_trees, width = feat.shape
        offsets = (np.arange(n_trees, dtype=np.int64) * width)[None, :]
        flat_feat, flat_split = feat.ravel(), split.ravel()
        idx = np.zeros((uniq.shape[0], n_trees), dtype=np.int64)
        for _ in range(packed["levels"]):
            flat = idx + offsets
            values = np.take_along_axis(uniq, flat_feat[flat].astype(np.int64), axis=1)
            idx = 2 * idx + 1 + (values >= flat_split[flat])
        leaf = idx - width if packed["levels"] else idx
        h = np.take_along_axis(full_h, leaf.T, axis=1).T
        scores[valid] = np.power(2.0, -h.mean(axis=1) / packed["norm"])[inverse.ravel()]
        return scores

    return walk


forest_scores = _forest_walker()


class ForestModel:
    """An isolation forest loaded from its node table."""

    def __init__(self, spark: SparkSession, packed: dict):
        self.packed = packed
        self.cutoff = packed["cutoff"]
        self._broadcast = spark.sparkContext.broadcast(packed)
        self._udf = _score_udf(self._broadcast)

    @classmethod
    def from_table(cls, spark: SparkSession, nodes: DataFrame) -> "ForestModel":
        """Load a node table once on the driver; its size is checked before collecting."""
        cols = [f.name for f in FOREST_SCHEMA.fields]
        pdf = nodes.select(*cols).limit(MAX_FOREST_NODES + 1).toPandas()
        if len(pdf) > MAX_FOREST_NODES:
            raise ValueError(f"the forest has more than the {MAX_FOREST_NODES} nodes allowed")
        return cls(spark, _pack_forest(pdf))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        return cls.from_table(spark, spark.read.schema(FOREST_SCHEMA).parquet(path))

    def score(self, pid: Column, msg_len: Column, level_num: Column) -> Column:
        return self._udf(pid, msg_len, level_num)

    def label(self, pid: Column, msg_len: Column, level_num: Column) -> Column:
        if self.cutoff is None:
            raise ValueError("the forest has no cutoff")
        return label_from_score(self.score(pid, msg_len, level_num), F.lit(self.cutoff))


def label_from_score(score: Column, cutoff: Column) -> Column:
    return F.when(score.isNull(), F.lit(0)).when(score > cutoff, F.lit(-1)).otherwise(F.lit(1))


def _score_udf(broadcast):
    walk = _forest_walker()

    @F.pandas_udf(T.DoubleType())
    def score(pid: pd.Series, msg_len: pd.Series, level_num: pd.Series) -> pd.Series:
        x = np.column_stack(
            [s.astype("float64").to_numpy(na_value=np.nan) for s in (pid, msg_len, level_num)]
        )
        return pd.Series(walk(broadcast.value, x))

    return score


def feature_columns(records: DataFrame) -> DataFrame:
    """Double features of scoreable records: numeric pid, known level, a message length."""
    return records.select(
        "*",
        logline.numeric_pid(F.col("pid")).alias("_f_pid"),
        F.col("msg_len").cast("double").alias("_f_msg_len"),
        F.col("level_num").cast("double").alias("_f_level_num"),
    )


def score_with_forest(records: DataFrame, model: ForestModel) -> DataFrame:
    """Add ``score`` (NULL when unscoreable) and ``label`` (-1, 1, or 0 when unscoreable)."""
    feats = feature_columns(records)
    valid = F.col("_f_pid").isNotNull() & F.col("_f_msg_len").isNotNull() & F.col("_f_level_num").isNotNull()
    scored = feats.withColumn(
        "score",
        F.when(valid, model.score(F.col("_f_pid"), F.col("_f_msg_len"), F.col("_f_level_num"))),
    )
    scored = scored.withColumn("score", F.when(~F.isnan("score"), F.col("score")))
    scored = scored.withColumn("label", label_from_score(F.col("score"), F.lit(model.cutoff)))
    return scored.drop("_f_pid", "_f_msg_len", "_f_level_num")


def _grow_schema() -> T.StructType:
    return T.StructType([f for f in FOREST_SCHEMA.fields if f.name != "cutoff"])


def _tree_grower(seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_key", "_id"], kind="mergesort")
        x = pdf[["_f_pid", "_f_msg_len", "_f_level_num"]].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, tree])
        nodes: list = []

        def build(rows: np.ndarray, depth: int) -> int:
            nid = len(nodes)
            nodes.append(None)
            size = len(rows)
            if size > 1 and depth < max_depth:
                sub = x[rows]
                lo, hi = sub.min(axis=0), sub.max(axis=0)
                usable = np.flatnonzero(hi > lo)
                if len(usable):
                    f = int(usable[rng.integers(len(usable))])
                    split = float(rng.uniform(lo[f], hi[f]))
                    if not lo[f] < split <= hi[f]:
                        split = (lo[f] + hi[f]) / 2.0
                    go_left = sub[:, f] < split
                    left = build(rows[go_left], depth + 1)
                    right = build(rows[~go_left], depth + 1)
                    nodes[nid] = (tree, nid, FEATURES[f], split, left, right, size, depth)
                    return nid
            nodes[nid] = (tree, nid, None, None, None, None, size, depth)
            return nid

        build(np.arange(len(x)), 0)
        out = pd.DataFrame(
            nodes, columns=["tree", "node", "feature", "split", "left_node", "right_node", "node_size", "depth"]
        )
        return out.astype({"left_node": "Int32", "right_node": "Int32"})

    return grow


def train_isolation_forest(
    records: DataFrame,
    id_col: str,
    seed: int = 42,
    n_trees: int = 100,
    sample_size: int = SAMPLE_SIZE,
    max_depth: int = 8,
    contamination: float = 0.03,
) -> DataFrame:
    """Grow an isolation forest on ``(pid, msg_len, level_num)`` of scoreable records.

    ``id_col`` must identify rows uniquely; it seeds the sampling. Each tree
    is grown from the ``min(sample_size, n)`` rows with the smallest seeded
    hash for that tree, so every row can be drawn and the forest does not
    depend on partitions. The cut-off is set so that about ``contamination``
    of all training rows score above it. Returns the node table
    (``FOREST_SCHEMA``); it is not yet stored.
    """
    spark = records.sparkSession
    feats = feature_columns(records).select(
        F.col(id_col).cast("string").alias("_id"), "_f_pid", "_f_msg_len", "_f_level_num"
    ).where(
        F.col("_f_pid").isNotNull() & F.col("_f_msg_len").isNotNull() & F.col("_f_level_num").isNotNull()
    )
    n = feats.count()
    if n == 0:
        raise ValueError("no scoreable training rows")
    k = min(sample_size, n)

    def draw(threshold: float) -> DataFrame:
        # A key is uniform over 53 bits, which a double holds exactly.
        per_tree = F.transform(
            F.sequence(F.lit(0), F.lit(n_trees - 1)),
            lambda t: F.struct(
                t.alias("tree"), F.shiftrightunsigned(F.xxhash64(F.col("_id"), F.lit(seed), t), 11).alias("key")
            ),
        )
        kept = F.filter(per_tree, lambda s: s["key"] < F.lit(int(threshold * 2 ** 53)))
        cand = feats.select("*", F.explode(kept).alias("_s"))
        cand = cand.select("*", F.col("_s.tree").alias("tree"), F.col("_s.key").alias("_key")).drop("_s")
        rank = F.row_number().over(Window.partitionBy("tree").orderBy("_key", "_id"))
        return cand.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")

    def grow(threshold: float) -> pd.DataFrame:
        grown = draw(threshold).groupBy("tree").applyInPandas(_tree_grower(seed, max_depth), _grow_schema())
        # The grown forest is bounded by n_trees * (2 ** (max_depth + 1) - 1) rows.
        return grown.toPandas()

    # A tree's candidates are the rows under a hash threshold that leaves about 8k of
    # them. In the rare case that a tree gets fewer than k, the threshold is doubled.
    threshold = min(1.0, 8.0 * k / n + 1e-9)
    node_rows = grow(threshold)
    while threshold < 1.0 and not _fully_sampled(node_rows, n_trees, k):
        threshold = min(1.0, 2.0 * threshold)
        node_rows = grow(threshold)
    node_rows["cutoff"] = np.nan
    model = ForestModel(spark, _pack_forest(node_rows))
    # Every training row is scored once, into a one-column table that the cut-off's passes read.
    work_root(spark)
    scored = feats.select(model.score(F.col("_f_pid"), F.col("_f_msg_len"), F.col("_f_level_num")).alias("score"))
    node_rows["cutoff"] = _choose_cutoff(scored.checkpoint(eager=True), contamination)
    node_rows = node_rows.sort_values(["tree", "node"]).reset_index(drop=True)
    return spark.createDataFrame(_node_tuples(node_rows), FOREST_SCHEMA)


def _fully_sampled(node_rows: pd.DataFrame, n_trees: int, k: int) -> bool:
    """Whether each tree has grown from ``k`` rows."""
    roots = node_rows[node_rows["node"] == 0]
    return len(roots) == n_trees and roots["node_size"].min() == k


def _node_tuples(rows: pd.DataFrame) -> list[tuple]:
    """Node rows as Python values, NULL where a leaf has no split."""
    def opt(v, kind):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA else kind(v)

    return [
        (int(r.tree), int(r.node), r.feature if isinstance(r.feature, str) else None,
         opt(r.split, float), opt(r.left_node, int), opt(r.right_node, int),
         int(r.node_size), int(r.depth), float(r.cutoff))
        for r in rows.itertuples(index=False)
    ]


def _choose_cutoff(scored: DataFrame, contamination: float) -> float:
    """A score exceeded by the share of rows closest to ``contamination``.

    Candidates come from approximate quantiles around ``1 - contamination``;
    each candidate's exceedance is then counted exactly, so ties in the
    score distribution cannot push the share far off.
    """
    target = 1.0 - contamination
    qs = sorted({min(0.999, max(0.5, target + d)) for d in (-0.015, -0.01, -0.005, 0.0, 0.005, 0.01, 0.015)})
    cands = scored.agg(F.percentile_approx("score", qs, 100000).alias("q")).first()["q"]
    cands = sorted({float(c) for c in cands})
    counts = scored.agg(
        F.count("*").alias("n"),
        *[F.count_if(F.col("score") > F.lit(c)).alias(f"c{i}") for i, c in enumerate(cands)],
    ).first()
    total = counts["n"]
    best = min(range(len(cands)), key=lambda i: abs(counts[f"c{i}"] / total - contamination))
    return cands[best]
