"""A quality classifier whose every decision can be read off small tables.

The model is a generalised additive model with pairwise interactions: each
text feature is cut into bins, boosted shallow trees fill one value per bin
(and per pair of bins for the strongest pairs), and a text's score is the sum
of the values its bins point to.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import documents, written
from logsieve.sources.tables import read_table

FEATURES = (
    "log_words",
    "word_chars",
    "distinct_words",
    "echoed_words",
    "top_word",
    "distinct_lines",
    "line_words",
    "capitals",
    "digits",
    "symbols",
    "marks",
    "exclamations",
    "other_bytes",
)
KEEP_FROM = 0.3

_SYMBOLS = list(b"#*$%&|<>{}[]\\^~_=+@/")
_MARKS = list(b".,;:")


def text_features(text: str) -> tuple[float, ...]:
    """Values of ``FEATURES`` for one text; all zero without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, data = len(words), text.encode()
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    seen = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    letters = max(1, int(count[65:91].sum() + count[97:123].sum()))
    size = len(data)
    return (
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        len(seen) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        max(seen.values()) / n,
        len(set(lines)) / max(1, len(lines)),
        float(np.log1p(n / max(1, len(lines)))),
        count[65:91].sum() / letters,
        count[48:58].sum() / size,
        count[_SYMBOLS].sum() / size,
        count[_MARKS].sum() / size,
        count[33] / size,
        count[128:].sum() / size,
    )


def feature_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of every whole text; null counts as empty."""
    arrow = pa.schema([("doc_id", pa.int64()), *((f, pa.float32()) for f in FEATURES)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t or "") for t in batch.column("text").to_pylist()], np.float32)
            columns = rows.reshape(-1, len(FEATURES)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], schema=arrow)

    fields = ", ".join(["doc_id long", *(f"{f} float" for f in FEATURES)])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, fields)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, smooth: float, depth: int = 2) -> np.ndarray:
    """Newton step per bin, constant over at most ``2**depth`` runs of bins."""
    g, h = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left_g, left_h = gradient.cumsum()[:-1], weight.cumsum()[:-1]
        gain = left_g**2 / (left_h + smooth) + (g - left_g) ** 2 / (h - left_h + smooth)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g**2 / (h + smooth) + 1e-9:
            sides = (slice(0, cut), slice(cut, None))
            return np.concatenate([_shallow_tree(gradient[s], weight[s], smooth, depth - 1) for s in sides])
    return np.full(len(gradient), g / (h + smooth))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    """A tree over two features: one cut of the first, then runs of the second."""
    g, h = gradient.cumsum(0), weight.cumsum(0)
    score = lambda a, b: (a.sum(-1) ** 2 / (b.sum(-1) + smooth))
    spread = lambda a, b: (a**2 / (b + smooth)).sum(-1)
    gain = spread(g[:-1], h[:-1]) + spread(g[-1] - g[:-1], h[-1] - h[:-1]) + score(g[:-1], h[:-1])
    cut = int(gain.argmax()) + 1
    step = np.empty_like(gradient)
    for rows in (slice(0, cut), slice(cut, None)):
        step[rows] = _shallow_tree(gradient[rows].sum(0), weight[rows].sum(0), smooth, 1)
    return step


@dataclass
class AdditiveModel:
    """Bin edges and value tables; ``scores`` adds the values up."""

    edges: list[np.ndarray]
    start: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(self.edges)])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(rows)
        total = self.start + sum(table[b] for table, b in zip(self.single, bins, strict=True))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def fit_additive(
    rows: np.ndarray,
    labels: np.ndarray,
    max_bins: int = 32,
    rounds: int = 120,
    pair_rounds: int = 40,
    n_pairs: int = 6,
    rate: float = 0.15,
    smooth: float = 5.0,
) -> AdditiveModel:
    """Boost the features in turn, then the pairs that explain most of the rest.
    Without rows, the model scores everything one half."""
    if not len(rows):
        return AdditiveModel([np.empty(0)] * rows.shape[1], 0.0, [np.zeros(1)] * rows.shape[1])
    model = AdditiveModel([np.unique(np.quantile(c, np.linspace(0, 1, max_bins + 1)[1:-1])) for c in rows.T])
    bins = model.bins(rows)
    sizes = [len(e) + 1 for e in model.edges]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.start = float(np.log(share / (1 - share)))
    model.single = [np.zeros(n) for n in sizes]
    total = np.full(len(labels), model.start)

    def boost(table: np.ndarray, cell: np.ndarray, tree) -> None:
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = (
            np.bincount(cell, w, table.size).reshape(table.shape) for w in (labels - chance, chance * (1 - chance))
        )
        step = rate * tree(gradient, weight, smooth)
        table += step
        total[:] += step.ravel()[cell]

    for _ in range(rounds):
        for table, cell in zip(model.single, bins, strict=True):
            boost(table, cell, _shallow_tree)

    rest = labels - 1 / (1 + np.exp(-total))
    cells = {(i, j): bins[i] * sizes[j] + bins[j] for i, j in combinations(range(len(sizes)), 2) if sizes[i] > 1}
    explained = {
        k: (np.bincount(c, rest) ** 2 / (np.bincount(c) + smooth)).sum() for k, c in cells.items()
    }
    for i, j in sorted(explained, key=explained.get, reverse=True)[:n_pairs]:
        model.pairs[i, j] = np.zeros((sizes[i], sizes[j]))
    for _ in range(pair_rounds):
        for pair, table in model.pairs.items():
            boost(table, cells[pair], _pair_tree)
    return model


def held_out(doc_id) -> F.Column:
    """True for a fixed fifth of the documents, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def train_quality(features: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> AdditiveModel:
    """Fit the model on about ``max_rows`` labelled documents at most.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Held-out documents and
    null labels are left out; a document labelled twice counts with its lower
    label. Without any label every score is one half.
    """
    known = labels.where(~held_out("doc_id") & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = features.join(known, "doc_id").select(*FEATURES, "label").toPandas()
    return fit_additive(sample[list(FEATURES)].to_numpy(np.float64), sample["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a
    score of 0.3) for every document.

    Only the text decides a score. Null and empty texts share one score;
    repeated rows stay, as do null ids (held out). Other columns are ignored.
    """
    features = written(feature_table(docs), "quality-features")
    model = train_quality(features, labels, max_rows)

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.scores(rows.to_numpy(np.float64)))

    scored = features.select("doc_id", held_out("doc_id").alias("held_out"), score(F.struct(*FEATURES)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.3 or more, unchanged."""
    model = train_quality(written(feature_table(docs), "quality-features"), labels, max_rows)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_features(t or "") for t in texts], np.float32).reshape(-1, len(FEATURES))
        return pd.Series(model.scores(rows.astype(np.float64)))

    return docs.where(score("text") >= KEEP_FROM)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document of the corpus."""
    return score_quality(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
