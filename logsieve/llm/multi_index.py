"""Mining hard negatives for contrastive training with an inverted multi-index.

For an anchor vector and one of its positives, the nearest vectors of the same
label, a hard negative has another label and a score close to the positive's, but
not so close that it is likely a mislabelled positive.

The vectors are cut into two halves, each with a codebook of its own. A pair of
codes is a cell. Within a cell, no score can exceed the anchor's half-scores with
the two centroids plus the lengths of its halves times the codes' radii. A search
visits cells in the order of that bound, with a heap over the two sorted lists of
half-scores, and stops when no cell left can hold a better result: the windows of
scores asked for are then certified complete.

Cells are dealt to blocks of bounded size, large ones to several. An anchor first
searches the block of its best cell; then only blocks whose bounds reach what it
found there. The codebooks come from a bounded sample; all vectors are indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.common import written

#: Codes of each half; their pairs are the cells.
CODES = 16
#: Vectors that one block holds, about.
BLOCK_ROWS = 16_384
#: Vectors that the codebooks are fitted on, about.
SAMPLE_ROWS = 50_000
FIT_ROUNDS = 8
#: Rows passed to a Python worker at once.
BATCH_BYTES = "16m"
LEAST, MOST = -(2**63), 2**63 - 1

FOUND = "anchor_id long, wanted int, vec_id long, score long"


def exact(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers in a form whose products add up without rounding."""
    peak = float(np.abs(vectors).max(initial=0))
    return vectors.astype(np.float64 if peak * peak * max(1, vectors.shape[-1]) < 2**52 else np.int64)


def matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 1), np.int64)


def fit_codebook(points: np.ndarray, codes: int) -> np.ndarray:
    """Centroids of ``points`` by a few rounds of k-means."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(11).permutation(len(distinct))[:codes]]
    for _ in range(FIT_ROUNDS):
        nearest = nearest_codes(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(1, sizes), centres)
    return centres


def nearest_codes(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


@dataclass
class Layout:
    """Two codebooks with their radii, and the first block and number of blocks of each cell."""

    books: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    first: np.ndarray
    blocks: np.ndarray

    def half_bounds(self, vector: np.ndarray) -> list[np.ndarray]:
        """For each half, the most that a vector of each code can add to the score."""
        halves = np.split(vector.astype(np.float64), [self.books[0].shape[1]])
        exactly = [book @ half + radius * np.linalg.norm(half) for half, book, radius in zip(halves, self.books, self.radii, strict=True)]
        return [bound + 1e-9 * np.abs(bound) + 1e-6 for bound in exactly]

    def reached(self, vector: np.ndarray, least: float) -> np.ndarray:
        """The blocks, best first, with a cell whose bound is at least ``least``."""
        left, right = self.half_bounds(vector)
        bounds = (left[:, None] + right).ravel()
        cells = np.flatnonzero((self.blocks > 0) & (bounds >= least))
        cells = cells[np.argsort(-bounds[cells], kind="stable")]
        spans = [np.arange(self.first[c], self.first[c] + self.blocks[c]) for c in cells]
        found = np.concatenate([*spans, np.empty(0, np.int64)]).astype(np.int64)
        return found[np.sort(np.unique(found, return_index=True)[1])]


class Block:
    """The vectors of one block, ordered by cell."""

    def __init__(self, layout: Layout, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, cells: np.ndarray):
        order = np.argsort(cells, kind="stable")
        self.layout, self.ids, self.labels, self.vectors = layout, ids[order], labels[order], exact(vectors[order])
        found, starts = np.unique(cells[order], return_index=True)
        self.rows = dict(zip(found.tolist(), zip(starts, [*starts[1:], len(cells)], strict=True), strict=True))
        width = len(layout.books[1])
        self.codes = np.unique(found // width), np.unique(found % width)

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """Bound and number of each cell of the block, the highest bound first."""
        (left, right), width = self.layout.half_bounds(vector), len(self.layout.books[1])
        a, b = (codes[np.argsort(-bound[codes])] for codes, bound in zip(self.codes, (left, right), strict=True))
        heap = [(-(left[a[0]] + right[b[0]]), 0, 0)] if len(a) else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            if (cell := int(a[i]) * width + int(b[j])) in self.rows:
                yield -bound, cell
            if j + 1 < len(b):
                heapq.heappush(heap, (-(left[a[i]] + right[b[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(left[a[i + 1]] + right[b[0]]), i + 1, 0))

    def search(self, anchor: int, label: int, vector: np.ndarray, windows: np.ndarray, same: bool, k: int) -> list[tuple]:
        """The best ``k`` rows of each window of scores (lowest, highest, and the
        lowest still of interest), of the anchor's label or of any other."""
        if self.vectors.dtype == np.int64 or exact(vector).dtype == np.int64:
            vectors, asked = self.vectors.astype(np.int64), vector.astype(np.int64)
        else:
            vectors, asked = self.vectors, vector.astype(np.float64)
        need = np.maximum(windows[:, 0], windows[:, 2])
        ids, scores, fresh = np.empty(0, np.int64), np.empty(0, np.int64), 0
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def best(window: np.ndarray) -> np.ndarray:
            inside = np.flatnonzero((scores >= window[0]) & (scores <= window[1]))
            return inside[np.lexsort((ids[inside], -scores[inside]))[:k]]

        def settle() -> None:
            nonlocal ids, scores, fresh, parts
            ids, scores = (np.concatenate([old, *new]) for old, new in zip((ids, scores), zip(*parts, strict=True), strict=True))
            parts, fresh = [], 0
            chosen = [best(window) for window in windows]
            for w, rows in enumerate(chosen):
                if len(rows) == k:
                    need[w] = max(need[w], scores[rows[-1]])
            keep = np.unique(np.concatenate(chosen))
            ids, scores = ids[keep], scores[keep]

        for bound, cell in self.cells(vector):
            if bound < need.min():
                break
            a, b = self.rows[cell]
            found = (vectors[a:b] @ asked).astype(np.int64)
            use = np.flatnonzero((found >= need.min()) & (found <= windows[:, 1].max()) & ((self.labels[a:b] == label) == same) & (self.ids[a:b] != anchor))
            if len(use):
                parts.append((self.ids[a:b][use], found[use]))
                fresh += len(use)
                if fresh >= 8 * k:
                    settle()
        if parts:
            settle()
        return [(anchor, w, ids[r], scores[r]) for w, window in enumerate(windows) for r in best(window)]


def search_blocks(points: DataFrame, asks: DataFrame, layout, same: bool, k: int) -> DataFrame:
    """What each of ``asks`` finds in its ``block``. Within a block the points come
    first, and the asks stream past them."""
    no_windows = F.array().cast("array<struct<low:long,high:long,need:long>>")
    both = points.select("block", F.lit(0).alias("role"), "vec_id", "label", "vector", "cell", no_windows.alias("windows")).unionByName(
        asks.select("block", F.lit(1).alias("role"), F.col("anchor_id").alias("vec_id"), "label", "vector", F.lit(0).alias("cell"), "windows")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks, roles, ids, labels, cells = (batch.column(c).to_numpy() for c in ("block", "role", "vec_id", "label", "cell"))
            vectors, windows, found = matrix(batch.column("vector")), batch.column("windows").to_pylist(), []
            turns = np.flatnonzero((np.diff(blocks, prepend=blocks[0] - 1) != 0) | (np.diff(roles, prepend=-1) != 0))
            for a, b in zip(turns, [*turns[1:], len(blocks)], strict=True):
                if blocks[a] != current:
                    current, parts, block = blocks[a], [], None
                if roles[a] == 0:
                    parts.append((ids[a:b], labels[a:b], vectors[a:b], cells[a:b]))
                    continue
                if block is None and parts:
                    block, parts = Block(layout.value, *map(np.concatenate, zip(*parts, strict=True))), []
                for i in range(a, b) if block else ():
                    asked = np.array([(w["low"], w["high"], w["need"]) for w in windows[i]], np.int64)
                    found += block.search(int(ids[i]), labels[i], vectors[i], asked, same, k)
            columns = list(zip(*found, strict=True)) or [()] * 4
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["anchor_id", "wanted", "vec_id", "score"])

    return both.repartition("block").sortWithinPartitions("block", "role").mapInArrow(search, FOUND)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each anchor's windows, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_all(points: DataFrame, asks: DataFrame, layout, same: bool, k: int) -> DataFrame:
    """The best ``k`` rows of each window of ``asks`` (``anchor_id``, ``label``,
    ``vector``, ``windows``), with their ``rank``."""

    @F.pandas_udf("array<long>")
    def reached(vectors: pd.Series, least: pd.Series) -> pd.Series:
        return pd.Series([layout.value.reached(np.asarray(v), n) for v, n in zip(vectors, least, strict=True)])

    lowest = F.array_min(F.transform("windows", lambda w: F.greatest(w["low"], w["need"])))
    blocks = written(asks.withColumn("blocks", reached("vector", lowest)).where("size(blocks) > 0"), "asks")
    home = written(search_blocks(points, blocks.withColumn("block", F.col("blocks")[0]), layout, same, k), "found")

    # What a window lacks must be at least as good as the last of the k found at home.
    last = best_of(home, k).where(F.col("rank") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("wanted", "score"))).alias("last"))
    need = F.transform("windows", lambda w, i: w.withField("need", F.greatest(w["need"], F.coalesce(F.try_element_at("last", i), F.lit(LEAST)))))
    rest = blocks.withColumn("home", F.col("blocks")[0]).join(last, "anchor_id", "left").withColumn("windows", need)
    rest = rest.withColumn("block", F.explode(F.array_except(reached("vector", lowest), F.array("home"))))
    return best_of(home.unionByName(search_blocks(points, rest, layout, same, k)), k)


def usable_rows(table: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` (a hash) and ``vector`` (whole numbers, ``scale`` times
    the components, rounded down) of the rows that take part."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.where(fine & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    rows = rows.where(F.size("embedding") == (length["n"] if length else 0))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.xxhash64("label").alias("label"), vector.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def index_rows(rows: DataFrame) -> tuple[DataFrame, Layout]:
    """``rows`` with the ``cell`` and ``block`` of each, and the layout of all blocks."""
    total = rows.count()
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(10**6)) < int(10**6 * min(1, SAMPLE_ROWS / max(1, total))))
    sample = matrix(drawn.select("vector").toArrow().column(0).combine_chunks()).astype(np.float64)
    if not len(sample):
        sample = matrix(rows.select("vector").limit(CODES).toArrow().column(0).combine_chunks()).astype(np.float64)
    middle = (sample.shape[1] + 1) // 2
    books = tuple(fit_codebook(half, CODES) for half in np.split(sample, [middle], axis=1))

    @F.pandas_udf("left int, right int, left_radius double, right_radius double")
    def codes(vectors: pd.Series) -> pd.DataFrame:
        halves, out = np.split(np.stack(vectors.to_numpy()).astype(np.float64), [middle], axis=1), {}
        for side, half, book in zip(("left", "right"), halves, books, strict=True):
            out[side] = nearest_codes(half, book)
            out[f"{side}_radius"] = np.linalg.norm(half - book[out[side]], axis=1)
        return pd.DataFrame(out)[["left", "right", "left_radius", "right_radius"]]

    coded = written(rows.withColumn("code", codes("vector")).select("vec_id", "label", "vector", "code.*"), "coded-vectors")
    # At most one row for each pair of codes reaches the driver.
    cells = coded.groupBy("left", "right").agg(F.count("*").alias("n"), F.max("left_radius").alias("l"), F.max("right_radius").alias("r")).toPandas()
    radii = tuple(cells.groupby(side)[x].max().reindex(range(len(book)), fill_value=0).to_numpy() for side, x, book in zip(("left", "right"), "lr", books, strict=True))
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    sizes[cells["left"] * len(books[1]) + cells["right"]] = cells["n"]
    blocks, first = -(-sizes // BLOCK_ROWS), np.zeros(len(sizes), np.int64)
    at, room = 0, 0
    for c in np.flatnonzero(sizes):
        if sizes[c] > room:
            at, room = at + 1, BLOCK_ROWS
        first[c] = at
        if blocks[c] > 1:
            at, room = at + blocks[c] - 1, 0
        else:
            room -= sizes[c]
    layout = Layout(books, radii, first, blocks)

    cell = (F.col("left") * len(books[1]) + F.col("right")).alias("cell")
    places = F.array(*(F.struct(F.lit(int(a)).alias("first"), F.lit(int(n)).alias("blocks")) for a, n in zip(first, blocks, strict=True)))
    placed = coded.select("vec_id", "label", "vector", cell).withColumn("place", F.get(places, F.col("cell")))
    block = F.col("place.first") + F.pmod(F.xxhash64("vec_id"), F.col("place.blocks"))
    return placed.withColumn("block", block).drop("place"), layout


def hard_negatives(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90, scale: int = 256
) -> DataFrame:
    """The best-scoring rows of other labels within a window below each positive.

    The score of two rows is the inner product of their components, each
    multiplied by ``scale`` and rounded down. An anchor's positives are its best
    ``positives`` other rows of the same label; a negative scores between
    ``low_percent`` and ``high_percent`` of the positive. Higher scores come first,
    ties by smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score`` and ``negative_score``; all that there
    are, if fewer than ``negatives``, and no row for a positive without any.

    ``table`` has ``vec_id``, ``embedding`` and ``label``. Rows without id, label or
    vector, with a null or non-finite component, or with a length other than the
    most common one take no part. Of rows with the same id one counts. Scores must
    fit 64 bits. Other columns are ignored.
    """
    spark = table.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    rows = written(usable_rows(table, scale), "vectors")
    if rows.isEmpty():
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    placed, layout = index_rows(rows)
    points, layout = written(placed, "indexed-vectors"), spark.sparkContext.broadcast(layout)
    anchors = points.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"), F.lit(LEAST).alias("need"))

    everything = anchors.withColumn("windows", F.array(window(F.lit(LEAST), F.lit(MOST))))
    near = written(search_all(points, everything, layout, True, positives), "positives")
    # From the least whole score to the greatest one within the percentages; nothing lies between those of a negative score.
    low = F.expr(f"score div 100 * {low_percent} + (score % 100 * {low_percent} + 99) div 100")
    high = F.expr(f"score div 100 * {high_percent} + score % 100 * {high_percent} div 100")
    apart = F.when(F.col("score") < 0, window(F.lit(MOST), F.lit(LEAST))).otherwise(window(low, high))
    ranked = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", apart.alias("window")))).alias("ranked"))
    asks = anchors.join(ranked, "anchor_id").withColumn("windows", F.transform("ranked", lambda x: x["window"])).drop("ranked")
    found = search_all(points, asks, layout, False, negatives)
    positive = near.select("anchor_id", (F.col("rank") - 1).alias("wanted"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
