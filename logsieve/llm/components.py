"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import written


def _toward_least(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the least node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _through_least(links: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of all nodes with a link.

    ``links`` has the columns ``a`` and ``b``. Every round pulls neighbours
    towards the least node near them, so long chains take a logarithmic number
    of rounds and no node's neighbours are ever gathered in one place.
    """
    rows = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    rows, seen = written(rows, "links"), None
    while True:
        state = rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        rows = written(_through_least(_toward_least(rows).distinct()).distinct(), "links")
    pairs = rows.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.unionByName(rows.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def open_pairs(entries: DataFrame, groups: DataFrame, attributes: DataFrame, condition: Column) -> DataFrame:
    """Pairs (``a`` < ``b``) of nodes that share an entry but no group yet.

    ``entries`` has ``token`` and ``node``, ``groups`` the components found so far.
    Of each token's largest group, only pairs with other groups are formed, so a
    token held by one large group costs nothing more. ``condition`` is on the
    sides ``x`` and ``y``, which carry the ``attributes`` of their nodes.
    """
    placed = entries.join(groups, "node", "left").select("token", "node", F.coalesce("component", "node").alias("group"))
    sizes = placed.groupBy("token", "group").agg(F.count("*").alias("k"))
    largest = F.max_by("group", F.struct("k", "group")).alias("largest")
    several = sizes.groupBy("token").agg(largest, F.count("*").alias("groups")).where("groups > 1")
    rows = written(placed.join(several, "token").join(attributes, "node"), "open-entries")
    apart = (F.col("x.token") == F.col("y.token")) & (F.col("x.group") != F.col("y.group"))
    once = (F.col("y.group") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node"))
    pairs = rows.where(F.col("group") != F.col("largest")).alias("x").join(rows.alias("y"), apart & once & condition)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
