"""Distinct process ids of any time range, from stored summaries that merge.

A HyperLogLog sketch per UTC hour estimates the distinct pids of that hour, and
sketches of several hours merge into one. Blocks of 2, 4, 8, ... aligned hours are
stored as well, so a range of n hours merges about ``2 * log2(n)`` sketches, not n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches of 2**12 registers have a standard error of about 1.6%.
REGISTER_BITS = 12
# The largest blocks hold 2**20 hours, more than a century.
LEVELS = 20
HOUR = 3600


def _hour_number(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / HOUR).cast("long")


def pid_sketches(logs: DataFrame) -> DataFrame:
    """``level``, ``block`` and ``sketch``: the distinct pids of each block of
    ``2**level`` hours. A NULL pid counts as one more value."""
    pid = F.coalesce(F.concat(F.lit("p"), "pid"), F.lit("null"))  # sketches skip empty text
    timed = logs.where(F.col("timestamp").isNotNull())
    hours = timed.groupBy(_hour_number(F.col("timestamp")).alias("hour")).agg(F.hll_sketch_agg(pid, F.lit(REGISTER_BITS)).alias("sketch"))
    blocks = hours.select("hour", "sketch", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    block = F.expr("shiftright(hour, level)").alias("block")
    return blocks.groupBy("level", block).agg(F.hll_union_agg("sketch").alias("sketch"))


def covering_blocks(first: Column, last: Column) -> Column:
    """The fewest aligned blocks that make up the hours from ``first`` to ``last``."""
    start = F.struct(first.alias("a"), (last + 1).alias("b"), F.array().cast("array<struct<level:int,block:bigint>>").alias("found"))

    def step(at: Column, level: Column) -> Column:
        a, b = at["a"], at["b"]
        block = lambda n: F.array(F.struct(level.cast("int").alias("level"), n.cast("bigint").alias("block")))
        odd = lambda n: n.bitwiseAND(F.lit(1).cast("long")) == 1
        # Below the top, an odd border belongs to no larger block of the range.
        top = level == LEVELS
        left = F.when((a < b) & odd(a) & ~top, block(a)).otherwise(F.array())
        right = F.when((a + odd(a).cast("long") < b) & odd(b) & ~top, block(b - 1)).otherwise(F.array())
        whole = F.when(top & (a < b), F.transform(F.sequence(a, F.greatest(a, b - 1)), lambda n: block(n)[0])).otherwise(F.array())
        up = lambda n: F.shiftright(n, 1)
        return F.struct(up(a + odd(a).cast("long")).alias("a"), up(b).alias("b"), F.concat(at["found"], left, right, whole).alias("found"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(LEVELS)), start, step, lambda at: at["found"])


def unique_pids_by_range(requests: DataFrame, sketches: DataFrame) -> DataFrame:
    """``request_id``, ``first_hour``, ``last_hour`` and the estimated ``unique_pids``
    of each request (``range_from``, ``range_to``), from ``sketches`` alone."""
    asked = requests.select("request_id", _hour_number(F.col("range_from")).alias("first"), _hour_number(F.col("range_to")).alias("last"))
    # Requests for the same hours are answered once.
    ranges = asked.select("first", "last").distinct()
    parts = ranges.select("first", "last", F.explode(covering_blocks(F.col("first"), F.col("last"))).alias("part"))
    merged = parts.select("first", "last", "part.*").join(sketches, ["level", "block"]).groupBy("first", "last").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unique_pids")
    )
    hour = lambda n: F.timestamp_seconds(F.col(n) * HOUR)
    return asked.join(merged, ["first", "last"], "left").select(
        "request_id", hour("first").alias("first_hour"), hour("last").alias("last_hour"), F.coalesce("unique_pids", F.lit(0)).cast("long").alias("unique_pids")
    )
