"""How usual the order is in which processes write their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions import timefmt


def record_steps(logs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Steps between consecutive records of a pid, counted per pid, day and pair of kinds.

    A record's kind is its level and component; its day is the UTC date of the later
    record. Order is stored time, then ``id_col``. Steps are found within each hour of a
    pid, so a busy pid is spread over tasks; the steps from one hour to the next come
    from the first and last record of each hour.
    """
    kind = F.struct("level", "component")
    hour = timefmt.hour_start(F.col("timestamp"))
    records = logs.select("pid", hour.alias("hour"), F.struct("timestamp", id_col).alias("at"), kind.alias("kind"))
    in_hour = Window.partitionBy("pid", "hour").orderBy("at")
    within = records.select("pid", "hour", F.lag("kind").over(in_hour).alias("before"), F.col("kind").alias("after"))
    ends = records.groupBy("pid", "hour").agg(F.min_by("kind", "at").alias("after"), F.max_by("kind", "at").alias("last"))
    between = ends.select("pid", "hour", F.lag("last").over(Window.partitionBy("pid").orderBy("hour")).alias("before"), "after")
    steps = within.unionByName(between).where(F.col("before").isNotNull())
    return steps.groupBy("pid", timefmt.utc_date(F.col("hour")).alias("day"), "before", "after").agg(
        F.count(F.lit(1)).alias("steps")
    )


def unusual_sequences(logs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per pid and day, how surprising its steps from one kind of record to the next are.

    A step from kind a to b has the surprise ``ln((n(a) + K) / (n(a, b) + 1))``, with the
    number of steps from a, of those to b, and of all kinds. Records without a stored
    time, level, pid or component take no part.
    """
    usable = logs.where(
        F.col("timestamp").isNotNull() & F.col("level").isNotNull() & (F.col("pid") != "") & (F.col("component") != "")
    )
    kinds = usable.select("level", "component").distinct().agg(F.count(F.lit(1))).scalar()
    steps = record_steps(usable, id_col)
    pairs = steps.groupBy("before", "after").agg(F.sum("steps").alias("n"))
    from_kind = F.sum("n").over(Window.partitionBy("before"))
    surprise = pairs.select("before", "after", F.log((from_kind + kinds) / (F.col("n") + 1)).alias("surprise"))
    return steps.join(surprise, ["before", "after"]).groupBy("pid", "day").agg(
        F.sum("steps").alias("steps"),
        (F.sum(F.col("steps") * F.col("surprise")) / F.sum("steps")).alias("mean_surprise"),
        F.max("surprise").alias("max_surprise"),
    )
