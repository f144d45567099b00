"""The live tail: a bounded list of the newest records, as JSON text entries.

Position 0 is the newest entry. The tail is capped (1,000 rows by default),
so decoding, slicing and counting it are small, bounded jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions import tailjson
from logsieve.operators.dashboard import ANOMALY, ranked
from logsieve.schema import RECORD_FIELDS

TAIL_CAPACITY = 1000


def decode_live_tail(tail: DataFrame) -> DataFrame:
    """One typed record per entry, keeping its position."""
    return tail.select(F.col("position"), *tailjson.decode_payload(F.col("payload")))


def encode_tail_records(records: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each record as a tail entry: JSON with every key, true nulls and UTC times."""
    payload = tailjson.encode_payload({name: F.col(name) for name in RECORD_FIELDS})
    return records.select(F.col(id_col), payload.alias("payload"))


def recent_logs(tail: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` entries (the whole tail for 0), decoded, newest first."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    newest = tail if limit == 0 else tail.where(F.col("position") < F.lit(limit))
    return decode_live_tail(newest)


def recent_anomalies(tail: DataFrame, limit: int = 50, label: int = ANOMALY) -> DataFrame:
    """Limit first, then filter: the anomalous entries among the newest ``limit``."""
    return recent_logs(tail, limit).where(F.col("is_anomaly") == F.lit(label))


def tail_stats(tail_records: DataFrame, label: int = ANOMALY) -> DataFrame:
    """Anomalous entries against all others (unscored included); (0, 0) when empty."""
    hit = F.count_if(F.col("is_anomaly") == F.lit(label))
    return tail_records.agg(hit.alias("anomaly"), (F.count(F.lit(1)) - hit).alias("normal"))


def newest_records(records: DataFrame, order: list, capacity: int = TAIL_CAPACITY) -> DataFrame:
    """The ``capacity`` newest rows by ``order`` (descending columns), position 0 newest."""
    top = ranked(records, order, capacity, rank_col="_rank")
    return top.withColumn("position", (F.col("_rank") - 1).cast("int")).drop("_rank")


def rebuild_tail_from_history(history: DataFrame, capacity: int = TAIL_CAPACITY,
                              id_col: str = "doc_id") -> DataFrame:
    """The newest ``capacity`` history records in storage order, position 0 newest."""
    tail = newest_records(history, [F.desc(id_col)], capacity)
    return tail.select("position", id_col, *RECORD_FIELDS)
