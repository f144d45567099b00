"""Record enrichment: message length, numeric level, event time and model label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions import logline, timefmt


def enrich_logs(parsed: DataFrame, model, date_order: str = "dmy") -> DataFrame:
    """Add ``msg_len``, ``level_num``, ``timestamp`` and ``is_anomaly`` to parsed rows.

    ``model`` is any object with ``label(pid, msg_len, level_num) -> Column``
    taking double features (see :mod:`logsieve.operators.forest`). Rows
    without a numeric pid, a known level or a message are left unscored (0).
    """
    staged = parsed.withColumns(
        {
            "msg_len": logline.message_length(F.col("message")),
            "level_num": logline.level_num(F.col("level")),
            "timestamp": timefmt.log_event_ts(F.col("date"), F.col("time"), date_order),
        }
    )
    return score_records(staged, model, "is_anomaly")


def score_records(records: DataFrame, model, label_col: str = "is_anomaly") -> DataFrame:
    """Label records with ``model``; 0 where the features cannot be formed.

    A model gives its labels as a column, or adds them to the rows itself
    (``add_labels``, see :mod:`logsieve.operators.models`).
    """
    pid = logline.numeric_pid(F.col("pid"))
    msg_len = F.col("msg_len").cast("double")
    level = F.col("level_num").cast("double")
    valid = pid.isNotNull() & msg_len.isNotNull() & level.isNotNull()
    if hasattr(model, "add_labels"):
        records = model.add_labels(records, {"pid": pid, "msg_len": msg_len, "level_num": level}, label_col)
        label = F.col(label_col)
    else:
        label = model.label(pid, msg_len, level)
    return records.withColumn(label_col, F.when(valid, label).otherwise(F.lit(0)).cast("int"))
