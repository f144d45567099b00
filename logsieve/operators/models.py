"""Anomaly models of any kind behind one interface.

A model labels the double features (pid, msg_len, level_num). Besides the rule and
the forest of :mod:`logsieve.operators.forest` these can be

* a stored Python object with ``predict(rows)``, such as a scikit-learn estimator,
  which labels whole Arrow batches (:class:`PredictModel`);
* a stored ``pyspark.ml`` pipeline with a ``prediction`` column
  (:class:`PipelineLabels`), which stays in the JVM.
"""

from __future__ import annotations

import functools
import pickle

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.enrich import score_records
from logsieve.sources import fs

# Stored objects ship to every executor once, so their size is checked.
MAX_MODEL_BYTES = 512 << 20


@functools.lru_cache(maxsize=2)
def _unpickled(stored: bytes):
    """The object, once per worker process."""
    return pickle.loads(stored)


class PredictModel:
    """A pickled object whose ``predict`` takes an array of shape (rows, 3) and
    returns an integer label for each row. Load only files that you trust, as
    unpickling runs code."""

    def __init__(self, spark: SparkSession, stored: bytes):
        shipped = spark.sparkContext.broadcast(stored)

        @F.pandas_udf("int")
        def predict(pid: pd.Series, msg_len: pd.Series, level_num: pd.Series) -> pd.Series:
            rows = np.column_stack([x.astype("float64").to_numpy(na_value=np.nan) for x in (pid, msg_len, level_num)])
            labels, whole = np.zeros(len(rows), np.int32), ~np.isnan(rows).any(axis=1)
            if whole.any():
                labels[whole] = _unpickled(shipped.value).predict(rows[whole])
            return pd.Series(labels)

        self._predict = predict

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PredictModel:
        size = fs.data_size(spark, path)[1]
        if size > MAX_MODEL_BYTES:
            raise ValueError(f"the model has {size} bytes; {MAX_MODEL_BYTES} are allowed")
        return cls(spark, bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]))

    def label(self, pid: Column, msg_len: Column, level_num: Column) -> Column:
        return self._predict(pid, msg_len, level_num)


class PipelineLabels:
    """A ``pyspark.ml`` pipeline that reads the columns ``pid``, ``msg_len`` and
    ``level_num`` as doubles and writes ``prediction``."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    def add_labels(self, records: DataFrame, features: dict[str, Column], label_col: str) -> DataFrame:
        """``records`` with the pipeline's labels; missing features read as 0."""
        rows = records.select(F.struct(*records.columns).alias("_record"), *(F.coalesce(x, F.lit(0.0)).alias(n) for n, x in features.items()))
        labelled = self.pipeline.transform(rows)
        others = [F.col(f"_record.{c}") for c in records.columns if c != label_col]
        return labelled.select(*others, F.col("prediction").cast("int").alias(label_col))


def load_model(spark: SparkSession, path: str) -> PredictModel | PipelineLabels:
    """The stored ``pyspark.ml`` pipeline or pickled object under ``path``."""
    if fs.exists(spark, f"{path}/metadata"):
        return PipelineLabels(PipelineModel.load(path))
    return PredictModel.load(spark, path)


def compare_models(records: DataFrame, current, candidate) -> DataFrame:
    """How often the labels of two models meet, per numeric level: ``level_num``,
    ``current_label``, ``candidate_label`` and ``records``."""
    labelled = score_records(score_records(records, current, "current_label"), candidate, "candidate_label")
    return labelled.groupBy("level_num", "current_label", "candidate_label").agg(F.count(F.lit(1)).alias("records"))
