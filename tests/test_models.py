"""Models of several kinds run through the same jobs."""

import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from logsieve.config import fresh_dir
from logsieve.operators.enrich import score_records
from logsieve.operators.models import PipelineLabels
from logsieve.plans import history
from tests.compare import diff

RULE = "CASE WHEN (level_num = 2 AND msg_len >= 26) OR msg_len >= 38 THEN -1 ELSE 1 END"


def stored_rule(spark, kind):
    """The path of the fixed rule, stored as a pipeline or as a Python object."""
    path = fresh_dir(spark, "model")
    if kind == "pipeline":
        PipelineModel([SQLTransformer(statement=f"SELECT *, {RULE} AS prediction FROM __THIS__")]).save(path)
        return path

    class Rule:
        def predict(self, rows):
            return [-1 if (level == 2 and n >= 26) or n >= 38 else 1 for _, n, level in rows]

    local = path.removeprefix("file:")
    import pathlib

    pathlib.Path(local).parent.mkdir(parents=True, exist_ok=True)
    pathlib.Path(local).write_bytes(cloudpickle.dumps(Rule()))
    return path


def test_a_trained_pipeline_labels_records(spark):
    """Made-up training rows: long messages have label 3."""
    rows = spark.createDataFrame([(float(k), float(k), float(k % 3), 3.0 if k > 20 else 1.0) for k in range(40)],
                                 "pid double, msg_len double, level_num double, y double")
    tree = DecisionTreeClassifier(labelCol="y", maxDepth=2)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=["pid", "msg_len", "level_num"], outputCol="features"), tree]).fit(rows)
    records = spark.createDataFrame([("5", 5, 0, "a"), ("35", 35, 1, "b"), ("x", 35, 1, "c"), (None, None, None, "d")],
                                    "pid string, msg_len int, level_num int, prediction string")
    labelled = score_records(records, PipelineLabels(fitted), "label")
    assert [tuple(r) for r in labelled.orderBy("prediction").collect()] == [
        ("5", 5, 0, "a", 1), ("35", 35, 1, "b", 3), ("x", 35, 1, "c", 0), (None, None, None, "d", 0)]
