"""Isolation forest training, scoring cut-offs and the rule model."""

import math

import pytest
from pyspark.sql import functions as F

from logsieve.operators import forest
from logsieve.sources.tables import read_table


@pytest.fixture(scope="module")
def history(spark, tables_root):
    return read_table(spark, f"{tables_root}/sf0.01", "history_docs")


@pytest.fixture(scope="module")
def trained(history):
    return forest.train_isolation_forest(history, "doc_id", seed=7).cache()


def _nodes(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_seed_same_forest_however_partitioned(history, trained):
    again = forest.train_isolation_forest(history.repartition(5, "pid"), "doc_id", seed=7)
    assert _nodes(again) == _nodes(trained)


def test_forest_shape(trained):
    nodes = {(r["tree"], r["node"]): r for r in trained.collect()}
    assert {t for t, _ in nodes} == set(range(100))
    for (t, n), r in nodes.items():
        if n == 0:
            assert r["node_size"] == 256 and r["depth"] == 0
        assert r["depth"] <= 8
        if r["feature"] is not None:
            left, right = nodes[(t, r["left_node"])], nodes[(t, r["right_node"])]
            assert left["node_size"] + right["node_size"] == r["node_size"]
            assert left["depth"] == right["depth"] == r["depth"] + 1
    assert len({r["cutoff"] for r in nodes.values()}) == 1


def test_cutoff_flags_about_three_percent(spark, history, trained):
    model = forest.ForestModel.from_table(spark, trained)
    scored = forest.score_with_forest(history.where("msg_len IS NOT NULL"), model).where("score IS NOT NULL")
    share = scored.agg(F.avg((F.col("score") > F.lit(model.cutoff)).cast("double"))).first()[0]
    assert 0.02 <= share <= 0.04


def test_long_messages_score_higher(spark, history, trained):
    model = forest.ForestModel.from_table(spark, trained)
    scored = forest.score_with_forest(history.where("msg_len IS NOT NULL"), model).where("score IS NOT NULL")
    long_avg = scored.where("msg_len >= 1000").agg(F.avg("score")).first()[0]
    short_avg = scored.where("msg_len <= 200").agg(F.avg("score")).first()[0]
    assert long_avg > short_avg


def test_average_path_length():
    assert forest.average_path_length(1) == 0.0
    assert forest.average_path_length(2) == 1.0
    assert math.isclose(forest.average_path_length(256), 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_every_row_can_be_drawn_for_a_large_history(spark):
    """300,000 made-up records: each tree gets its full sample, and the cut-off holds over all of them."""
    rows = spark.range(300_000).selectExpr(
        "CAST(id AS STRING) AS doc_id", "CAST(id % 977 AS STRING) AS pid",
        "CAST(20 + pmod(xxhash64(id), 100) + IF(id % 50 = 0, 900, 0) AS INT) AS msg_len", "CAST(id % 3 AS INT) AS level_num",
    )
    nodes = forest.train_isolation_forest(rows, "doc_id", seed=3)
    assert nodes.where("node = 0 AND node_size = 256").count() == 100
    scored = forest.score_with_forest(rows, forest.ForestModel.from_table(spark, nodes))
    assert 0.02 <= scored.selectExpr("avg(int(label = -1))").first()[0] <= 0.04
