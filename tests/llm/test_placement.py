import numpy as np
from pyspark.sql import functions as F

from logsieve.llm.neighbours import nearest_neighbours
from logsieve.llm.sharding import write_shards


def test_shards_fit_their_limit_and_keep_all_rows(spark, odd_documents, tmp_path):
    many = odd_documents.where("doc_id is null or doc_id not in (8, 9)").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40))))
    out = write_shards(many, str(tmp_path / "shards"), max_bytes=1000)
    assert out.count() == many.count()
    shards = out.groupBy("shard_id").agg(F.sum("n_bytes").alias("size"), F.max("shard_bytes").alias("told"), F.count("*").alias("k")).collect()
    assert len(shards) > 10
    assert all(s["size"] == s["told"] and (s["size"] <= 1000 or s["k"] == 1) for s in shards)
    assert write_shards(many.where("false"), str(tmp_path / "none")).count() == 0


def test_shards_keep_columns_of_any_name(spark, odd_documents, tmp_path):
    """Rows repeated until they overflow a shard, with columns named like parts of the work."""
    rows = odd_documents.where("doc_id = 1").withColumns({c: F.lit(c) for c in ("hash", "shard", "page", "row", "a.b")})
    many = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200))))
    out = write_shards(many, str(tmp_path / "shards"), max_bytes=1000)
    assert out.columns[: len(many.columns)] == many.columns
    assert out.select("`a.b`", "hash", "shard", "page", "row").distinct().collect() == [("a.b", "hash", "shard", "page", "row")]
    assert out.count() == many.count()


def test_neighbours_against_all_distances(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((600, 16)).astype(np.float32)
    vectors[100:130] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unfit = [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [None] * 16), (0, rows[0][1])]
    table = spark.createDataFrame(rows + unfit, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert len(found) == 60
    exact, hits = vectors.astype(np.float64), 0
    for query in range(0, 600, 100):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        distance[query] = np.inf
        expected = np.lexsort((np.arange(600), distance))[:10]
        got = [r for r in found if r.query_id == query]
        assert all(abs(r.score - distance[r.vec_id]) < 1e-9 for r in got)
        hits += len({r.vec_id for r in got} & set(expected.tolist()))
    assert hits >= 0.9 * 60
    assert [r.vec_id for r in found if r.query_id == 100] == list(range(101, 111))
    assert nearest_neighbours(table.where("false"), F.lit(True)).count() == 0
