import numpy as np
from pyspark.sql import functions as F

from matchlake.llm.neighbours import nearest_neighbours


def test_equals_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(size=(900, 8)).astype(np.float32)
    vectors[100:400] = vectors[7]  # a large group of equal vectors, whose ties go to the smaller id
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1020, [0.0] * 8, "x"), (1040, [float("nan")] * 8, "x"), (1060, [None] * 8, "x"),
           (1080, [float("inf")] + [1.0] * 7, "x"), (1100, [], "x"), (1120, [1.0], "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, shard string")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, shard_rows=400).toPandas()
    wide = vectors.astype(float)
    assert set(got.query_id) == set(range(0, 900, 20))
    for query, found in got.groupby("query_id"):
        scores = np.einsum("d,nd->n", wide[query], wide)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:5]
        found = found.sort_values("rank")
        assert found.vec_id.tolist() == best.tolist() and found["rank"].tolist() == [1, 2, 3, 4, 5]
        np.testing.assert_allclose(found.score, scores[best], rtol=1e-12)
    loose = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, factor=1.5, shard_rows=400)
    assert loose.join(spark.createDataFrame(got[["query_id", "vec_id"]]), ["query_id", "vec_id"]).count() > 0.7 * len(got)
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
