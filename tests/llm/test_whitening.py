import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm.whitening import bidiagonalise, fit_whitening, grid_values, whiten

TYPES = "vec_id long, embedding array<float>, x string, i int"


def test_equals_the_eigenvectors_of_the_covariance(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(600, 12)) * np.linspace(4, 0.5, 12) @ random.normal(size=(12, 12))).astype("float32")
    vectors[100:400] = vectors[3]  # a large group of copies counts once
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, "a", 1), (901, [float("nan")] * 12, "a", 1), (902, [None] * 12, "a", 1), (903, [float("-inf")] * 12, "a", 1),
           (904, [1.0], "a", 1), (905, [], "a", 1), (None, vectors[5].tolist(), "a", 1)]
    table = spark.createDataFrame(rows + odd, TYPES).select("vec_id", grid_values(F.col("embedding")).alias("x"))
    fitted = fit_whitening(table, components=5)
    grid = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(grid, axis=0)
    gaps = distinct - distinct.mean(axis=0)
    values, basis = np.linalg.eigh(gaps.T @ gaps / len(gaps))
    values, basis = values[::-1], basis[:, ::-1]
    assert fitted.n == len(distinct) and fitted.identity_error < 1e-9
    np.testing.assert_allclose(fitted.explained, values[:5] / values.sum(), rtol=1e-10)
    np.testing.assert_allclose(np.abs(np.sum(fitted.basis * basis[:, :5], axis=0)), 1, atol=1e-12)
    got = whiten(table, fitted).toPandas()
    assert len(got) == 601 and got.vec_id.isna().sum() == 1
    got = got.dropna(subset="vec_id").sort_values("vec_id")
    scaled = grid * len(distinct) - distinct.sum(axis=0)
    assert got.deviation.tolist() == (scaled**2).sum(axis=1).tolist()
    white = scaled / len(distinct) @ fitted.basis / np.sqrt(values[:5])
    np.testing.assert_allclose(np.array(got.whitened.tolist()), white, atol=1e-9)


def test_tables_without_differences_have_no_components(spark):
    table = spark.createDataFrame([(1, [2, 3]), (2, [2, 3]), (3, None)], "vec_id long, x array<long>")
    found = whiten(table, fit_whitening(table)).collect()
    assert [(r["deviation"], r["whitened"]) for r in found] == [(0, []), (0, [])]
    assert whiten(table.limit(0), fit_whitening(table.limit(0))).count() == 0
    line = spark.createDataFrame([(i, [i, -i, 7]) for i in range(9)], "vec_id long, x array<long>")
    assert fit_whitening(line).explained.tolist() == pytest.approx([1.0])


@pytest.mark.parametrize("values", [np.r_[np.full(6, 3.0), np.full(6, 1.0)], np.geomspace(1, 1e-6, 12), np.r_[5.0, np.zeros(11)]])
def test_repeated_and_vanishing_singular_values(values):
    random = np.random.default_rng(4)
    left, right = (np.linalg.qr(random.normal(size=(n, 12)))[0] for n in (80, 12))
    matrix = left * values @ right.T

    def product(p):
        return np.sum((matrix @ p) ** 2), matrix.T @ (matrix @ p)

    basis, found = bidiagonalise(product, 12, np.sum(matrix**2), 8)
    np.testing.assert_allclose(found, values[:8], atol=1e-7)
    np.testing.assert_allclose(basis.T @ basis, np.eye(8), atol=1e-12)
