"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows ``X`` stay in their table. Each step multiplies them with a vector and the result
with their transpose, in one pass that returns one number per dimension. The left vectors of the
method have one entry per row, so they are kept as the combinations ``X p`` of the columns that
they are: ``p`` is as short as a row, and making a new left vector orthogonal to all earlier ones
needs no further pass. The singular values and right vectors of the small bidiagonal matrix give
the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.tables import written

# Relative size below which a vector counts as zero or a component as found.
EXACT = 1e-14


def grid_values(vector: Column, steps: int = 64, origin: int = 1_000_000) -> Column:
    """Whole numbers for the entries of a vector: ``steps`` to a unit, zero at ``origin``.

    Null where the vector is null or holds a null or non-finite entry.
    """
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(origin)))


@dataclass(frozen=True)
class Whitening:
    """Components of ``n`` fitted rows with column sums ``sums``; one column of ``basis`` each."""

    n: int
    sums: np.ndarray
    basis: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _scaled_gaps(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance of each entry from its column's mean, exactly."""
    return rows * n - sums


def _totals(table: DataFrame, work: Callable[[np.ndarray], np.ndarray], n: int, sums: np.ndarray) -> np.ndarray:
    """The sum over all rows of what ``work`` returns for blocks of centred rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + work(_scaled_gaps(_matrix(batch.column(0), len(sums)), n, sums) / n)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    parts = table.select("x").mapInArrow(run, "i long, value double")
    return np.array([r["value"] for r in parts.groupBy("i").agg(F.sum("value").alias("value")).orderBy("i").collect()])


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in others:
            vector = vector - (other @ vector) * other
    return vector


def bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, total: float,
                  components: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (as columns) and singular values of a matrix ``X``.

    ``product(p)`` returns the squared length of ``X p`` and ``X' X p``; ``total`` is the sum of all
    squared entries. It ends when the wanted vectors have no residual left and the part of ``X``
    outside the directions tried is too small to hold another as large, or all are tried.
    """
    random, scale = np.random.default_rng(seed), np.sqrt(total)
    right, left, images = [], [], []
    diagonal, above = [], []
    vector = random.normal(size=width)
    vector /= np.linalg.norm(vector)
    link = 0.0
    while True:
        p = vector - link * left[-1] if left else vector
        length, image = product(p)
        for earlier, its_image in zip(left, images):  # orthogonal to every earlier left vector
            share = earlier @ image
            p, image, length = p - share * earlier, image - share * its_image, length - share * share
        alpha = np.sqrt(max(length, 0.0))
        if alpha <= EXACT * scale:  # nothing new in this direction
            alpha, p, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            p, image = p / alpha, image / alpha
        right.append(vector)
        left.append(p)
        images.append(image)
        diagonal.append(alpha)
        vector = _orthogonal(image - alpha * vector, right)
        link = float(np.linalg.norm(vector))
        small = np.diag(diagonal) + np.diag(above, 1)
        turn, values, back = np.linalg.svd(small)
        wanted = min(components, width)
        if len(right) == width:
            break
        if len(right) >= wanted:
            rest = total - np.sum(np.square(values))
            residual = link * np.abs(turn[-1, :wanted])
            if rest < values[wanted - 1] ** 2 and np.all(residual <= EXACT * scale):
                break
        if link <= EXACT * scale:  # the directions so far are closed: go on with a new one
            link, vector = 0.0, _orthogonal(random.normal(size=width), right)
        vector = vector / np.linalg.norm(vector)
        above.append(link)
    return np.array(right).T @ back[:wanted].T, values[:wanted]


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening:
    """Learn the leading components of the whole numbers in the array column ``x``.

    Each distinct row counts once, so many copies of one row do not turn the components. Directions
    in which the rows do not differ are no components: there may be fewer than asked for, or none.
    Null rows take no part, nor do rows shorter than the longest.
    """
    table = written(rows.select("x").where("x is not null").distinct(), "distinct-vectors")
    width = table.agg(F.max(F.size("x"))).first()[0] or 0
    table = table.where(F.size("x") == width)
    if not width:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), None)
    n, *sums = table.agg(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(width))).first()
    sums = np.array(sums, np.int64)
    total = float(_totals(table, lambda x: np.array([np.sum(x * x)]), n, sums)[0])
    if total == 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), None)

    def product(p: np.ndarray) -> tuple[float, np.ndarray]:
        def work(x: np.ndarray) -> np.ndarray:
            along = x @ p
            return np.append(along @ x, along @ along)
        found = _totals(table, work, n, sums)
        return found[-1], found[:-1]

    basis, values = bidiagonalise(product, width, total, components)
    real = values > 1e-10 * values[0]
    basis, variance = basis[:, real], values[real] ** 2 / n

    def spread(x: np.ndarray) -> np.ndarray:
        white = x @ basis / np.sqrt(variance)
        return (white.T @ white).ravel()
    covariance = _totals(table, spread, n, sums).reshape(len(variance), -1) / n
    return Whitening(n, sums, basis, variance, variance * n / total,
                     float(np.abs(covariance - np.eye(len(variance))).max()))


def whiten(rows: DataFrame, fitted: Whitening, id_column: str = "vec_id") -> DataFrame:
    """The whitened coordinates of every row: the id column, ``deviation`` and ``whitened``.

    ``whitened`` has one entry per component, with mean 0 and variance 1 over the fitted rows.
    ``deviation`` is the exact squared distance from the mean, times ``n`` squared; null where it is
    too large for a long. Repeated rows and null ids are kept; rows with a null ``x`` or one of
    another length than the fitted rows are left out, and other columns are ignored.
    """
    n, sums, turn = fitted.n, fitted.sums, fitted.basis / np.sqrt(fitted.variance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = _scaled_gaps(_matrix(batch.column("x"), len(sums)), n, sums)
            white = gaps / n @ turn
            fits = np.sum(np.square(gaps.astype(float)), axis=1) < 2.0**63 - 2.0**40
            edges = np.arange(len(gaps) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.sum(gaps * gaps, axis=1), mask=~fits),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(white.ravel()))], ["id", "deviation", "whitened"])

    id_type = rows.schema[id_column].dataType.simpleString()
    source = rows.select(F.col(id_column).alias("id"), "x").where(F.size("x") == len(sums))
    return (source.mapInArrow(run, f"id {id_type}, deviation long, whitened array<double>")
            .withColumnRenamed("id", id_column))
