"""Nearest neighbours by inner product with a vantage-point tree for each shard of the vectors.

Each vector gets one more component so that all have the length of the longest. Among such vectors
the largest inner product with a query is the smallest Euclidean distance, which obeys the triangle
inequality. A tree halves its vectors again and again by their distance to a vantage point and
keeps the range of distances on either side. A leaf is skipped for a query when those ranges put
all of it farther away than the neighbours found so far. Multiplying that bound by ``factor``
skips more; with factor one the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.tables import written

LEAF = 256
QUERY_BLOCK = 512


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products, each summed in the same order, so equal vectors get equal scores."""
    return np.einsum("qd,nd->qn", left, right, optimize=False)


class VantagePointTree:
    """Vectors of one shard with the vantage points and distance ranges of each leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        missing = np.sqrt(np.maximum(longest ** 2 - np.einsum("nd,nd->n", vectors, vectors), 0))
        self._points = np.hstack((vectors, missing[:, None]))
        self.leaves: list[np.ndarray] = []
        self._paths: list[list[tuple[int, float, float]]] = []
        self._vantage: list[int] = []
        self._split(np.arange(len(ids)), [])
        self._vantage_points = self._points[self._vantage]

    def _split(self, rows: np.ndarray, path: list[tuple[int, float, float]]) -> None:
        if len(rows) <= LEAF:
            self.leaves.append(rows)
            self._paths.append(path)
            return
        # The point farthest from any other tells the rest apart best.
        vantage = rows[np.argmax(np.linalg.norm(self._points[rows] - self._points[rows[0]], axis=1))]
        distance = np.linalg.norm(self._points[rows] - self._points[vantage], axis=1)
        order = np.argsort(distance, kind="stable")
        node = len(self._vantage)
        self._vantage.append(int(vantage))
        for half in (order[:len(order) // 2], order[len(order) // 2:]):
            self._split(rows[half], [*path, (node, distance[half[0]], distance[half[-1]])])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The least distance that each query can have to the vectors of each leaf."""
        low = np.zeros((len(queries), len(self.leaves)))
        if self._vantage:
            points = np.hstack((queries, np.zeros((len(queries), 1))))
            squares = (points ** 2).sum(axis=1)[:, None] + (self._vantage_points ** 2).sum(axis=1)
            away = np.sqrt(np.maximum(squares - 2 * points @ self._vantage_points.T, 0))
            for leaf, path in enumerate(self._paths):
                for node, near, far in path:
                    np.maximum(low[:, leaf], np.maximum(near - away[:, node], away[:, node] - far), out=low[:, leaf])
        return low

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, longest: float, factor: float
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, vector id and inner product of the ``k`` nearest of each query."""
        low = self.bounds(queries)
        lengths = np.einsum("qd,qd->q", queries, queries) + longest ** 2
        best = np.full(len(queries), -np.inf)  # inner product of the k-th neighbour so far
        held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

        def visit(leaf: int, asking: np.ndarray) -> None:
            nonlocal held
            rows = self.leaves[leaf]
            scores = _products(queries[asking], self.vectors[rows])
            near = (scores >= best[asking][:, None]) & (ids[asking][:, None] != self.ids[rows])
            q, n = np.nonzero(near)
            found = asking[q], self.ids[rows[n]], scores[q, n]
            q, vec, score = (np.concatenate(pair) for pair in zip(held, found))
            order = np.lexsort((vec, -score, q))
            q, vec, score = q[order], vec[order], score[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q, "left")
            best[q[rank == k - 1]] = score[rank == k - 1]
            held = q[rank < k], vec[rank < k], score[rank < k]

        first = np.argmin(low, axis=1)
        for leaf in np.unique(first):
            visit(leaf, np.flatnonzero(first == leaf))
        slack = 1e-7 * longest
        for leaf in range(len(self.leaves)):
            radius = np.sqrt(np.maximum(lengths - 2 * best, 0))
            asking = np.flatnonzero((first != leaf) & (low[:, leaf] * factor <= radius + slack))
            if len(asking):
                visit(leaf, asking)
        return held


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search_shards(k: int, longest: float, factor: float):
    """Read each shard's vectors, then its queries, and search the tree built in between."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, gathered, tree = None, [], None
        for batch in batches:
            shards, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            edges = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks) != 0)) + 1
            for first, last in zip([0, *edges], [*edges, len(batch)]):
                part = batch.slice(first, last - first)
                ids, vectors = part.column("id").to_numpy(), _matrix(part.column("vector"))
                if shards[first] != shard:
                    shard, gathered, tree = shards[first], [], None
                if not asks[first]:
                    gathered.append((ids, vectors))
                    continue
                if not gathered:
                    continue
                tree = tree or VantagePointTree(*map(np.concatenate, zip(*gathered)), longest)
                for at in range(0, len(ids), QUERY_BLOCK):
                    asked = ids[at:at + QUERY_BLOCK]
                    q, vec, score = tree.search(asked, vectors[at:at + QUERY_BLOCK], k, longest, factor)
                    yield pa.RecordBatch.from_arrays([pa.array(asked[q]), pa.array(vec), pa.array(score)],
                                                     ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0,
                       shard_rows: int = 8192, id_column: str = "vec_id", vector_column: str = "embedding"
                       ) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first and ties to the
    smaller id; all other rows if there are fewer than ``k``. A row is never its own neighbour.
    Vectors that are null, empty, zero, or hold null or non-finite components take no part, and
    vectors of different lengths are never compared. Ids are whole numbers; rows without one are
    ignored, and rows that repeat an id are never neighbours of each other. Other columns are
    ignored.
    """
    usable = vectors.where(F.col(id_column).isNotNull() & is_query.isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), is_query.alias("asks"),
        F.col(vector_column).cast("array<double>").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = usable.withColumn("square", square).where(
        "square > 0 and not isnan(square) and square < double('infinity')")
    usable = written(usable, "vectors")
    longest, total = usable.agg(F.max("square"), F.count("*")).first()
    shards = max(1, -(-total // shard_rows))
    held = usable.select(F.struct(F.size("vector").alias("width"), F.pmod(F.hash("id"), F.lit(shards)).alias("part"))
                         .alias("shard"), F.lit(0).alias("asks"), "id", "vector")
    asked = usable.where("asks").select(
        F.size("vector").alias("width"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"),
        "id", "vector").select(F.struct("width", "part").alias("shard"), F.lit(1).alias("asks"), "id", "vector")
    both = held.unionByName(asked).select(
        (F.col("shard.width").cast("long") * shards + F.col("shard.part")).alias("shard"), "asks", "id", "vector")
    found = (both.repartition("shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(_search_shards(k, math.sqrt(longest or 0), factor),
                         "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
