"""Connected components of large undirected graphs with DataFrame joins and aggregates.

The algorithm alternates the large-star and small-star steps of Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (SoCC 2014). Each round
is two aggregations and two equi-joins over the edge list, and the number of rounds grows with the
logarithm of the component size, not its diameter. Edges are kept as ``(hi, lo)`` with ``hi > lo``.
When the rounds end, every edge points from a node straight to the smallest node of its component.

Lineage is cut with reliable checkpoints, so a lost executor recomputes one step, not the whole
loop. The smallest neighbours are checkpointed before they are joined back: adaptive execution
splits a hot key of a join only when no aggregate on that key stands below it, and the root of a
giant component is such a key. The only value the driver sees is one emptiness check per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import work_root


def _normalise(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .filter(F.col("hi") != F.col("lo")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "node").checkpoint()
    joined = edges.join(smallest, edges["lo"] == smallest["node"], "left")
    return joined.select("hi", F.coalesce(F.col("m"), F.col("lo")).alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    joined = edges.join(smallest, "hi")
    to_root = joined.select(F.col("hi"), F.col("m").alias("lo"))
    siblings = joined.filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return to_root.unionByName(siblings).distinct()


def _unconverged(edges: DataFrame) -> bool:
    """True while some edge points to a node that is not a root, or a node has two parents.

    Both tests run as one job: a grouped count of each node as child and as parent.
    """
    roles = (edges.select(F.col("hi").alias("node"), F.lit(1).alias("as_child"), F.lit(0).alias("as_parent"))
             .unionByName(edges.select(F.col("lo").alias("node"), F.lit(0).alias("as_child"),
                                       F.lit(1).alias("as_parent"))))
    per_node = roles.groupBy("node").agg(F.sum("as_child").alias("c"), F.sum("as_parent").alias("p"))
    return not per_node.filter((F.col("c") > 1) | ((F.col("c") > 0) & (F.col("p") > 0))).isEmpty()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = 64) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the same type. Nodes
    without edges are their own component. Returns ``node``, ``component``.
    """
    work_root(spark)
    current = _normalise(edges).checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current).checkpoint()).checkpoint()
        if not _unconverged(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    out = nodes.select("node").distinct().join(labels, "node", "left")
    return out.select("node", F.coalesce("component", "node").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size`` from an aggregate joined back on the component.

    A giant component is one hot key on the joined side; the other side has one row per
    component and is checkpointed first, so that adaptive execution can split the hot key.
    """
    work_root(labels.sparkSession)
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size")).checkpoint()
    return labels.join(sizes, "component").select("node", "component", "component_size")
