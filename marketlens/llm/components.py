"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a long, b long``).

    ``component`` is the smallest node reachable. Rounds of large-star and
    small-star steps point nodes at ever smaller neighbours until each node
    points at its component's smallest; the number of rounds grows with the
    logarithm of the longest path. Each round is written to the shared
    folder. A node with very many neighbours is combined before the shuffle
    and split by adaptive execution in the join.
    """
    edges = stage(edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct(), "edges")
    while _unsettled(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return edges.select("node", F.col("parent").alias("component")).union(roots.distinct())


def _unsettled(edges: DataFrame) -> bool:
    """Whether a node has two parents or a parent of its own."""
    parents = edges.select(F.col("parent").alias("node"), F.lit(0).alias("own"),
                           F.lit(1).alias("child")).distinct()
    roles = edges.select("node", F.lit(1).alias("own"), F.lit(0).alias("child")).union(parents)
    return not roles.groupBy("node").agg(
        F.sum("own").alias("own"), F.sum("child").alias("child")).where("own + child > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at its least neighbour or itself."""
    both = edges.union(edges.select("parent", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("least"))
    return both.join(least, "node").where("parent > node").select(
        F.col("parent").alias("node"), F.col("least").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the least of them."""
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    moved = edges.join(least, "node").where("parent != least").select(
        F.col("parent").alias("node"), F.col("least").alias("parent"))
    return moved.union(least.select("node", "least")).distinct()
