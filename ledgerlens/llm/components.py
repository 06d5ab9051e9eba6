"""Connected components of a distributed graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settle


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Attach to every edge ``(u, v)`` the smallest of ``u`` and its neighbours, as ``m``.

    An aggregate and a join instead of a gathered neighbour list: a hub's
    edges stay spread over tasks.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u").withColumn("m", F.least("u", "m"))


def large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.union(edges.select("v", "u"))
    return _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    hung = _to_smallest(down)
    return hung.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has long columns ``u`` and ``v`` in any direction, with repeats
    and loops allowed.  Returns ``(node, component)``, where the component is
    named by its smallest node.  Nodes without an edge to another node are
    absent.  The number of rounds grows with the logarithm of the longest
    path, and the edges never outnumber the first round's.
    """
    edges = settle(edges.where("u <> v").distinct())
    before = None
    while True:
        edges = settle(small_star(large_star(edges)).where("u <> v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
