"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """``u, low``: the lowest of each node and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("low"))


def _fingerprint(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (columns ``u``, ``v``):
    the lowest id that can be reached from it.

    Alternates two steps until nothing changes: every node links its higher
    neighbours to its lowest one, then its lower neighbours and itself. Both
    keep the components and end in one star per component, after a number
    of rounds that grows with the logarithm of the graph. Joins are on node
    ids, so a node with very many links can be split over tasks.
    """
    stars = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct())
    before = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        higher = both.join(_lowest_neighbour(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = higher.filter("u > v").distinct()
        low = _lowest_neighbour(large)
        linked = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u > v")
        stars = materialize(linked.unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        now = _fingerprint(stars)
        if now == before:
            break
        before = now
    nodes = stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("id"), "component").distinct())
