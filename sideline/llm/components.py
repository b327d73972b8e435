"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every linked node: the smallest node reachable.

    ``links`` has columns ``node`` and ``root``; direction and repeats don't
    matter, links with a null end are ignored. Each round moves every node's
    links to its smallest neighbour, so long chains halve and the rounds grow
    with the logarithm of the longest one. All state is in written tables, and
    the minimum of a hub's links is combined before the shuffle."""
    edges = links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    edges = materialize(edges.where("node != root").distinct(), "components")
    while not _settled(edges):
        both = edges.union(edges.select("root", "node"))
        edges = materialize(_to_smallest(both, "root > node"), "components")
        edges = materialize(_to_smallest(edges, "true"), "components")
    return edges.select("node", F.col("root").alias("component")).union(edges.select("root", "root").distinct())


def _to_smallest(edges: DataFrame, moved: str) -> DataFrame:
    """Point a node and those of its neighbours that ``moved`` selects to its
    smallest neighbour (itself included)."""
    nearest = edges.groupBy("node").agg(F.min("root").alias("nearest"))
    nearest = materialize(nearest.withColumn("nearest", F.least("node", "nearest")), "components")
    moves = edges.where(moved).join(nearest, "node").select(F.col("root").alias("node"), F.col("nearest").alias("root"))
    moves = moves.union(nearest.select("node", F.col("nearest").alias("root")))
    return moves.where("node != root").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one root and no root has a root itself."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("root", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or up * down > 0").isEmpty()
