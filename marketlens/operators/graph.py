"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) shrink every component to a star
around its smallest node in O(log n) rounds.  Each round is two grouped
minimums and two joins; a node with very many neighbours is combined
map-side in the minimums and split by adaptive skew-join handling in the
joins.  Each round is checkpointed to the shared folder so the lineage stays
short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.workspace import shared_folder


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbourhood member."""
    sym = _both_ways(edges)
    low = sym.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (sym.where(F.col("b") > F.col("a")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    sym = _both_ways(edges)
    smaller = sym.where(F.col("b") < F.col("a"))
    low = smaller.groupBy("a").agg(F.min("b").alias("m"))
    linked = smaller.join(low, "a")
    out = (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
           .unionByName(low.select("a", F.col("m").alias("b"))))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: ``node``, ``component`` (smallest node of its component).

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``.
    Nodes without edges are their own component.
    """
    shared_folder(nodes.sparkSession)
    current = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.join(current, ["a", "b"], "left_anti").limit(1).count() + \
            current.join(nxt, ["a", "b"], "left_anti").limit(1).count()
        current = nxt
        if changed == 0:
            break
    stars = current.groupBy("a").agg(F.min("b").alias("component"))
    return (nodes.select("node").distinct().join(stars.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
