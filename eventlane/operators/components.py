"""Connected components of an edge table in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.session import materialize, settle


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them.

    `edges` holds (node, near).  A node with very many neighbours is one row in the grouped
    minimum, and its edges can be split over tasks in the join.
    """
    least = edges.groupBy("node").agg(F.min("near").alias("low"))
    return edges.join(least, "node")


def _is_settled(edges: DataFrame) -> bool:
    """True when every node has one edge, to a node that has none itself: one star per component."""
    ends = edges.select(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("near").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    Returns (node, component) for each node that has an edge to another one.  Edges with a null
    end and self-links are ignored.  Alternates two kinds of rounds, which connect a node's larger
    neighbours, then its smaller ones, to the smallest neighbour; the edges end up as one star per
    component.  A chain of n nodes takes about log n rounds.  Each round is written to the
    checkpoint folder, so a lost executor repeats one round at most.
    """
    return settle(edges.sparkSession, "components", lambda: _components(edges, left, right))


def _components(edges: DataFrame, left: str, right: str) -> DataFrame:
    a, b = F.col(left), F.col(right)
    e = edges.where(a.isNotNull() & b.isNotNull() & (a != b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    e = materialize(e, "components")
    while not _is_settled(e):
        both = e.unionByName(e.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _to_smallest(both).where("near > node").select(
            F.col("near").alias("node"), F.least("low", "node").alias("near"))
        near = _to_smallest(large.distinct())
        small = near.where("near > low").select(F.col("near").alias("node"), F.col("low").alias("near")) \
            .unionByName(near.select("node", F.col("low").alias("near"))).distinct()
        e = materialize(small, "components")
    return e.unionByName(e.select(F.col("near").alias("node"), "near").distinct()).select(
        "node", F.col("near").alias("component"))
