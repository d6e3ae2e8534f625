"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.tables import join_facts, stored


def _neighbours_to_least(edges: DataFrame, total: int) -> DataFrame:
    """Join the greater neighbours of every node to the least node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"),
                                         F.count("*").alias("n")), "least-neighbours")
    return join_facts(both.where("b > a"), least, "a", total).select(
        F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_least(edges: DataFrame, total: int) -> DataFrame:
    """Join every node and its smaller neighbours to the least of them."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n")),
                   "least-neighbours")
    return (join_facts(edges, least, "a", total).select(
        F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        .where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge, from edges
    ``(a, b)`` between integers in any direction, repeats allowed.
    ``component`` is the least node that can be reached.

    Neighbours are joined to ever smaller nodes until every component is a star
    around its least one. The rounds grow with the logarithm of the longest
    path, each handles every edge once, and no task gathers the edges of a node that has
    many of them.
    """
    edges = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = stored(_neighbours_to_least(edges, now[0]), "edges")
        edges = stored(_smaller_to_least(edges, now[0]), "edges")
    least = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(least)
