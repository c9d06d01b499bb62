"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendaflow.sources.snapshots import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Links are rewired in turns: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Components shrink to stars
    in a number of turns that grows with the logarithm of their size, and a
    node with very many links is never gathered in one task.
    """
    edges = written(_ordered(links).distinct())
    before = None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(_rewired(both, F.col("b") > F.col("a")))
        edges = written(_rewired(edges.select(F.col("b").alias("a"), F.col("a").alias("b")), F.lit(True)))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _rewired(neighbours: DataFrame, handed) -> DataFrame:
    """Links from each node's smallest neighbour, or the node itself if smaller, to those handed over."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = neighbours.filter(handed).join(least, "a").select(F.col("least").alias("a"), "b")
    own = least.select(F.col("least").alias("a"), F.col("a").alias("b"))
    return _ordered(moved.union(own)).distinct()
