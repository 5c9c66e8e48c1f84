"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfold.llm.staging import stage


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Point every neighbour above a node at the smallest node in its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Point a node with several smaller neighbours, and those neighbours, at the smallest one."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    others = edges.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node except the roots, which are the smallest of their component.

    ``links(a, b)`` are undirected pairs of longs; pairs of a node with
    itself are ignored. Union by the smallest node alternates over larger and
    smaller neighbours, which flattens every component into a star after a
    number of passes logarithmic in its size. Each pass aggregates before it
    shuffles, so a node with very many links costs no more than another.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stage(pairs, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stage(_merge_roots(_to_smallest(edges)), "links")
