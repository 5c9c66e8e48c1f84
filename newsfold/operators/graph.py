"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfold.sources.scratch import written


def _lift(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    ways = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = ways.groupBy("high").agg(F.min("low").alias("_near")).select("high", F.least("high", "_near").alias("_root"))
    return ways.join(smallest, "high").filter("low > high").select(F.col("low").alias("high"), F.col("_root").alias("low")).distinct()


def _settle(edges: DataFrame) -> DataFrame:
    """Link every node, and its other smaller neighbours, to the smallest of these."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("_root"))
    rest = edges.join(smallest, "high").filter("low <> _root").select(F.col("low").alias("high"), F.col("_root").alias("low"))
    return rest.unionByName(smallest.select("high", F.col("_root").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node in ``links(a, b)`` but the roots, each the smallest of its component.

    Nodes can be of any type that has an order. Two steps alternate until
    nothing changes, which takes a number of rounds logarithmic in the length
    of the longest chain. A node with very many links is aggregated before
    it is shuffled, so it costs no more than the same links spread over many.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        edges = written(edges if before is None else _settle(_lift(edges)), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
