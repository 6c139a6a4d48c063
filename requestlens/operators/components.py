"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.sources.staged import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Every round
    hangs each node's larger neighbours, then its smaller ones, on the smallest
    neighbour. Minima combine before they are shuffled, so a node with very many
    links is no problem, and the rounds needed grow with the logarithm of a
    component's width. Links of a node to itself are allowed; an empty table
    gives an empty result.
    """
    edges = stored(links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.union(least.filter("a > m")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        joined = stored(smaller.filter("a > b").union(least).distinct(), "links")
        # Finished when no node hangs on two others and no node in the middle of a chain is left.
        parents, children = joined.groupBy("a").count(), joined.select(F.col("b").alias("a")).distinct()
        if parents.filter("count > 1").isEmpty() and joined.join(children, "a", "left_semi").isEmpty():
            nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
            return nodes.join(joined.toDF("node", "component"), "node", "left").select(
                "node", F.coalesce("component", "node").alias("component")
            )
        edges = joined
