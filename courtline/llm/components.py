"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Links each larger neighbour of a node with the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours with the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links``; a component is named by its smallest node.

    ``links`` has two columns of node ids; their order, repeats and links of a node
    with itself don't matter. Large and small stars alternate until every node hangs on
    its component's smallest one, which takes a number of steps that grows with the
    logarithm of the largest component. Minima are taken before the shuffle, and the
    joins are on one node each, which adaptive execution splits where a node is hot.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
