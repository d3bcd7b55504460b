"""Connected components of a graph of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``links`` has two columns of node numbers; the component is its smallest
    node.  Each round hangs a node's larger neighbours, then its smaller ones,
    below the smallest number it sees, until nothing changes; the number of
    rounds grows with the logarithm of the graph.  Only smallest neighbours
    are aggregated, never lists of them, so a node may have any number of
    links.  Every round is checkpointed in the shared folder.
    """
    a, b = links.columns
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .filter("node > low")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.union(stars.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        upper = both.join(least, "node").filter("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        upper = upper.distinct()
        least = upper.groupBy("node").agg(F.min("low").alias("least"))
        lower = upper.join(least, "node").filter("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        stars = lower.union(least.toDF("node", "low")).distinct().checkpoint()
    roots = stars.select(F.col("low").alias("node")).distinct()
    return stars.toDF("node", "component").union(roots.select("node", "node"))


def _digest(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal sets of links."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
