"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of `links` (a, b) but the roots themselves;
    a component's root is its smallest node. Links of a node to itself are ignored.

    Links are turned toward smaller and smaller neighbours, first from larger
    neighbours, then from smaller ones, until each component is a star around
    its root. Smallest neighbours are aggregated before the shuffle, so a node
    with very many links doesn't burden one task. Each round is checkpointed.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter(F.col("a") != F.col("b")).distinct().checkpoint())
    before = None
    while before != (now := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()):
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.withColumnRenamed("m", "b"))
                 .filter(F.col("a") != F.col("b")).distinct().checkpoint())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
