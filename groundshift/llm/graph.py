"""Connected components of a table of links, by repeated joins that shrink every component to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.session import checkpointed


def _larger_to_least(links: DataFrame) -> DataFrame:
    """For each node, link its larger neighbours to the least of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
    return links.join(least, F.col("a") == F.col("of")).select(F.col("least").alias("a"), "b").distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """For each node, link the node and its smaller neighbours to the least of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least")).select(F.col("b").alias("of"), "least")
    smaller = links.join(least, F.col("b") == F.col("of")).where(F.col("a") != F.col("least"))
    return smaller.select(F.col("least").alias("a"), F.col("a").alias("b")).union(least.select("least", "of")).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre only. Neither step changes such links."""
    ends = links.select(F.col("a").alias("node"), F.lit(0).alias("up")).union(links.select("b", F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or ups = 1 and least = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``links``, with columns ``a``, ``b``.

    Nodes are whole numbers. Repeated links, links in either direction and links of a node to itself are fine.
    """
    pairs = links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    stars = checkpointed(pairs.distinct(), "links")
    while not _all_stars(stars):
        stars = checkpointed(_larger_to_least(stars), "links")
        stars = checkpointed(_smaller_to_least(stars), "links")
    roots = stars.select("a").distinct()
    return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots.select(F.col("a").alias("node"), F.col("a").alias("component")))
