"""Exact medians of groups of any size, by counting passes over a written table.

A group is never gathered. Each pass counts a large group's values in equal buckets between the least and the greatest one,
keeps the bucket that holds the middle rank, and starts again between that bucket's own extremes. Only counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundshift.session import checkpointed

# Largest group whose values one task may hold, and the buckets of a counting pass.
MOST_HELD = 100_000
BUCKETS = 4096


def exact_median(rows: DataFrame, keys: list[str], value: str, most_held: int = MOST_HELD) -> DataFrame:
    """``keys``, the exact median of ``value`` under its own name, and the count ``n`` of each group.

    ``rows`` is read several times, so it should be a written table. Keys are never null and values are finite numbers.
    The median of an even number of values is the mean of the two middle ones.
    """
    rows = rows.select(*keys, F.col(value).cast("double").alias(value))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    large = checkpointed(sizes.filter(F.col("n") > most_held), "large_groups")
    small = rows
    if not large.isEmpty():
        # At most one group for every ``most_held`` rows.
        small = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti")
    medians = small.groupBy(*keys).agg(F.median(value).alias(value), F.count(F.lit(1)).alias("n"))
    return medians if large.isEmpty() else medians.unionByName(_select_middle(rows, large, keys, value))


def _bucket(value: str) -> Column:
    """The bucket of a value. The extremes never share one, so every pass narrows the range; halves cannot overflow."""
    share = (F.col(value) / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
    inner = F.least(F.greatest(F.floor(share * BUCKETS), F.lit(0)), F.lit(BUCKETS - 1))
    too_close = F.col("hi") / 2 - F.col("lo") / 2 == 0
    return F.when(F.col(value) == F.col("lo"), 0).when(F.col(value) == F.col("hi"), BUCKETS - 1).when(too_close, 1).otherwise(inner)


def _select_middle(rows: DataFrame, large: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Medians of large groups. ``below`` counts a group's values under the range ``lo`` to ``hi`` that is still searched."""
    middle = F.array_distinct(F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)))
    wanted = large.select(*keys, "n", "lo", "hi", F.explode(middle).alias("rank"), F.lit(0).cast("long").alias("below"))
    by_bucket = Window.partitionBy(*keys, "rank").orderBy("bucket")  # at most ``BUCKETS`` rows
    found = None
    while True:
        done = wanted.filter(F.col("lo") == F.col("hi")).select(*keys, "n", F.col("lo").alias(value))
        found = done if found is None else found.unionByName(done)
        wanted = wanted.filter(F.col("lo") < F.col("hi"))
        if wanted.isEmpty():
            return found.groupBy(*keys, "n").agg(F.avg(value).alias(value)).select(*keys, value, "n")
        counts = (
            rows.join(F.broadcast(wanted), keys)
            .filter(F.col(value).between(F.col("lo"), F.col("hi")))
            .groupBy(*keys, "n", "rank", "below", _bucket(value).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("c"), F.min(value).alias("lo"), F.max(value).alias("hi"))
            .withColumn("upto", F.col("below") + F.sum("c").over(by_bucket))
            .filter((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("c") <= F.col("rank")))
        )
        wanted = checkpointed(counts.select(*keys, "n", "lo", "hi", "rank", (F.col("upto") - F.col("c")).alias("below")), "searched_ranges")
