"""Distributed dense positions over a total order.

A window without ``partitionBy`` would pull every row into one task. Instead the rows are range-partitioned
and sorted by the order, each row gets its index inside its partition from
``monotonically_increasing_id`` (partition id in the upper bits, index in the lower 33), per-partition counts
are summed into offsets, and the small offset table (one row per partition) is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundshift.session import checkpointed


def with_position(df: DataFrame, order: list[Column], name: str = "position", position_type: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Equal positions never repeat and no position is skipped. When ``order`` is not total, rows that tie take
    consecutive positions in an unspecified order. ``position_type`` is ``int`` or, for more than 2^31 rows,
    ``long``.
    """
    # Written once: a second run of the sort could cut its partitions elsewhere, and the offsets would not fit.
    ranked = checkpointed(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ordered",
    )
    ranked = ranked.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast(position_type))
        .drop("_pid", "_mid", "_local", "_offset")
    )
