"""Raster tiles stored in buckets of their tile key.

All layers of one tile position lie in the same bucket, so grouping or joining tiles by position needs no exchange of
the arrays. The table is written once and read by every later grid run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundshift.operators.raster import TILE_KEY

BUCKETS = 64


def store_tiles(tiles: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``tiles`` as the table ``table`` at ``path``, replacing it, and return the stored table.

    Choose ``buckets`` so that one bucket of arrays fits a task, a few hundred megabytes.
    """
    rows = tiles.repartition(buckets, *TILE_KEY)
    rows.write.mode("overwrite").bucketBy(buckets, *TILE_KEY).sortBy(*TILE_KEY).option("path", path).saveAsTable(table)
    return stored_tiles(tiles.sparkSession, table)


def stored_tiles(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)
