"""Readers for the archive's Parquet tables.

Every table lives as ``<folder>/<name>.parquet``. Readers return lazy DataFrames, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "catalog_entries",
    "raster_tiles",
    "raster_axes",
    "granule_attrs",
    "boundaries",
    "hotspot_feed",
    "sidecar_docs",
    "search_areas",
    "coherence_tiles",
    "catalog_pages",
    "boundary_features",
    "reference_rows",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Archive:
    """Lazy access to the tables of one archive folder: ``Archive(spark, path).catalog_entries``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
