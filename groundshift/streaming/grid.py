"""Incremental displacement grid: as listings arrive, recompute the grid rows of the granules they name.

Each micro-batch first adds its listings to a layered catalog. Every granule that the batch names is then decided by its
current listing over all batches so far: with the displacement product and a granule-file link its cells are recomputed
from its tiles, otherwise it has no rows. Either way the result replaces the granule's earlier rows as a whole, so a
revision can withdraw a granule, and an old listing that arrives late changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from groundshift.operators.catalog import asset_manifest
from groundshift.plans.catalog import AS_OF, PRODUCT
from groundshift.plans.jobs import labelled_grid_rows
from groundshift.plans.raster import granule_cells
from groundshift.plans.spatial import SOURCE_LABEL
from groundshift.schemas import GRID_ROW_COLUMNS, GRID_ROW_SCHEMA
from groundshift.session import checkpointed, scratch_scope
from groundshift.sources.tables import Archive, table_path
from groundshift.streaming.catalog import merge_listings, newest
from groundshift.streaming.runner import (
    DEFAULT_COMPACT_EVERY,
    file_stream,
    layer_parts,
    run_until_caught_up,
    stream_root,
    write_layer,
)

GRID_TABLE_COLUMNS = ("granule_id",) + GRID_ROW_COLUMNS


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per granule, the rows of the latest batch that named it."""
    latest = rows.groupBy("granule_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["granule_id", "batch_id"], "left_semi")


def refresh_granules(
    spark: SparkSession, tables_dir: str, root: str, product: str, source: str, as_of, season_from: str, compact_every: int
):
    """A ``foreachBatch`` handler that replaces the grid rows of the batch's granules."""
    archive = Archive(spark, tables_dir)
    add_listings = merge_listings(f"{root}/catalog", compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_listings(batch, batch_id)
        with scratch_scope(spark):
            named = checkpointed(batch.select("granule_id").distinct(), "named")
            known = newest(spark.read.parquet(*layer_parts(spark, f"{root}/catalog", batch_id)))
            known = known.join(named, "granule_id", "left_semi").filter(F.col("short_name") == F.lit(product))
            cells, attrs = granule_cells(archive, checkpointed(asset_manifest(known).select("granule_id"), "granules"))
            rows = labelled_grid_rows(cells, attrs, archive.boundaries, source, as_of, season_from)
            rows = named.join(rows.select(*GRID_TABLE_COLUMNS, F.lit(True).alias("found")), "granule_id", "left")
            rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            write_layer(rows, f"{root}/grid", batch_id, latest_rows, compact_every)

    return handle


def current_grid(spark: SparkSession, root: str) -> DataFrame | None:
    """The grid rows that the batches so far have left in force."""
    parts = layer_parts(spark, f"{root}/grid")
    return latest_rows(spark.read.parquet(*parts)).filter("found").select(*GRID_TABLE_COLUMNS) if parts else None


def grid_refresh_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    files_per_trigger: int | None = None,
    product: str = PRODUCT,
    label: str = SOURCE_LABEL,
    as_of=AS_OF,
    season_from: str = "as_of",
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> DataFrame:
    """Run the grid refresh until every arrived listing is processed, and return the current grid rows.

    ``source`` is where listings arrive (the archive's ``catalog_entries`` by default); tiles, axes,
    attributes and boundaries are read from ``tables_dir``. Calling again with the same ``out_dir`` resumes.
    """
    root = stream_root(spark, "grid_refresh", out_dir)
    stream = file_stream(spark, source or table_path(tables_dir, "catalog_entries"), files_per_trigger)
    handle = refresh_granules(spark, tables_dir, root, product, label, as_of, season_from, compact_every)
    run_until_caught_up(stream, handle, f"{root}/checkpoint", "grid_refresh")
    grid = current_grid(spark, root)
    if grid is None:
        schema = StructType([StructField("granule_id", StringType()), *GRID_ROW_SCHEMA.fields])
        return spark.createDataFrame([], schema)
    return grid
