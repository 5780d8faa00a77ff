"""Whole jobs: the displacement grid run, granule quarantine, the publishing run and its counts.

Each job reads an archive folder and writes its outputs below a fresh folder of the cluster's shared
directory (``spark.checkpoint.dir``) unless the caller names one. Intermediate tables that several branches
read (the per-cell medians) are checkpointed there too, so a lost executor recomputes from the written table
instead of from the raw tiles, and the pixel pipeline runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.operators import attributes as attr_ops
from groundshift.operators import catalog as catalog_ops
from groundshift.operators import footprint as fp
from groundshift.operators import grid as grid_ops
from groundshift.operators import observations as obs_ops
from groundshift.operators import raster as raster_ops
from groundshift.operators import spatial as spatial_ops
from groundshift.operators.metadata import metadata_documents
from groundshift.plans.catalog import AS_OF, FRESHNESS_PRODUCTS, PRODUCT, REPORT_SOURCE
from groundshift.plans.spatial import PUBLISHED_FEED, SOURCE_LABEL, union_reference_rows
from groundshift.functions.dates import utc_stamp
from groundshift.schemas import GRID_ROW_SCHEMA, HOTSPOT_COLUMNS
from groundshift.plans.raster import granule_cells
from groundshift.session import fresh_output_dir, scratch_scope
from groundshift.sources.csv_io import read_back_typed, read_csv_text, write_csv
from groundshift.sources.json_io import write_catalog_report, write_json_lines
from groundshift.sources.outputs import new_run, write_counted_csv
from groundshift.sources.tables import Archive



def searched_granules(archive: Archive, product=PRODUCT, as_of=AS_OF, days_back: int = 90, area_id=None) -> DataFrame:
    """Search step: current listings of ``product`` in the lookback window that meet the area and have a link."""
    current = catalog_ops.current_listings(archive.catalog_entries)
    return catalog_ops.catalog_search(current, archive.search_areas, product, as_of, days_back, area_id)


def labelled_grid_rows(cells: DataFrame, attrs: DataFrame, boundaries: DataFrame, source: str, as_of, season_from: str) -> DataFrame:
    """Cells labelled with admin areas and their granule's dates, shaped as grid output rows."""
    enriched = spatial_ops.admin_enrichment(cells, boundaries)
    meta = grid_ops.attach_granule_meta(cells, attr_ops.temporal_baseline(attr_ops.acquisition_dates(attrs)))
    return grid_ops.grid_output_rows(enriched, meta, source, as_of, season_from)


def displacement_grid_job(
    spark: SparkSession,
    tables_dir: str,
    product: str = PRODUCT,
    as_of=AS_OF,
    days_back: int = 90,
    area_id: int | None = None,
    source: str = SOURCE_LABEL,
    season_from: str = "as_of",
    reference: DataFrame | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The flagship run: search, read tiles, convert, mask, take cell medians, label, write grid rows.

    Returns the rows written below ``out_dir`` (a fresh shared folder by default), read back with the grid
    schema. ``reference`` rows, when the caller gives some, stand beside the measured ones. Each run has a folder of
    its own there; :func:`groundshift.sources.outputs.current_run` names the newest finished one.
    """
    archive = Archive(spark, tables_dir)
    with scratch_scope(spark), new_run(spark, out_dir or fresh_output_dir(spark, "displacement_grid")) as path:
        found = searched_granules(archive, product, as_of, days_back, area_id)
        cells, attrs = granule_cells(archive, found)
        measured = labelled_grid_rows(cells, attrs, archive.boundaries, source, as_of, season_from)
        write_csv(grid_ops.union_reference_rows(measured, reference), path)
    return read_back_typed(spark, path, GRID_ROW_SCHEMA)


# Processing statuses in the order they are checked; a granule gets the first that applies.
QUARANTINE_ORDER = (
    "not_listed",
    "no_link",
    "no_phase",
    "bad_tile_shape",
    "no_axes",
    "unsupported_crs",
    "no_valid_pixels",
    "no_cells",
    "usable",
)


def granule_quarantine(spark: SparkSession, tables_dir: str, product: str = PRODUCT) -> DataFrame:
    """One status per displacement granule: ``usable`` or the first reason it is skipped.

    A displacement granule is a current listing of ``product`` or any granule with raster tiles. Counts come
    from per-granule aggregates (tiles, pixels, cells) left-joined to the granule list, so every granule keeps
    exactly one row whatever stage removed it.
    """
    archive = Archive(spark, tables_dir)
    tiles, axes, attrs = archive.raster_tiles, archive.raster_axes, archive.granule_attrs
    current = catalog_ops.current_listings(archive.catalog_entries).filter(F.col("short_name") == product)
    listed = current.select("granule_id", F.lit(True).alias("listed"))
    linked = catalog_ops.asset_manifest(current).select("granule_id", F.lit(True).alias("has_link"))

    index = raster_ops.tile_index(tiles)
    choice = raster_ops.layer_select(index)
    phase = choice.filter(F.col("layer") == "phase").select("granule_id", F.lit(True).alias("has_phase"))
    shapes = raster_ops.tile_shape_check(index, choice).select("granule_id", "n_tiles", "n_bad")
    geo = attr_ops.georeference_resolve(index, axes, attrs).select(
        "granule_id", (F.col("x_pol").isNotNull() & F.col("y_pol").isNotNull()).alias("has_axes"), "epsg", "supported"
    )
    # Pixel counts per cell, before the minimum-support filter: their sum is the granule's valid pixels and the
    # cells with enough support are the cells it contributes.
    per_cell = (
        grid_ops.grid_snap(raster_ops.displacement_pixels(tiles, axes, attrs, index=index))
        .groupBy("granule_id", "iy", "ix").agg(F.count(F.lit(1)).alias("n"))
    )
    counted = per_cell.groupBy("granule_id").agg(
        F.sum("n").alias("n_valid_pixels"),
        F.count(F.when(F.col("n") >= grid_ops.MIN_PIXELS, 1)).alias("n_cells"),
    )
    granules = listed.join(index.select("granule_id").distinct(), "granule_id", "full")
    joined = (
        granules.join(linked, "granule_id", "left")
        .join(phase, "granule_id", "left")
        .join(shapes, "granule_id", "left")
        .join(geo, "granule_id", "left")
        .join(counted, "granule_id", "left")
    )
    flag = lambda c: F.coalesce(F.col(c), F.lit(False))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    status = (
        F.when(~flag("listed"), "not_listed")
        .when(~flag("has_link"), "no_link")
        .when(~flag("has_phase"), "no_phase")
        .when(count("n_bad") > 0, "bad_tile_shape")
        .when(~flag("has_axes"), "no_axes")
        .when(~flag("supported"), "unsupported_crs")
        .when(count("n_valid_pixels") == 0, "no_valid_pixels")
        .when(count("n_cells") == 0, "no_cells")
        .otherwise("usable")
    )
    return joined.select(
        "granule_id",
        flag("listed").alias("listed"),
        flag("has_link").alias("has_link"),
        count("n_tiles").alias("n_tiles"),
        count("n_bad").alias("n_bad_tiles"),
        F.col("epsg").cast("int").alias("epsg"),
        count("n_valid_pixels").alias("n_valid_pixels"),
        count("n_cells").alias("n_cells"),
        status.alias("status"),
    )


def _counts(**frames: DataFrame) -> DataFrame:
    """One row with a ``bigint`` column per named DataFrame holding its row count.

    Each count is a partial-then-final aggregate of its own input; the single-row results are unioned and
    folded into one row without a join.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n") for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy().agg(*[F.max(F.when(F.col("metric") == name, F.col("n"))).cast("long").alias(name) for name in frames])


def run_summary(
    spark: SparkSession,
    tables_dir: str,
    product: str = PRODUCT,
    as_of=AS_OF,
    days_back: int = 90,
    area_id: int | None = None,
) -> DataFrame:
    """Counts a run reports: granules found by the search, grid rows written, hotspots written, footprint vertices.

    Written rows are counted during the write, so the grid runs once and its files are not read again.
    """
    archive = Archive(spark, tables_dir)
    ident = attr_ops.identification_extract(archive.granule_attrs)
    grid_rows = write_counted_csv(union_reference_rows(spark, tables_dir), fresh_output_dir(spark, "grid_csv"))
    feed = obs_ops.hotspot_conform(archive.hotspot_feed, PUBLISHED_FEED).drop("line_no")
    hotspots = write_counted_csv(feed, fresh_output_dir(spark, "hotspots_csv"))
    counted = _counts(
        granules_found=searched_granules(archive, product, as_of, days_back, area_id),
        footprint_vertices=fp.footprint_vertices(ident),
    )
    return counted.select(
        "granules_found",
        F.lit(grid_rows).cast("long").alias("grid_rows"),
        F.lit(hotspots).cast("long").alias("hotspots"),
        "footprint_vertices",
    )


def hotspot_publish_job(
    spark: SparkSession,
    tables_dir: str,
    feed_name: str = PUBLISHED_FEED,
    products=FRESHNESS_PRODUCTS,
    as_of=AS_OF,
    with_catalog_report: bool = True,
    with_metadata: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the hotspot table, the catalog freshness report and metadata documents; return what was written.

    Each run writes its outputs below a new folder of ``out_dir``, and they become current together (see
    :func:`groundshift.sources.outputs.current_run`). The result has one row per output: its name, path and the number
    of rows (hotspot lines, reported products, metadata documents) read back from it.
    """
    archive = Archive(spark, tables_dir)
    written = []
    with new_run(spark, out_dir or fresh_output_dir(spark, "publish")) as run:
        hot_path = f"{run}/hotspots"
        write_csv(obs_ops.hotspot_conform(archive.hotspot_feed, feed_name).drop("line_no"), hot_path)
        written.append(("hotspots", hot_path, read_csv_text(spark, hot_path, HOTSPOT_COLUMNS)))

        if with_catalog_report:
            report_path = f"{run}/catalog_report"
            freshness = catalog_ops.catalog_freshness(spark, catalog_ops.current_listings(archive.catalog_entries), products)
            write_catalog_report(freshness, report_path, utc_stamp(as_of), REPORT_SOURCE)
            datasets = (
                spark.read.schema("datasets map<string, struct<hits: bigint, sample_titles: array<string>, error: string>>")
                .json(report_path)
                .select(F.explode(F.map_keys("datasets")))
            )
            written.append(("catalog_report", report_path, datasets))

        if with_metadata:
            meta_path = f"{run}/metadata"
            write_json_lines(metadata_documents_of(archive).drop("granule_id"), meta_path)
            written.append(("metadata", meta_path, spark.read.json(meta_path)))

    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        for name, path, df in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metadata_documents_of(archive: Archive) -> DataFrame:
    """One metadata document per granule with identification, read from the granule attributes."""
    attrs = archive.granule_attrs
    ident = attr_ops.identification_extract(attrs)
    return metadata_documents(
        attrs.select("granule_id", "source_file"), ident, fp.footprint_vertices(ident), attr_ops.qa_stats_collect(attrs)
    )


def metadata_pipeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON metadata document per granule (identification, footprint, QA statistics) and return the
    documents read back, with ``granule_id``. Granules without identification are left out, as
    ``identification_rejects`` reports. Each run has a folder of its own below ``out_dir``."""
    docs = metadata_documents_of(Archive(spark, tables_dir))
    with new_run(spark, out_dir or fresh_output_dir(spark, "metadata")) as path:
        write_json_lines(docs, path)
    return spark.read.schema(docs.schema).json(path)
