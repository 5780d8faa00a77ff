"""Boundary and labelling queries: prepared boundaries, containment joins and grid output rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.operators import attributes as attr_ops
from groundshift.operators import grid as grid_ops
from groundshift.operators import observations as obs_ops
from groundshift.operators import spatial as ops
from groundshift.plans import raster as raster_plans
from groundshift.plans.catalog import AS_OF
from groundshift.plans.observations import NORMALIZE_OBSERVATIONS_SQL
from groundshift.plans.raster import ATTACH_GRANULE_META_SQL, GRID_MEDIAN_SQL
from groundshift.schemas import GRID_ROW_SCHEMA
from groundshift.session import fresh_output_dir
from groundshift.sources.csv_io import read_back_typed, write_csv
from groundshift.sources.files import boundary_polygons, boundary_table
from groundshift.sources.tables import Archive, read_table

# Default level for the single-level containment join, and the source label written on measured rows.
JOIN_LEVEL = "county"
SOURCE_LABEL = "LSAR-GUNW"
# Feed whose observations are published.
PUBLISHED_FEED = "curated"


def boundary_prepare_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Prepare boundaries once, write them as a Parquet table, and return the written table."""
    path = out_dir or fresh_output_dir(spark, "prepared_boundaries")
    ops.prepare_boundaries(Archive(spark, tables_dir).boundaries).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def point_in_polygon_join(spark, tables_dir, level: str = JOIN_LEVEL) -> DataFrame:
    archive = Archive(spark, tables_dir)
    cells, _ = raster_plans.granule_cells(archive)
    return ops.point_in_polygon_join(cells, archive.boundaries, level)


def admin_enrichment(spark, tables_dir) -> DataFrame:
    archive = Archive(spark, tables_dir)
    cells, _ = raster_plans.granule_cells(archive)
    return ops.admin_enrichment(cells, archive.boundaries)


def grid_output_rows(spark, tables_dir, source: str = SOURCE_LABEL, as_of=AS_OF, season_from: str = "as_of") -> DataFrame:
    archive = Archive(spark, tables_dir)
    cells, attrs = raster_plans.granule_cells(archive)
    enriched = ops.admin_enrichment(cells, archive.boundaries)
    with_meta = grid_ops.attach_granule_meta(cells, attr_ops.temporal_baseline(attr_ops.acquisition_dates(attrs)))
    return grid_ops.grid_output_rows(enriched, with_meta, source, as_of, season_from)


def union_reference_rows(spark, tables_dir, reference: DataFrame | None = None, **kw) -> DataFrame:
    """Measured grid rows and the caller's ``reference`` rows, if any, repeats kept."""
    return grid_ops.union_reference_rows(grid_output_rows(spark, tables_dir, **kw), reference)


def grid_beside_reference(spark, tables_dir, **kw) -> DataFrame:
    """Measured grid rows beside the archive's table of reference rates."""
    return union_reference_rows(spark, tables_dir, read_table(spark, tables_dir, "reference_rows"), **kw)


def boundary_feature_polygons(spark, tables_dir) -> DataFrame:
    """The raw features of all boundary layers as polygons with ids that are unique across layers."""
    return boundary_polygons(read_table(spark, tables_dir, "boundary_features"))


def boundary_import_job(spark, tables_dir) -> DataFrame:
    """The raw features of all boundary layers as one table for the containment joins; no feature is left out."""
    return boundary_table(read_table(spark, tables_dir, "boundary_features"))


def grid_csv_export(spark, tables_dir, reference: DataFrame | None = None, out_dir: str | None = None, **kw) -> DataFrame:
    """Write the grid rows as CSV (header, 14 fixed columns, folder replaced) and return the rows read back."""
    path = out_dir or fresh_output_dir(spark, "grid_csv")
    write_csv(union_reference_rows(spark, tables_dir, reference, **kw), path)
    return read_back_typed(spark, path, GRID_ROW_SCHEMA)


BOUNDARY_PREPARE_SQL = """
SELECT polygon_id, level, name, CAST(len(rings) AS INTEGER) AS n_rings, CAST(len(flatten(rings)) AS INTEGER) AS n_vertices,
       list_min(list_transform(flatten(rings), lambda p: p.lon)) AS lon_min,
       list_min(list_transform(flatten(rings), lambda p: p.lat)) AS lat_min,
       list_max(list_transform(flatten(rings), lambda p: p.lon)) AS lon_max,
       list_max(list_transform(flatten(rings), lambda p: p.lat)) AS lat_max
FROM boundaries
"""

_EDGES_SQL = """
SELECT polygon_id, level, name, r[i].lon AS x1, r[i].lat AS y1, r[i + 1].lon AS x2, r[i + 1].lat AS y2
FROM (SELECT polygon_id, level, name, r, unnest(range(1, len(r))) AS i
      FROM (SELECT polygon_id, level, name, unnest(rings) AS r FROM boundaries))
"""

# Brute force: every distinct cell centre against every edge of every polygon.
INSIDE_SQL = f"""
SELECT p.lat, p.lon, e.polygon_id, e.level, e.name
FROM (SELECT DISTINCT lat, lon FROM ({GRID_MEDIAN_SQL})) p CROSS JOIN ({_EDGES_SQL}) e
GROUP BY p.lat, p.lon, e.polygon_id, e.level, e.name
HAVING sum(CASE WHEN (e.y1 > p.lat) <> (e.y2 > p.lat)
                 AND p.lon < e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) % 2 = 1
   AND max(CASE WHEN (e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
                 AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) THEN 1 ELSE 0 END) = 0
"""

POINT_IN_POLYGON_JOIN_SQL = f"""
WITH ins AS ({INSIDE_SQL})
SELECT p.lat, p.lon, ins.polygon_id, ins.name
FROM (SELECT DISTINCT lat, lon FROM ({GRID_MEDIAN_SQL})) p
LEFT JOIN ins ON ins.lat = p.lat AND ins.lon = p.lon AND ins.level = 'county'
"""

ADMIN_ENRICHMENT_SQL = f"""
WITH ins AS ({INSIDE_SQL}), c AS ({GRID_MEDIAN_SQL})
SELECT c.*, s.polygon_id AS state_id, s.name AS state, k.polygon_id AS county_id, k.name AS county,
       z.polygon_id AS zip_id, z.name AS zip
FROM c
LEFT JOIN (SELECT * FROM ins WHERE level = 'state') s ON s.lat = c.lat AND s.lon = c.lon
LEFT JOIN (SELECT * FROM ins WHERE level = 'county') k ON k.lat = c.lat AND k.lon = c.lon
LEFT JOIN (SELECT * FROM ins WHERE level = 'zip') z ON z.lat = c.lat AND z.lon = c.lon
"""

GRID_OUTPUT_ROWS_SQL = f"""
SELECT a.granule_id, a.iy, a.ix, a.state_id, a.county_id, a.zip_id, round(a.lat, 5) AS lat, round(a.lon, 5) AS lon,
       round_even(a.disp_mm * 100.0, 0) / 100.0 AS subsidence_value, 'mm/interval' AS subsidence_unit,
       CASE WHEN trim(coalesce(a.county, '') || ' ' || coalesce(a.state, '')) = '' THEN 'Unknown'
            ELSE trim(coalesce(a.county, '') || ' ' || coalesce(a.state, '')) END AS location_name,
       coalesce(a.state, '') AS state, coalesce(a.county, '') AS county, coalesce(a.zip, '') AS zip,
       'Fall' AS season, m.sec_date AS source_date, '{SOURCE_LABEL}' AS source, m.ref_date, m.sec_date, m.baseline_days
FROM ({ADMIN_ENRICHMENT_SQL}) a JOIN ({ATTACH_GRANULE_META_SQL}) m USING (granule_id, iy, ix)
"""

_GRID_COLUMNS = (
    "lat, lon, subsidence_value, subsidence_unit, location_name, state, county, zip, season, source_date, source, "
    "ref_date, sec_date, baseline_days"
)

# Without reference rows from the caller, the union holds the measured rows.
UNION_REFERENCE_ROWS_SQL = f"SELECT {_GRID_COLUMNS} FROM ({GRID_OUTPUT_ROWS_SQL})"

GRID_BESIDE_REFERENCE_SQL = f"{UNION_REFERENCE_ROWS_SQL} UNION ALL SELECT {_GRID_COLUMNS} FROM reference_rows"

# The export writes and reads back exactly the rows of the union.
GRID_CSV_EXPORT_SQL = UNION_REFERENCE_ROWS_SQL
