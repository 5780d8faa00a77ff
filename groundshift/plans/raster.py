"""Raster and grid queries: from interferogram tiles to per-cell displacement and cell histories.

The SQL constants state each result the plain way: every pixel exploded, axes joined pixel by pixel and
coherence joined by pixel position. The Spark plans reach the same rows with tile-level joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from groundshift.operators import attributes as attr_ops
from groundshift.operators import grid as grid_ops
from groundshift.operators import raster as ops
from groundshift.operators.projection import to_lonlat, wrap_longitude
from groundshift.plans.attributes import GEOREFERENCE_RESOLVE_SQL, TEMPORAL_BASELINE_SQL, _YMD
from groundshift.session import checkpointed, fresh_output_dir, join_small
from groundshift.sources.tables import Archive, read_table
from groundshift.sources.tile_store import store_tiles, stored_tiles


def _tables(spark, tables_dir):
    a = Archive(spark, tables_dir)
    return a.raster_tiles, a.raster_axes, a.granule_attrs


def layer_select(spark, tables_dir) -> DataFrame:
    return ops.layer_select(Archive(spark, tables_dir).raster_tiles)


def tile_shape_check(spark, tables_dir) -> DataFrame:
    return ops.tile_shape_check(Archive(spark, tables_dir).raster_tiles)


def raster_to_pixels(spark, tables_dir) -> DataFrame:
    return ops.raster_to_pixels(*_tables(spark, tables_dir))


def located_pixels(spark, tables_dir) -> DataFrame:
    return ops.located_pixels(*_tables(spark, tables_dir))


def reproject_pixels(spark, tables_dir) -> DataFrame:
    return ops.reproject_pixels(located_pixels(spark, tables_dir))


def phase_to_displacement(spark, tables_dir, wavelength: float = ops.L_BAND_WAVELENGTH_M) -> DataFrame:
    return ops.phase_to_displacement(reproject_pixels(spark, tables_dir), wavelength)


def valid_pixel_filter(spark, tables_dir) -> DataFrame:
    return ops.valid_pixel_filter(phase_to_displacement(spark, tables_dir))


def coherence_filter(spark, tables_dir, threshold: float = ops.COHERENCE_THRESHOLD) -> DataFrame:
    return ops.coherence_filter(valid_pixel_filter(spark, tables_dir), threshold)


def grid_snap(spark, tables_dir, g: float = grid_ops.GRID_DEG) -> DataFrame:
    return grid_ops.grid_snap(coherence_filter(spark, tables_dir), g)


def _marked_cells(tiles, axes, attrs, g: float = grid_ops.GRID_DEG) -> DataFrame:
    return grid_ops.grid_snap(ops.marked_pixels(tiles, axes, attrs), g)


def grid_median(
    spark, tables_dir, min_pixels: int = grid_ops.MIN_PIXELS, g: float = grid_ops.GRID_DEG, method: str = "counted"
) -> DataFrame:
    """Exact per-cell medians from one pass over the tiles. ``method="counted"`` finds the medians of large cells by
    counting passes; ``method="sorted"`` sorts all pixels globally and picks the middle rows."""
    if method == "sorted":
        return grid_ops.grid_median_sorted(grid_snap(spark, tables_dir, g), min_pixels, g)
    if method != "counted":
        raise ValueError(f"method must be 'counted' or 'sorted', not {method!r}")
    return grid_ops.grid_median(_marked_cells(*_tables(spark, tables_dir), g), min_pixels, g)


def stored_grid_median(spark, tables_dir, table: str | None = None) -> DataFrame:
    """Cell medians from tiles stored by tile key, which need no exchange of the arrays.

    ``table`` names tiles stored earlier; without it, the archive's tiles are stored first, under a fresh name.
    """
    archive = Archive(spark, tables_dir)
    if table is None:
        path = fresh_output_dir(spark, "tile_store")
        tiles = store_tiles(archive.raster_tiles, f"tiles_{path.rsplit('/', 1)[1]}", path)
    else:
        tiles = stored_tiles(spark, table)
    return grid_ops.grid_median(_marked_cells(tiles, archive.raster_axes, archive.granule_attrs))


def misaligned_coherence_retile(spark, tables_dir) -> DataFrame:
    """Reprocessed coherence, which has a tiling of its own, as one array per phase tile."""
    return ops.coherence_retile(Archive(spark, tables_dir).raster_tiles, read_table(spark, tables_dir, "coherence_tiles"))


def approx_cell_median(spark, tables_dir, min_pixels: int = grid_ops.MIN_PIXELS, eps: float = 0.01) -> DataFrame:
    return grid_ops.approx_cell_median(grid_snap(spark, tables_dir), min_pixels, eps)


def granule_cells(archive: Archive, granules: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-cell medians of the given granules (all raster granules when None), checkpointed, and their attributes.

    The granule list restricts tiles, axes and attributes with a semi-join before any pixel exists. The cell
    table is small (one row per granule and grid square) and feeds several branches (labels, dates, outputs),
    so it is written once to the shared checkpoint folder: the pixel pipeline runs once, and a lost executor
    recomputes from the written cells rather than from the tiles.
    """
    tiles, axes, attrs = archive.raster_tiles, archive.raster_axes, archive.granule_attrs
    if granules is not None:
        keys = checkpointed(granules.select("granule_id").distinct(), "granules")
        tiles = join_small(tiles, keys, "granule_id", "left_semi")
        axes = join_small(axes, keys, "granule_id", "left_semi")
        attrs = join_small(attrs, keys, "granule_id", "left_semi")
    return checkpointed(grid_ops.grid_median(_marked_cells(tiles, axes, attrs)), "cells"), attrs


def temporal_baseline(spark, tables_dir) -> DataFrame:
    return attr_ops.temporal_baseline(attr_ops.acquisition_dates(Archive(spark, tables_dir).granule_attrs))


def attach_granule_meta(spark, tables_dir) -> DataFrame:
    return grid_ops.attach_granule_meta(grid_median(spark, tables_dir), temporal_baseline(spark, tables_dir))


def seasonal_cell_motion(spark, tables_dir) -> DataFrame:
    dates = attr_ops.acquisition_dates(Archive(spark, tables_dir).granule_attrs)
    seasons = attr_ops.season_label(dates, season_from="sec_date")
    return grid_ops.seasonal_cell_motion(grid_median(spark, tables_dir), seasons)


def cell_rate_series(spark, tables_dir) -> DataFrame:
    return grid_ops.cell_rate_series(attach_granule_meta(spark, tables_dir))


def overlapping_granule_cells(spark, tables_dir) -> DataFrame:
    return grid_ops.overlapping_granule_cells(grid_median(spark, tables_dir))


LAYER_SELECT_SQL = """
SELECT granule_id, layer,
       CASE WHEN bool_or(pol = 'HH') THEN 'HH' WHEN bool_or(pol = 'VV') THEN 'VV' ELSE '' END AS pol
FROM raster_tiles GROUP BY granule_id, layer
"""

_SELECTED_TILES_SQL = f"""
SELECT DISTINCT ON (t.granule_id, t.layer, t.row0, t.col0) t.*
FROM raster_tiles t JOIN ({LAYER_SELECT_SQL}) c ON c.granule_id = t.granule_id AND c.layer = t.layer AND c.pol = t.pol
"""

TILE_SHAPE_CHECK_SQL = f"""
SELECT granule_id, count(*) AS n_tiles, count(*) FILTER (WHERE len(values) <> height * width) AS n_bad,
       CASE WHEN count(*) FILTER (WHERE len(values) <> height * width) = 0 THEN 'ok' ELSE 'bad_shape' END AS status
FROM ({_SELECTED_TILES_SQL}) GROUP BY granule_id
"""

_GOOD_SQL = f"""
SELECT g.granule_id, g.x_pol, g.y_pol, g.epsg, g.supported,
       EXISTS (SELECT 1 FROM ({LAYER_SELECT_SQL}) c WHERE c.granule_id = g.granule_id AND c.layer = 'coherence') AS has_coherence
FROM ({GEOREFERENCE_RESOLVE_SQL}) g JOIN ({TILE_SHAPE_CHECK_SQL}) s USING (granule_id)
WHERE s.status = 'ok' AND g.x_pol IS NOT NULL AND g.y_pol IS NOT NULL
"""

_AXIS_SQL = """
SELECT granule_id, start + i AS {idx}, arg_min(v, start) AS {name}
FROM (SELECT a.granule_id, a.start, unnest(a.coords) AS v, unnest(range(len(a.coords))) AS i
      FROM (SELECT DISTINCT ON (granule_id, pol, axis, start) * FROM raster_axes) a
      JOIN good ON good.granule_id = a.granule_id AND good.{pol} = a.pol
      WHERE a.axis = '{axis}')
GROUP BY granule_id, start + i
"""

_LAYER_PIXELS_SQL = """
SELECT granule_id, row0 + i // width AS row, col0 + i % width AS col, v AS {name}
FROM (SELECT granule_id, row0, col0, width, unnest(values) AS v, unnest(range(len(values))) AS i
      FROM sel WHERE layer = '{layer}' AND granule_id IN (SELECT granule_id FROM good))
"""

LOCATED_PIXELS_SQL = f"""
WITH good AS ({_GOOD_SQL}),
sel AS ({_SELECTED_TILES_SQL}),
xs AS ({_AXIS_SQL.format(idx='col', name='x', pol='x_pol', axis='x')}),
ys AS ({_AXIS_SQL.format(idx='row', name='y', pol='y_pol', axis='y')}),
ph AS ({_LAYER_PIXELS_SQL.format(name='phase', layer='phase')}),
co AS ({_LAYER_PIXELS_SQL.format(name='coherence', layer='coherence')})
SELECT ph.granule_id, CAST(ph.row AS INTEGER) AS row, CAST(ph.col AS INTEGER) AS col, xs.x, ys.y, ph.phase,
       co.coherence, good.has_coherence, good.epsg, good.supported
FROM ph JOIN good USING (granule_id)
JOIN xs ON xs.granule_id = ph.granule_id AND xs.col = ph.col
JOIN ys ON ys.granule_id = ph.granule_id AND ys.row = ph.row
LEFT JOIN co ON co.granule_id = ph.granule_id AND co.row = ph.row AND co.col = ph.col
WHERE xs.x IS NOT NULL AND ys.y IS NOT NULL
"""

RASTER_TO_PIXELS_SQL = f"""
SELECT granule_id, row, col, x, y, phase, coherence, has_coherence FROM ({LOCATED_PIXELS_SQL})
"""

_LON, _LAT = to_lonlat("x", "y", "epsg")

REPROJECT_PIXELS_SQL = f"""
SELECT granule_id, row, col, {wrap_longitude('_lon')} AS lon, lat, phase, coherence, has_coherence
FROM (SELECT *, {_LON} AS _lon, {_LAT} AS lat FROM ({LOCATED_PIXELS_SQL}) WHERE supported)
"""

_FACTOR = repr(-(ops.L_BAND_WAVELENGTH_M / (4 * math.pi)))

PHASE_TO_DISPLACEMENT_SQL = f"""
SELECT granule_id, row, col, lon, lat, {_FACTOR} * phase * 1000.0 AS disp_mm, coherence, has_coherence
FROM ({REPROJECT_PIXELS_SQL})
"""

VALID_PIXEL_FILTER_SQL = f"""
SELECT * FROM ({PHASE_TO_DISPLACEMENT_SQL}) WHERE abs(disp_mm) < 'inf'::DOUBLE AND disp_mm <> 0
"""

COHERENCE_FILTER_SQL = f"""
SELECT * FROM ({VALID_PIXEL_FILTER_SQL})
WHERE NOT has_coherence OR coalesce(abs(coherence) < 'inf'::DOUBLE AND coherence > 0.3e0, false)
"""

GRID_SNAP_SQL = f"""
SELECT granule_id, row, col, iy, ix, round_even(iy * 0.9e0 * 1000.0, 0) / 1000.0 + 0.0 AS cell_lat,
       round_even(ix * 0.9e0 * 1000.0, 0) / 1000.0 + 0.0 AS cell_lon, disp_mm
FROM (SELECT *, CAST(round_even(lat / 0.9e0, 0) AS BIGINT) AS iy, CAST(round_even(lon / 0.9e0, 0) AS BIGINT) AS ix
      FROM ({COHERENCE_FILTER_SQL}))
"""

GRID_MEDIAN_SQL = f"""
SELECT granule_id, iy, ix, round_even(iy * 0.9e0 * 1000.0, 0) / 1000.0 + 0.0 AS lat,
       round_even(ix * 0.9e0 * 1000.0, 0) / 1000.0 + 0.0 AS lon, median(disp_mm) AS disp_mm, count(*) AS n
FROM ({GRID_SNAP_SQL}) GROUP BY granule_id, iy, ix HAVING count(*) >= 3
"""

ATTACH_GRANULE_META_SQL = f"""
SELECT m.granule_id, m.iy, m.ix, m.disp_mm, m.n, coalesce(b.ref_date, '') AS ref_date, coalesce(b.sec_date, '') AS sec_date,
       CAST(coalesce(b.baseline_days, 12) AS INTEGER) AS baseline_days
FROM ({GRID_MEDIAN_SQL}) m LEFT JOIN ({TEMPORAL_BASELINE_SQL}) b USING (granule_id)
"""

_SEASON = """CASE WHEN month({d}) IN (12, 1, 2) THEN 'Winter' WHEN month({d}) IN (3, 4, 5) THEN 'Spring'
  WHEN month({d}) IN (6, 7, 8) THEN 'Summer' WHEN month({d}) IN (9, 10, 11) THEN 'Fall' ELSE 'annual' END"""

SEASONAL_CELL_MOTION_SQL = f"""
WITH s AS (SELECT granule_id, {_SEASON.format(d=_YMD.format(d='substr(sec_date, 1, 10)'))} AS season
           FROM (SELECT granule_id, sec_date FROM ({TEMPORAL_BASELINE_SQL})))
SELECT m.iy, m.ix, s.season, count(DISTINCT m.granule_id) AS n_granules, median(m.disp_mm) AS median_disp_mm,
       CAST(sum(m.n) AS BIGINT) AS total_pixels
FROM ({GRID_MEDIAN_SQL}) m JOIN s USING (granule_id) GROUP BY m.iy, m.ix, s.season
"""

CELL_RATE_SERIES_SQL = f"""
WITH r AS (SELECT *, {_YMD.format(d='sec_date')} AS d, disp_mm / 10.0 * 365.25 / baseline_days AS rate_cm_yr
           FROM ({ATTACH_GRANULE_META_SQL}) WHERE {_YMD.format(d='sec_date')} IS NOT NULL AND baseline_days <> 0)
SELECT iy, ix, granule_id, sec_date, rate_cm_yr,
       CAST(row_number() OVER (PARTITION BY iy, ix ORDER BY d, sec_date, granule_id) AS INTEGER) AS seq,
       avg(rate_cm_yr) OVER (PARTITION BY iy, ix ORDER BY d, sec_date, granule_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean
FROM r
"""

OVERLAPPING_GRANULE_CELLS_SQL = f"""
SELECT iy, ix, count(*) AS n_granules, min(disp_mm) AS min_disp_mm, max(disp_mm) AS max_disp_mm,
       max(disp_mm) - min(disp_mm) AS spread
FROM ({GRID_MEDIAN_SQL}) GROUP BY iy, ix HAVING count(*) >= 2
"""

MISALIGNED_COHERENCE_RETILE_SQL = f"""
WITH p AS (SELECT * FROM ({_SELECTED_TILES_SQL}) WHERE layer = 'phase'),
best AS (SELECT granule_id, CASE WHEN bool_or(pol = 'HH') THEN 'HH' WHEN bool_or(pol = 'VV') THEN 'VV' ELSE '' END AS pol
         FROM coherence_tiles GROUP BY granule_id),
c AS (SELECT DISTINCT ON (t.granule_id, t.row0, t.col0) t.* FROM coherence_tiles t JOIN best USING (granule_id, pol)),
px AS (SELECT granule_id, row0 + i // width AS r, col0 + i % width AS c, v
       FROM (SELECT granule_id, row0, col0, width, unnest(values) AS v, unnest(range(len(values))) AS i FROM c)),
k AS (SELECT granule_id, row0, col0, height, width, unnest(range(height * width)) AS k FROM p)
SELECT k.granule_id, k.row0, k.col0, k.height, k.width,
       CASE WHEN k.granule_id IN (SELECT granule_id FROM best) THEN list(px.v ORDER BY k.k) END AS coherence
FROM k LEFT JOIN px ON px.granule_id = k.granule_id AND px.r = k.row0 + k.k // k.width AND px.c = k.col0 + k.k % k.width
GROUP BY k.granule_id, k.row0, k.col0, k.height, k.width
"""
