"""Movement layers for maps: daily movement per grid cell, and seasonal movement per administrative area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from groundshift.operators import motion as ops
from groundshift.plans import raster as raster_plans
from groundshift.plans.raster import ATTACH_GRANULE_META_SQL, CELL_RATE_SERIES_SQL, _SEASON, _YMD
from groundshift.plans.spatial import INSIDE_SQL
from groundshift.sources.tables import Archive, read_table


def daily_motion_job(spark, tables_dir) -> DataFrame:
    """Mean daily displacement of every grid cell on each day that interferograms span."""
    return ops.daily_motion(raster_plans.attach_granule_meta(spark, tables_dir))


def area_motion_job(spark, tables_dir, level: str = "state") -> DataFrame:
    """Median rate per season of every state (or ``county``, ``zip``) that holds measured cells."""
    return ops.area_motion(raster_plans.cell_rate_series(spark, tables_dir), Archive(spark, tables_dir).boundaries, level)


def reference_check_job(spark, tables_dir) -> DataFrame:
    """The archive's reference rates beside the rates measured in the same grid cells."""
    return ops.reference_check(read_table(spark, tables_dir, "reference_rows"), raster_plans.cell_rate_series(spark, tables_dir))


DAILY_MOTION_JOB_SQL = f"""
WITH spans AS (
  SELECT iy, ix, disp_mm, least({_YMD.format(d='ref_date')}, {_YMD.format(d='sec_date')}) AS a,
         greatest({_YMD.format(d='ref_date')}, {_YMD.format(d='sec_date')}) AS b
  FROM ({ATTACH_GRANULE_META_SQL})
  WHERE {_YMD.format(d='ref_date')} IS NOT NULL AND {_YMD.format(d='sec_date')} IS NOT NULL),
days AS (SELECT iy, ix, disp_mm / date_diff('day', a, b) AS mm, unnest(generate_series(a + 1, b, INTERVAL 1 DAY)) AS day FROM spans WHERE a < b)
SELECT iy, ix, round_even(iy * 0.9e0 * 1000.0, 0) / 1000.0 + 0.0 AS lat, round_even(ix * 0.9e0 * 1000.0, 0) / 1000.0 + 0.0 AS lon,
       CAST(day AS DATE) AS day, count(*) AS n_granules, avg(mm) AS mm_per_day
FROM days GROUP BY iy, ix, day
"""

AREA_MOTION_JOB_SQL = f"""
WITH ins AS ({INSIDE_SQL}), r AS (
  SELECT *, round_even(iy * 0.9e0 * 1000.0, 0) / 1000.0 + 0.0 AS lat, round_even(ix * 0.9e0 * 1000.0, 0) / 1000.0 + 0.0 AS lon,
         {_SEASON.format(d=_YMD.format(d='sec_date'))} AS season
  FROM ({CELL_RATE_SERIES_SQL}))
SELECT ins.polygon_id, ins.name, r.season, count(DISTINCT (r.iy, r.ix)) AS n_cells, count(DISTINCT r.granule_id) AS n_granules,
       median(r.rate_cm_yr) AS median_rate_cm_yr
FROM r JOIN ins ON ins.lat = r.lat AND ins.lon = r.lon AND ins.level = 'state'
GROUP BY ins.polygon_id, ins.name, r.season
"""

REFERENCE_CHECK_JOB_SQL = f"""
WITH r AS (SELECT iy, ix, count(*) AS n, median(rate_cm_yr) AS measured FROM ({CELL_RATE_SERIES_SQL}) GROUP BY iy, ix),
f AS (SELECT row_id, CASE WHEN abs(subsidence_value) < 'inf'::DOUBLE THEN
               -abs(subsidence_value) * CASE WHEN lower(coalesce(subsidence_unit, '')) LIKE '%in%' THEN 2.54e0 ELSE 1e0 END END AS published,
             CASE WHEN abs(lat) < 'inf'::DOUBLE AND abs(lon) < 'inf'::DOUBLE THEN CAST(round_even(lat / 0.9e0, 0) AS BIGINT) END AS iy,
             CASE WHEN abs(lat) < 'inf'::DOUBLE AND abs(lon) < 'inf'::DOUBLE THEN CAST(round_even(lon / 0.9e0, 0) AS BIGINT) END AS ix
      FROM reference_rows)
SELECT f.row_id, f.published AS published_cm_yr, f.iy, f.ix, coalesce(r.n, 0) AS n_granules, r.measured AS measured_cm_yr,
       r.measured - f.published AS difference
FROM f LEFT JOIN r ON r.iy = f.iy AND r.ix = f.ix
"""
