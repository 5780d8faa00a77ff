"""Observation queries over the published subsidence feeds, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.operators import observations as ops
from groundshift.operators.catalog import current_listings
from groundshift.operators.coverage import scene_coverage
from groundshift.plans.catalog import CURRENT_LISTINGS_SQL, PRODUCT
from groundshift.session import fresh_output_dir
from groundshift.sources.csv_io import write_csv
from groundshift.sources.tables import Archive

# Example selections: the whole map, and a multi-country view.
REGION = "all"
COUNTRIES = ("Orvania", "Kesmere", "Talmesh")
REGIONS = None


def _feed(spark, tables_dir) -> DataFrame:
    return Archive(spark, tables_dir).hotspot_feed


def signed_rate_cm(spark, tables_dir) -> DataFrame:
    return ops.feed_rates(_feed(spark, tables_dir))


def normalize_observations(spark, tables_dir) -> DataFrame:
    return ops.normalize_observations(_feed(spark, tables_dir))


def source_failover(spark, tables_dir, fallback: DataFrame | None = None) -> DataFrame:
    fallback = ops.empty_observations(spark) if fallback is None else fallback
    return ops.source_failover(normalize_observations(spark, tables_dir), fallback)


def hotspot_scene_coverage(spark, tables_dir, product: str = PRODUCT) -> DataFrame:
    """For every published observation, how many current scenes of ``product`` cover it and which is newest."""
    current = current_listings(Archive(spark, tables_dir).catalog_entries).filter(F.col("short_name") == product)
    points = source_failover(spark, tables_dir).select("line_no", "id", "lat", "lon")
    return scene_coverage(points, current).drop("lat", "lon")


def motion_direction(spark, tables_dir) -> DataFrame:
    return ops.motion_direction(normalize_observations(spark, tables_dir))


def severity_class(spark, tables_dir) -> DataFrame:
    return ops.severity_class(source_failover(spark, tables_dir))


def rate_label(spark, tables_dir, unit: str = "cm") -> DataFrame:
    return ops.rate_label(source_failover(spark, tables_dir), unit)


def place_label(spark, tables_dir) -> DataFrame:
    return ops.place_label(source_failover(spark, tables_dir))


def region_filter(spark, tables_dir, region: str = REGION) -> DataFrame:
    return ops.region_filter(source_failover(spark, tables_dir), region).select("line_no", "id", "region", "cm")


def distinct_regions(spark, tables_dir) -> DataFrame:
    return ops.distinct_regions(source_failover(spark, tables_dir))


def selection_extent(spark, tables_dir, region: str = REGION) -> DataFrame:
    return ops.selection_extent(ops.region_filter(source_failover(spark, tables_dir), region))


def rank_by_magnitude(spark, tables_dir, region: str = REGION) -> DataFrame:
    return ops.rank_by_magnitude(ops.region_filter(source_failover(spark, tables_dir), region))


def region_rate_summary(spark, tables_dir) -> DataFrame:
    return ops.region_rate_summary(source_failover(spark, tables_dir))


def region_set_filter(spark, tables_dir, countries=COUNTRIES, regions=REGIONS) -> DataFrame:
    return ops.region_set_filter(source_failover(spark, tables_dir), countries, regions)


def hotspot_report_job(spark, tables_dir, region: str = REGION, unit: str = "cm", fallback: DataFrame | None = None) -> DataFrame:
    """Preferred usable feed, normalised, filtered by region, classified and ranked by magnitude."""
    return ops.hotspot_report(source_failover(spark, tables_dir, fallback), region, unit)


def hotspot_conform(spark, tables_dir, feed_name: str = "curated", out_dir: str | None = None) -> DataFrame:
    """Conform one feed to the published 14 columns and write it as UTF-8 CSV (without line_no)."""
    rows = ops.hotspot_conform(_feed(spark, tables_dir), feed_name)
    write_csv(rows.drop("line_no"), out_dir or fresh_output_dir(spark, "hotspots_csv"))
    return rows


_EDGE = "'^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$'"
_DEC = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _clean(c: str) -> str:
    return f"regexp_replace({c}, {_EDGE}, '', 'g')"


def _num(t: str) -> str:
    return f"(CASE WHEN regexp_extract({t}, {_DEC}, 0) <> '' THEN try_cast(regexp_extract({t}, {_DEC}, 0) AS DOUBLE) END)"


def _short(x: str) -> str:
    return (f"(CASE WHEN {x} = round({x}) AND abs({x}) < 1e15 THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) "
            f"WHEN abs({x}) >= 1e-3 THEN CAST({x} AS VARCHAR) "
            f"ELSE rtrim(rtrim(CAST(CAST({x} AS DECIMAL(38, 20)) AS VARCHAR), '0'), '.') END)")


_FIN = "abs({x}) < 'inf'::DOUBLE"
_SIGNED = "-abs({v} * CASE WHEN coalesce(contains(lower({u}), 'in'), false) THEN 2.54 ELSE 1.0 END)"

SIGNED_RATE_CM_SQL = f"""
SELECT line_no, CASE WHEN {_FIN.format(x='c')} THEN c END AS cm
FROM (SELECT line_no, {_SIGNED.format(v=_num(_clean('coalesce(subsidence_value, value)')), u="coalesce(subsidence_unit, unit, 'cm/year')")} AS c
      FROM hotspot_feed)
"""

NORMALIZE_OBSERVATIONS_SQL = f"""
WITH p AS (
  SELECT line_no, feed, feed_priority,
         {_num(_clean('coalesce(latitude, lat)'))} AS plat,
         {_num(_clean('coalesce(longitude, lon)'))} AS plon,
         {_num(_clean('coalesce(subsidence_value, value)'))} AS v,
         coalesce({_clean('subsidence_unit')}, {_clean('unit')}, 'cm/year') AS u,
         {_num(_clean('baseline_days'))} AS b,
         {_clean('record_id')} AS rid, {_clean('location_name')} AS loc, {_clean('source_label')} AS src,
         {_clean('admin_level_1')} AS reg, {_clean('country')} AS ctry, {_clean('area_name')} AS ar,
         {_clean('postal_code')} AS pc, {_clean('source_url')} AS url, {_clean('observation_notes')} AS nt
  FROM hotspot_feed),
r AS (SELECT *, CASE WHEN lower(u) = 'mm/interval' THEN v / 10.0 * 365.25 / nullif(b, 0.0)
                     ELSE {_SIGNED.format(v='v', u='u')} END AS cm FROM p)
SELECT line_no, feed, feed_priority,
       coalesce(nullif(rid, ''), {_short('plat')} || ',' || {_short('plon')}) AS id,
       coalesce(nullif(loc, ''), 'Unknown') AS place, coalesce(reg, '') AS region, coalesce(ctry, '') AS country,
       coalesce(ar, '') AS area, coalesce(pc, '') AS zip, coalesce(nullif(src, ''), 'Dataset') AS source,
       coalesce(url, '') AS source_url, coalesce(nt, '') AS notes, plat AS lat, plon AS lon, cm
FROM r WHERE {_FIN.format(x='plat')} AND {_FIN.format(x='plon')} AND {_FIN.format(x='cm')}
"""

SOURCE_FAILOVER_SQL = f"""
WITH o AS ({NORMALIZE_OBSERVATIONS_SQL}),
b AS (SELECT feed_priority, feed FROM o ORDER BY feed_priority, feed LIMIT 1)
SELECT o.* FROM o JOIN b USING (feed_priority, feed)
"""

HOTSPOT_SCENE_COVERAGE_SQL = f"""
WITH o AS ({SOURCE_FAILOVER_SQL}), cur AS ({CURRENT_LISTINGS_SQL}),
c AS (SELECT o.line_no, g.granule_id, g.time_start
      FROM o JOIN cur g ON g.short_name = '{PRODUCT}' AND o.lat BETWEEN g.lat_min AND g.lat_max
       AND CASE WHEN g.lon_min <= g.lon_max THEN o.lon BETWEEN g.lon_min AND g.lon_max
                ELSE o.lon BETWEEN g.lon_min AND 180 OR o.lon BETWEEN -180 AND g.lon_max END),
r AS (SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY time_start DESC, granule_id) AS k, count(*) OVER (PARTITION BY line_no) AS n FROM c)
SELECT o.line_no, o.id, coalesce(r.n, 0) AS n_granules, r.granule_id AS latest_granule, r.time_start AS latest_start
FROM o LEFT JOIN r ON r.line_no = o.line_no AND r.k = 1
"""

MOTION_DIRECTION_SQL = f"""
SELECT line_no, CASE WHEN abs(cm) < 0.2 THEN 'stable' WHEN cm < 0 THEN 'subsidence' ELSE 'uplift' END AS direction
FROM ({NORMALIZE_OBSERVATIONS_SQL})
"""

_BUCKET = """CASE WHEN abs(cm) < 0.2 THEN NULL WHEN abs(cm) < 2 THEN 0 WHEN abs(cm) < 7 THEN 1
  WHEN abs(cm) < 15 THEN 2 ELSE 3 END"""
_DIRECTION = "CASE WHEN abs(cm) < 0.2 THEN 'stable' WHEN cm < 0 THEN 'subsidence' ELSE 'uplift' END"

SEVERITY_CLASS_SQL = f"""
SELECT line_no, cm, {_DIRECTION} AS direction, CAST({_BUCKET} AS INTEGER) AS severity_bucket FROM ({SOURCE_FAILOVER_SQL})
"""

_RATE_TEXT = ("(CASE WHEN cm > 0 THEN '+' WHEN cm < 0 THEN '-' ELSE '' END) || "
              "printf('%.1f', round(CAST(CAST(abs(cm) AS VARCHAR) AS DECIMAL(38, 20)), 1)) || ' cm/yr'")

RATE_LABEL_SQL = f"""
SELECT line_no, {_RATE_TEXT} AS rate_text FROM ({SOURCE_FAILOVER_SQL})
"""

PLACE_LABEL_SQL = f"""
SELECT line_no, concat_ws(', ', nullif(area, ''), nullif(region, ''), nullif(country, '')) AS popup_line,
       concat_ws(' · ', nullif(area, ''), nullif(region, ''), nullif(country, '')) AS card_line,
       CASE WHEN zip <> '' THEN 'Postal ' || zip ELSE '' END AS postal_line
FROM ({SOURCE_FAILOVER_SQL})
"""

REGION_FILTER_SQL = f"""
SELECT line_no, id, region, cm FROM ({SOURCE_FAILOVER_SQL})
"""

DISTINCT_REGIONS_SQL = f"""
SELECT region, CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS position
FROM (SELECT DISTINCT region FROM ({SOURCE_FAILOVER_SQL}) WHERE region <> '')
"""

SELECTION_EXTENT_SQL = f"""
SELECT count(*) AS n, min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max
FROM ({SOURCE_FAILOVER_SQL})
"""

RANK_BY_MAGNITUDE_SQL = f"""
SELECT line_no, id, cm, CAST(row_number() OVER (ORDER BY abs(cm) DESC, id, line_no) AS INTEGER) AS rank
FROM ({SOURCE_FAILOVER_SQL})
"""

REGION_RATE_SUMMARY_SQL = f"""
SELECT region, count(*) AS n, min(cm) AS min_cm, max(cm) AS max_cm, avg(cm) AS mean_cm,
       count(*) FILTER (WHERE {_DIRECTION} = 'stable') AS n_stable,
       count(*) FILTER (WHERE {_DIRECTION} = 'subsidence') AS n_subsidence,
       count(*) FILTER (WHERE {_DIRECTION} = 'uplift') AS n_uplift
FROM ({SOURCE_FAILOVER_SQL}) GROUP BY region
"""

REGION_SET_FILTER_SQL = f"""
SELECT line_no, id, country, region, cm FROM ({SOURCE_FAILOVER_SQL})
WHERE country IN ('Orvania', 'Kesmere', 'Talmesh')
"""

HOTSPOT_REPORT_JOB_SQL = f"""
SELECT line_no, id, place, region, country, cm, {_DIRECTION} AS direction, CAST({_BUCKET} AS INTEGER) AS severity_bucket,
       {_RATE_TEXT} AS rate_text, CAST(row_number() OVER (ORDER BY abs(cm) DESC, id, line_no) AS INTEGER) AS rank
FROM ({SOURCE_FAILOVER_SQL})
"""

HOTSPOT_CONFORM_SQL = """
SELECT line_no, coalesce(record_id, '') AS record_id, coalesce(location_name, '') AS location_name,
       coalesce(country, '') AS country, coalesce(admin_level_1, '') AS admin_level_1,
       coalesce(area_type, '') AS area_type, coalesce(area_name, '') AS area_name,
       coalesce(postal_code, '') AS postal_code, coalesce(latitude, '') AS latitude,
       coalesce(longitude, '') AS longitude, coalesce(subsidence_value, '') AS subsidence_value,
       coalesce(subsidence_unit, '') AS subsidence_unit, coalesce(source_label, '') AS source_label,
       coalesce(source_url, '') AS source_url, coalesce(observation_notes, '') AS observation_notes
FROM hotspot_feed WHERE feed = 'curated'
"""


def published_hotspot_report(
    spark, tables_dir, feed_name: str = "curated", region: str = REGION, unit: str = "cm", out_dir: str | None = None
) -> DataFrame:
    """Publish one feed as the hotspot CSV, then load that file as the map does and build the ranked report.

    The CSV is written with the published 14 columns, read back with every field as text, normalised,
    classified and ranked; so the report shows exactly what a reader of the published file sees.
    """
    from groundshift.sources.files import read_hotspot_csv

    path = out_dir or fresh_output_dir(spark, "published_hotspots")
    write_csv(ops.hotspot_conform(_feed(spark, tables_dir), feed_name).drop("line_no"), path)
    loaded = read_hotspot_csv(spark, path, feed_name, 1)
    return ops.hotspot_report(ops.normalize_observations(loaded), region, unit)
