"""Granule attribute queries: decoded attributes, identification, dates, QA statistics, footprints, georeference."""

from __future__ import annotations

from pyspark.sql import DataFrame

from groundshift.operators import attributes as ops
from groundshift.operators import footprint as fp
from groundshift.plans.catalog import AS_OF
from groundshift.sources.tables import Archive


def attribute_normalize(spark, tables_dir) -> DataFrame:
    return ops.attribute_normalize(Archive(spark, tables_dir).granule_attrs)


def acquisition_dates(spark, tables_dir) -> DataFrame:
    return ops.acquisition_dates(Archive(spark, tables_dir).granule_attrs)


def temporal_baseline(spark, tables_dir) -> DataFrame:
    return ops.temporal_baseline(acquisition_dates(spark, tables_dir))


def season_label(spark, tables_dir, as_of=AS_OF, season_from: str = "as_of") -> DataFrame:
    return ops.season_label(acquisition_dates(spark, tables_dir), as_of, season_from)


def identification_extract(spark, tables_dir) -> DataFrame:
    return ops.identification_extract(Archive(spark, tables_dir).granule_attrs)


def identification_rejects(spark, tables_dir) -> DataFrame:
    return ops.identification_rejects(Archive(spark, tables_dir).granule_attrs)


def qa_stats_collect(spark, tables_dir) -> DataFrame:
    return ops.qa_stats_collect(Archive(spark, tables_dir).granule_attrs)


def footprint_vertices(spark, tables_dir) -> DataFrame:
    return fp.footprint_vertices(identification_extract(spark, tables_dir))


def footprint_center(spark, tables_dir) -> DataFrame:
    return fp.footprint_center(footprint_vertices(spark, tables_dir))


def empty_footprints(spark, tables_dir) -> DataFrame:
    ident = identification_extract(spark, tables_dir)
    return fp.empty_footprints(ident, fp.footprint_vertices(ident))


def georeference_resolve(spark, tables_dir) -> DataFrame:
    a = Archive(spark, tables_dir)
    return ops.georeference_resolve(a.raster_tiles, a.raster_axes, a.granule_attrs)


# UTF-8 text of a BLOB; when it is not valid UTF-8, ASCII bytes are kept and every other byte becomes U+FFFD.
_DECODE = (
    "coalesce(try(decode({b})), array_to_string(list_transform(range(octet_length({b})), lambda i: "
    "CASE WHEN ('0x' || substr(hex({b}), 2 * i + 1, 2))::INTEGER < 128 "
    "THEN chr(('0x' || substr(hex({b}), 2 * i + 1, 2))::INTEGER) ELSE '�' END), ''))"
)

DECODED_ATTRIBUTES_SQL = f"""
SELECT granule_id, path, items, CASE WHEN len(items) = 1 THEN items[1] ELSE CAST(to_json(items) AS VARCHAR) END AS value
FROM (SELECT granule_id, path, list_transform(raw, lambda r: {_DECODE.format(b='r')}) AS items FROM granule_attrs)
"""

ATTRIBUTE_NORMALIZE_SQL = f"""
SELECT DISTINCT granule_id, path, value, items FROM ({DECODED_ATTRIBUTES_SQL})
"""

_P = "/science/LSAR/identification/"

ACQUISITION_DATES_SQL = f"""
SELECT granule_id,
  substr(coalesce(nullif(max(value) FILTER (WHERE path = '{_P}referenceZeroDopplerStartTime'), ''),
                  max(value) FILTER (WHERE path = '{_P}referenceDatetime'), ''), 1, 10) AS ref_date,
  substr(coalesce(nullif(max(value) FILTER (WHERE path = '{_P}secondaryZeroDopplerStartTime'), ''),
                  max(value) FILTER (WHERE path = '{_P}secondaryDatetime'), ''), 1, 10) AS sec_date
FROM ({DECODED_ATTRIBUTES_SQL}) GROUP BY granule_id
"""

_YMD = "CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) END"

TEMPORAL_BASELINE_SQL = f"""
SELECT granule_id, ref_date, sec_date,
       CAST(coalesce(abs(date_diff('day', {_YMD.format(d='ref_date')}, {_YMD.format(d='sec_date')})), 12) AS INTEGER) AS baseline_days
FROM ({ACQUISITION_DATES_SQL})
"""

SEASON_LABEL_SQL = f"""
SELECT granule_id, 'Fall' AS season FROM ({ACQUISITION_DATES_SQL})
"""

_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN try_cast({c} AS INTEGER) END"
_FIELDS = ops.IDENTIFICATION_FIELDS


def _ident_column(f: str) -> str:
    v = f"max(value) FILTER (WHERE path = '{_P}{f}')"
    return (_INT.format(c=v) if f in ops.INTEGER_FIELDS else v) + f" AS {f}"


IDENTIFICATION_EXTRACT_SQL = f"""
SELECT granule_id, {", ".join(_ident_column(f) for f in _FIELDS)}
FROM ({DECODED_ATTRIBUTES_SQL}) WHERE starts_with(path, '{_P}') GROUP BY granule_id
"""

_QA = "^/science/LSAR/QA/data/frequencyA/([^/]+)/([^/]+)$"

QA_STATS_COLLECT_SQL = f"""
SELECT granule_id, pol,
  max(try_cast(value AS DOUBLE)) FILTER (WHERE stat = 'min_value') AS min_value,
  max(try_cast(value AS DOUBLE)) FILTER (WHERE stat = 'max_value') AS max_value,
  max(try_cast(value AS DOUBLE)) FILTER (WHERE stat = 'mean_value') AS mean_value,
  max(try_cast(value AS DOUBLE)) FILTER (WHERE stat = 'sample_stddev') AS sample_stddev
FROM (SELECT granule_id, regexp_extract(path, '{_QA}', 1) AS pol, regexp_extract(path, '{_QA}', 2) AS stat, value
      FROM ({DECODED_ATTRIBUTES_SQL}))
WHERE pol <> '' AND stat IN ('min_value', 'max_value', 'mean_value', 'sample_stddev')
GROUP BY granule_id, pol
"""

_DEC = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

FOOTPRINT_VERTICES_SQL = f"""
WITH ident AS ({IDENTIFICATION_EXTRACT_SQL}),
src AS (SELECT granule_id, boundingPolygon AS t FROM ident
        WHERE t IS NOT NULL AND t <> '' AND contains(t, 'POLYGON') AND regexp_matches(t, '(?s)\\(\\(.*\\)\\)')),
parts AS (SELECT granule_id,
            list_filter(
              list_transform(string_split(regexp_extract(t, '(?s)\\(\\((.*?)\\)\\)', 1), ','),
                             lambda p: regexp_split_to_array(regexp_replace(p, '^\\s+|\\s+$', '', 'g'), '\\s+')),
              lambda q: len(q) >= 2 AND regexp_full_match(q[1], '{_DEC}') AND regexp_full_match(q[2], '{_DEC}')) AS vs
          FROM src),
ex AS (SELECT granule_id, unnest(vs) AS v, unnest(range(len(vs))) AS pos FROM parts)
SELECT granule_id, CAST(pos AS INTEGER) AS pos, CAST(v[2] AS DOUBLE) AS lat, CAST(v[1] AS DOUBLE) AS lon FROM ex
"""

FOOTPRINT_CENTER_SQL = f"""
SELECT granule_id, min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max,
       (min(lat) + max(lat)) / 2 AS center_lat, (min(lon) + max(lon)) / 2 AS center_lon
FROM ({FOOTPRINT_VERTICES_SQL}) GROUP BY granule_id
"""

_PROJ = "/science/LSAR/GUNW/grids/frequencyA/unwrappedInterferogram/projection"

GEOREFERENCE_RESOLVE_SQL = f"""
WITH g AS (SELECT DISTINCT granule_id FROM raster_tiles),
ax AS (SELECT granule_id,
         CASE WHEN bool_or(axis = 'x' AND pol = 'HH') THEN 'HH' WHEN bool_or(axis = 'x' AND pol = '') THEN '' END AS x_pol,
         CASE WHEN bool_or(axis = 'y' AND pol = 'HH') THEN 'HH' WHEN bool_or(axis = 'y' AND pol = '') THEN '' END AS y_pol
       FROM raster_axes GROUP BY granule_id),
pr AS (SELECT granule_id, coalesce(max(value) FILTER (WHERE path = '{_PROJ}@epsg_code'),
                                   max(value) FILTER (WHERE path = '{_PROJ}')) AS t
       FROM ({DECODED_ATTRIBUTES_SQL}) WHERE path IN ('{_PROJ}', '{_PROJ}@epsg_code') GROUP BY granule_id),
e AS (SELECT g.granule_id, ax.x_pol, ax.y_pol,
        coalesce(CASE WHEN regexp_full_match(pr.t, '\\s*[+-]?[0-9]+\\s*') THEN try_cast(trim(pr.t) AS INTEGER) END, 4326) AS epsg
      FROM g LEFT JOIN ax USING (granule_id) LEFT JOIN pr USING (granule_id))
SELECT granule_id, x_pol, y_pol, CAST(epsg AS INTEGER) AS epsg,
       (epsg = 4326 OR epsg IN (3413, 3031) OR epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760) AS supported
FROM e
"""
