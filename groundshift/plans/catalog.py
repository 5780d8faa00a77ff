"""Catalog queries over an archive folder, each with the SQL that states its result.

Each query takes ``(spark, tables_dir)`` plus keyword parameters and returns a lazy DataFrame. The SQL
constants compute the same rows over views named after the tables; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.functions.dates import utc_stamp
from groundshift.operators import catalog as ops
from groundshift.session import fresh_output_dir
from groundshift.sources.json_io import write_catalog_report
from groundshift.sources.csv_io import write_csv
from groundshift.sources.files import page_listings, page_manifest, unparsed_pages
from groundshift.sources.tables import Archive, read_table

# Parameters of the example run: the displacement product, a half-year search range and the run date.
PRODUCT = "LS_L2_GUNW_V1"
RANGE_START = dt.datetime(2026, 1, 1, 0, 0, 0)
RANGE_END = dt.datetime(2026, 6, 30, 23, 59, 59)
AS_OF = dt.date(2026, 11, 30)
# Products polled by the freshness report; the last has no listings in a displacement-only archive.
FRESHNESS_PRODUCTS = ("LS_L2_GUNW_V1", "LS_L2_GOFF_V1", "LS_L2_GCOV_V1", "LS_L3_DISP_V1")
REPORT_SOURCE = "archive catalog"


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_listings(Archive(spark, tables_dir).catalog_entries)


def catalog_filter(spark, tables_dir, product=PRODUCT, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return ops.catalog_filter(current(spark, tables_dir), product, start, end).select("granule_id", "time_start", "time_end")


def asset_manifest(spark, tables_dir) -> DataFrame:
    return ops.asset_manifest(current(spark, tables_dir))


def catalog_page_manifest(spark, tables_dir) -> DataFrame:
    """Download manifest of the granules on stored search pages: per granule, the link on the page harvested last.

    Where one harvest lists a granule several times, the entry with the greatest fields counts.
    """
    listed = page_listings(read_table(spark, tables_dir, "catalog_pages"))
    latest = F.max(F.struct("ingested_at", "short_name", "title", "time_start", "links")).alias("latest")
    return ops.asset_manifest(listed.groupBy("granule_id").agg(latest).select("granule_id", "latest.*"))


def page_manifest_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Download manifest of every granule file on the stored search pages, each once.

    The names of pages that do not parse are written to ``unparsed_pages`` below ``out_dir`` (a fresh shared folder by default).
    """
    pages = read_table(spark, tables_dir, "catalog_pages")
    write_csv(unparsed_pages(pages), f"{out_dir or fresh_output_dir(spark, 'page_manifest')}/unparsed_pages")
    return page_manifest(pages)


def catalog_bbox_join(spark, tables_dir) -> DataFrame:
    return ops.catalog_bbox_join(Archive(spark, tables_dir).search_areas, current(spark, tables_dir))


def latest_per_product(spark, tables_dir, k: int = 5) -> DataFrame:
    return ops.latest_per_product(current(spark, tables_dir), k)


def catalog_freshness(spark, tables_dir, products=FRESHNESS_PRODUCTS, as_of=AS_OF, report_dir: str | None = None) -> DataFrame:
    """Freshness rows per product; also writes the report document to ``report_dir`` (a fresh shared folder by default)."""
    rows = ops.catalog_freshness(spark, current(spark, tables_dir), products)
    write_catalog_report(rows, report_dir or fresh_output_dir(spark, "catalog_report"), utc_stamp(as_of), REPORT_SOURCE)
    return rows


def granule_cap(spark, tables_dir, n: int | None = 5, product=PRODUCT, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return ops.granule_cap(ops.catalog_filter(current(spark, tables_dir), product, start, end), n)


def lookback_window(spark, tables_dir, product=PRODUCT, as_of=AS_OF, days_back: int = 90) -> DataFrame:
    return ops.lookback_window(current(spark, tables_dir), product, as_of, days_back)


def catalog_search(spark, tables_dir, product=PRODUCT, as_of=AS_OF, days_back: int = 90, area_id=None) -> DataFrame:
    archive = Archive(spark, tables_dir)
    return ops.catalog_search(current(spark, tables_dir), archive.search_areas, product, as_of, days_back, area_id)


def catalog_late_listings(spark, tables_dir, days: int = 30) -> DataFrame:
    return ops.catalog_late_listings(current(spark, tables_dir), days)


CURRENT_LISTINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY granule_id ORDER BY ingested_at DESC, short_name DESC, title DESC,
                                 time_start DESC, time_end DESC) AS rn
  FROM catalog_entries)
WHERE rn = 1
"""

CATALOG_FILTER_SQL = f"""
WITH cur AS ({CURRENT_LISTINGS_SQL})
SELECT granule_id, time_start, time_end FROM cur
WHERE short_name = 'LS_L2_GUNW_V1'
  AND time_start <= TIMESTAMP '2026-06-30 23:59:59'
  AND coalesce(time_end, time_start) >= TIMESTAMP '2026-01-01 00:00:00'
"""

ASSET_MANIFEST_SQL = f"""
WITH cur AS ({CURRENT_LISTINGS_SQL}),
m AS (SELECT granule_id, list_filter(links, lambda l: suffix(l.href, '.h5'))[1].href AS url FROM cur)
SELECT granule_id, url, string_split(url, '/')[-1] AS file_name FROM m WHERE url IS NOT NULL
"""

_BOX_PARTS_SQL = """
SELECT {key} AS k, p.x0 AS x0, p.x1 AS x1, lat_min AS y0, lat_max AS y1
FROM (SELECT *, unnest(CASE WHEN lon_min > lon_max
                            THEN [{{'x0': lon_min, 'x1': 180.0}}, {{'x0': -180.0, 'x1': lon_max}}]
                            ELSE [{{'x0': lon_min, 'x1': lon_max}}] END) AS p
      FROM {table}
      WHERE lon_min IS NOT NULL AND lon_max IS NOT NULL AND lat_min IS NOT NULL AND lat_max IS NOT NULL
        AND NOT isnan(lon_min) AND NOT isnan(lon_max) AND NOT isnan(lat_min) AND NOT isnan(lat_max)
        AND lat_min <= lat_max)
"""

CATALOG_BBOX_JOIN_SQL = f"""
WITH cur AS ({CURRENT_LISTINGS_SQL}),
a AS ({_BOX_PARTS_SQL.format(key='area_id', table='search_areas')}),
g AS ({_BOX_PARTS_SQL.format(key='granule_id', table='cur')})
SELECT DISTINCT a.k AS area_id, g.k AS granule_id
FROM a JOIN g ON a.x0 <= g.x1 AND g.x0 <= a.x1 AND a.y0 <= g.y1 AND g.y0 <= a.y1
"""

LATEST_PER_PRODUCT_SQL = f"""
WITH cur AS ({CURRENT_LISTINGS_SQL}),
r AS (SELECT short_name, CAST(row_number() OVER (PARTITION BY short_name ORDER BY time_start DESC, granule_id) AS INTEGER) AS rank,
             granule_id, title, time_start FROM cur)
SELECT * FROM r WHERE rank <= 5
"""

CATALOG_FRESHNESS_SQL = f"""
WITH cur AS ({CURRENT_LISTINGS_SQL}),
p AS (SELECT unnest(['LS_L2_GUNW_V1', 'LS_L2_GOFF_V1', 'LS_L2_GCOV_V1', 'LS_L3_DISP_V1']) AS product),
r AS (SELECT short_name, coalesce(title, '') AS title,
             row_number() OVER (PARTITION BY short_name ORDER BY time_start DESC, granule_id) AS rk FROM cur),
s AS (SELECT short_name, list(title ORDER BY rk) AS titles FROM r WHERE rk <= 3 GROUP BY short_name),
t AS (SELECT short_name, count(*) AS n FROM cur GROUP BY short_name)
SELECT p.product, CAST(least(coalesce(t.n, 0), 5) AS BIGINT) AS hits,
       coalesce(s.titles, []::VARCHAR[]) AS sample_titles, CAST(NULL AS VARCHAR) AS error,
       CAST(coalesce(t.n, 0) AS BIGINT) AS total_granules
FROM p LEFT JOIN t ON t.short_name = p.product LEFT JOIN s ON s.short_name = p.product
"""

GRANULE_CAP_SQL = f"""
WITH f AS ({CATALOG_FILTER_SQL}),
r AS (SELECT granule_id, CAST(row_number() OVER (ORDER BY time_start, granule_id) AS INTEGER) AS position FROM f)
SELECT * FROM r WHERE position <= 5
"""

LOOKBACK_WINDOW_SQL = f"""
WITH cur AS ({CURRENT_LISTINGS_SQL})
SELECT granule_id, TIMESTAMP '2026-09-01 00:00:00' AS window_start, TIMESTAMP '2026-11-30 23:59:59' AS window_end, time_start
FROM cur
WHERE short_name = 'LS_L2_GUNW_V1'
  AND time_start <= TIMESTAMP '2026-11-30 23:59:59'
  AND coalesce(time_end, time_start) >= TIMESTAMP '2026-09-01 00:00:00'
"""

CATALOG_SEARCH_SQL = f"""
WITH w AS ({LOOKBACK_WINDOW_SQL}),
j AS ({CATALOG_BBOX_JOIN_SQL}),
m AS ({ASSET_MANIFEST_SQL}),
area AS (SELECT area_id FROM search_areas WHERE lon_min = -125 AND lat_min = 24 AND lon_max = -66 AND lat_max = 49)
SELECT w.granule_id, w.time_start, m.url, m.file_name
FROM w JOIN m ON m.granule_id = w.granule_id
WHERE w.granule_id IN (SELECT granule_id FROM j WHERE area_id IN (SELECT area_id FROM area))
"""

CATALOG_LATE_LISTINGS_SQL = f"""
WITH cur AS ({CURRENT_LISTINGS_SQL})
SELECT short_name, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(time_start) > 30 * 86400000000) AS n_late,
       max((epoch_us(ingested_at) - epoch_us(time_start)) / 3600000000.0) AS max_delay_hours
FROM cur GROUP BY short_name
"""
