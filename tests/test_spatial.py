import pytest

from groundshift.operators import spatial as ops
from groundshift.plans import spatial as q

from .compare import assert_same, duck, spark_rows
from .conftest import data_root

CASES = [
    ("boundary_prepare_job", q.boundary_prepare_job, q.BOUNDARY_PREPARE_SQL),
    ("point_in_polygon_join", q.point_in_polygon_join, q.POINT_IN_POLYGON_JOIN_SQL),
    ("admin_enrichment", q.admin_enrichment, q.ADMIN_ENRICHMENT_SQL),
    ("grid_output_rows", q.grid_output_rows, q.GRID_OUTPUT_ROWS_SQL),
    ("union_reference_rows", q.union_reference_rows, q.UNION_REFERENCE_ROWS_SQL),
    ("grid_csv_export", q.grid_csv_export, q.GRID_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spatial_query_matches_sql(spark, name, query, sql, scale):
    folder = f"{data_root()}/{scale}"
    assert_same(query(spark, folder), duck(folder), sql)


def _ring(*pts):
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


def test_containment_edges_holes_overlaps(spark):
    diamond = _ring((0, 1), (1, 0), (0, -1), (-1, 0), (0, 1))
    box_with_hole = [_ring((10, 0), (14, 0), (14, 4), (10, 4), (10, 0)), _ring((11, 1), (11, 3), (13, 3), (13, 1), (11, 1))]
    over = _ring((-0.5, -0.5), (0.5, -0.5), (0.5, 0.5), (-0.5, 0.5), (-0.5, -0.5))
    polys = spark.createDataFrame(
        [(1, "county", "diamond", [diamond]), (2, "county", "holed", box_with_hole), (3, "county", "over", [list(reversed(over))])],
        "polygon_id long, level string, name string, rings array<array<struct<lon:double,lat:double>>>",
    )
    pts = spark.createDataFrame(
        [(0.0, 0.0), (0.5, 0.5), (1.0, 0.0), (2.0, 12.0), (0.5, 10.5), (5.0, 5.0), (0.0, 0.9)],
        "lat double, lon double",
    )
    got = sorted((r.lat, r.lon, r.polygon_id) for r in ops.point_in_polygon_join(pts, polys, "county", cell_deg=0.7, band_deg=0.3).collect())
    assert got == sorted([
        (0.0, 0.0, 1), (0.0, 0.0, 3),        # inside two overlapping polygons
        (0.5, 0.5, None),                    # on the diamond's edge and the square's corner
        (1.0, 0.0, None),                    # on a vertex
        (2.0, 12.0, None),                   # in the hole
        (0.5, 10.5, 2),                      # inside the ring around the hole
        (5.0, 5.0, None),                    # outside everything
        (0.0, 0.9, 1),
    ], key=lambda t: (t[0], t[1], t[2] is None, t[2] or 0))


def test_containment_does_not_depend_on_buckets_or_ring_direction(spark):
    from pyspark.sql import functions as F

    from groundshift.plans import raster

    folder = f"{data_root()}/sf0.01"
    boundaries = spark.read.parquet(f"{folder}/boundaries.parquet")
    cells = raster.grid_median(spark, folder).select("lat", "lon")
    # Extra probe points spread over the boundary area, so the check does not rest on a few cells.
    probes = spark.range(0, 400).select(
        (F.lit(24.0) + (F.col("id") % 20) * 1.3).alias("lat"), (F.lit(-125.0) + F.floor(F.col("id") / 20) * 2.9).alias("lon")
    )
    points = cells.unionByName(probes)
    base = spark_rows(ops.point_in_polygon_join(points, boundaries, "county"))
    reversed_rings = boundaries.withColumn("rings", F.transform("rings", lambda r: F.reverse(r)))
    for cell_deg, band_deg, polys in [(0.5, 0.1, boundaries), (3.0, 1.0, boundaries), (1.0, 0.25, reversed_rings)]:
        got = ops.point_in_polygon_join(points, polys, "county", cell_deg=cell_deg, band_deg=band_deg)
        assert spark_rows(got) == base


def test_cell_medians_do_not_depend_on_partitioning(spark):
    from groundshift.operators import grid as grid_ops
    from groundshift.operators import raster as raster_ops
    from groundshift.sources.tables import Archive

    folder = f"{data_root()}/sf0.01"
    a = Archive(spark, folder)
    base = spark_rows(grid_ops.grid_median(grid_ops.grid_snap(raster_ops.displacement_pixels(a.raster_tiles, a.raster_axes, a.granule_attrs))))
    shuffled = a.raster_tiles.repartition(13)
    got = grid_ops.grid_median(grid_ops.grid_snap(raster_ops.displacement_pixels(shuffled, a.raster_axes.repartition(5), a.granule_attrs, block=7)))
    assert spark_rows(got) == base
