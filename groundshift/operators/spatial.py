"""Spatial operators: boundary preparation and the point-in-polygon join.

Containment is an even-odd ray cast in planar lon/lat degrees over every ring of a polygon, so holes and
ring direction need no special handling; a point on an edge or a vertex is not inside. Catalyst has no
spatial index, so the join is written as two equi-joins that never compare all pairs:

1. Candidates: polygon bounding boxes are cut into ``cell_deg`` buckets and joined with each point's
   bucket; only polygons whose box holds the point survive.
2. Crossings: polygon edges are cut into ``band_deg`` latitude bands and joined with the candidates on
   (polygon_id, band), so a point meets only the edges that can cross its eastward ray.

Crossings are summed per (point, polygon) with a map-side combining aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE_CELL_DEG = 1.0
EDGE_BAND_DEG = 0.25
LEVELS = ("state", "county", "zip")


def prepare_boundaries(boundaries: DataFrame) -> DataFrame:
    """Per polygon: level, name as stored, ring and vertex counts, and the bounding box over all rings."""
    pts = F.flatten("rings")
    return boundaries.select(
        "polygon_id", "level", "name",
        F.size("rings").cast("int").alias("n_rings"),
        F.size(pts).cast("int").alias("n_vertices"),
        F.array_min(F.transform(pts, lambda p: p["lon"])).alias("lon_min"),
        F.array_min(F.transform(pts, lambda p: p["lat"])).alias("lat_min"),
        F.array_max(F.transform(pts, lambda p: p["lon"])).alias("lon_max"),
        F.array_max(F.transform(pts, lambda p: p["lat"])).alias("lat_max"),
    )


def polygon_edges(boundaries: DataFrame, band_deg: float = EDGE_BAND_DEG) -> DataFrame:
    """One row per (edge, latitude band it spans): polygon_id, band, x1, y1, x2, y2."""
    ring = F.explode("rings").alias("ring")
    pair = lambda a, b: F.struct(a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2"))
    n = F.size("ring")
    edges = (
        boundaries.select("polygon_id", ring)
        .filter(n >= 2)
        .select("polygon_id", F.explode(F.zip_with(F.slice("ring", 1, n - 1), F.slice("ring", 2, n - 1), pair)).alias("e"))
        .select("polygon_id", "e.x1", "e.y1", "e.x2", "e.y2")
    )
    lo = F.floor(F.least("y1", "y2") / F.lit(band_deg))
    hi = F.floor(F.greatest("y1", "y2") / F.lit(band_deg))
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def point_in_polygon(
    points: DataFrame,
    boundaries: DataFrame,
    cell_deg: float = CANDIDATE_CELL_DEG,
    band_deg: float = EDGE_BAND_DEG,
) -> DataFrame:
    """(lat, lon, polygon_id) for every point strictly inside a polygon; points inside none give no row."""
    pts = points.select("lat", "lon").distinct()
    boxes = prepare_boundaries(boundaries).select("polygon_id", "lon_min", "lat_min", "lon_max", "lat_max")
    box_buckets = (
        boxes.withColumn("bx", F.explode(F.sequence(F.floor(F.col("lon_min") / cell_deg), F.floor(F.col("lon_max") / cell_deg))))
        .withColumn("by", F.explode(F.sequence(F.floor(F.col("lat_min") / cell_deg), F.floor(F.col("lat_max") / cell_deg))))
    )
    keyed = pts.withColumn("bx", F.floor(F.col("lon") / cell_deg)).withColumn("by", F.floor(F.col("lat") / cell_deg))
    candidates = (
        keyed.join(box_buckets, ["bx", "by"])
        .filter(F.col("lon").between(F.col("lon_min"), F.col("lon_max")) & F.col("lat").between(F.col("lat_min"), F.col("lat_max")))
        .select("lat", "lon", "polygon_id", F.floor(F.col("lat") / F.lit(band_deg)).alias("band"))
    )
    edges = polygon_edges(boundaries, band_deg)
    px, py = F.col("lon"), F.col("lat")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > py) != (y2 > py)
    crosses = straddles & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
    on_edge = (
        ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0)
        & px.between(F.least(x1, x2), F.greatest(x1, x2))
        & py.between(F.least(y1, y2), F.greatest(y1, y2))
    )
    return (
        candidates.join(edges, ["polygon_id", "band"])
        .groupBy("lat", "lon", "polygon_id")
        .agg(F.sum(crosses.cast("int")).alias("_crossings"), F.max(on_edge.cast("int")).alias("_on_edge"))
        .filter((F.col("_crossings") % 2 == 1) & (F.col("_on_edge") == 0))
        .select("lat", "lon", "polygon_id")
    )


def point_in_polygon_join(points: DataFrame, boundaries: DataFrame, level: str, **kw) -> DataFrame:
    """Left join of distinct points to the polygons of ``level`` that strictly contain them.

    One row per (point, containing polygon); a point inside none keeps one row with NULL polygon_id and name.
    """
    layer = boundaries.filter(F.col("level") == level)
    inside = point_in_polygon(points, layer, **kw).join(layer.select("polygon_id", "name"), "polygon_id")
    return points.select("lat", "lon").distinct().join(inside, ["lat", "lon"], "left").select("lat", "lon", "polygon_id", "name")


def admin_enrichment(cells: DataFrame, boundaries: DataFrame, **kw) -> DataFrame:
    """Each cell with its state, county and zip matches (NULL when none); overlapping polygons multiply rows.

    The containment test runs once over the distinct cell centres and all levels; the three left joins then
    attach labels by centre.
    """
    inside = (
        point_in_polygon(cells, boundaries, **kw)
        .join(boundaries.select("polygon_id", "level", "name"), "polygon_id")
    )
    out = cells
    for level in LEVELS:
        labels = inside.filter(F.col("level") == level).select(
            "lat", "lon", F.col("polygon_id").alias(f"{level}_id"), F.col("name").alias(level)
        )
        out = out.join(labels, ["lat", "lon"], "left")
    return out.select(
        "granule_id", "iy", "ix", "lat", "lon", "disp_mm", "n",
        "state_id", "state", "county_id", "county", "zip_id", "zip",
    )
