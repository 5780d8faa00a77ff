"""Footprint operators: WKT footprint text to ordered vertices, and the marker position of each footprint.

The footprint parse follows the scene metadata convention: the text between the first ``((`` and the next
``))`` is the ring, so holes merge into it and a multipolygon keeps its first part without the leading
vertex. It is meant for display footprints, never for join boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
RING = r"(?s)\(\((.*?)\)\)"


def footprint_vertices(identification: DataFrame, text_col: str = "boundingPolygon") -> DataFrame:
    """One row per kept vertex: granule_id, pos (0-based), lat, lon."""
    text = F.col(text_col)
    usable = text.isNotNull() & (text != "") & text.contains("POLYGON") & text.rlike(r"(?s)\(\(.*\)\)")
    pieces = F.split(F.regexp_extract(text, RING, 1), ",")
    parts = F.transform(pieces, lambda p: F.split(F.regexp_replace(p, r"^\s+|\s+$", ""), r"\s+"))
    good = F.filter(parts, lambda q: (F.size(q) >= 2) & F.get(q, 0).rlike(DECIMAL) & F.get(q, 1).rlike(DECIMAL))
    vertices = F.transform(
        good, lambda q: F.struct(F.get(q, 1).cast("double").alias("lat"), F.get(q, 0).cast("double").alias("lon"))
    )
    return (
        identification.filter(usable)
        .select("granule_id", F.posexplode(vertices).alias("pos", "v"))
        .select("granule_id", F.col("pos").cast("int").alias("pos"), "v.lat", "v.lon")
    )


def footprint_center(vertices: DataFrame) -> DataFrame:
    """Per granule with vertices: bounding box and its midpoint (not the area centroid)."""
    return (
        vertices.groupBy("granule_id")
        .agg(F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"), F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"))
        .withColumn("center_lat", (F.col("lat_min") + F.col("lat_max")) / 2)
        .withColumn("center_lon", (F.col("lon_min") + F.col("lon_max")) / 2)
    )


def empty_footprints(identification: DataFrame, vertices: DataFrame) -> DataFrame:
    """Granules with identification whose footprint gives no vertex, reported as errors."""
    return (
        identification.select("granule_id")
        .join(vertices.select("granule_id").distinct(), "granule_id", "left_anti")
        .withColumn("reason", F.lit("empty footprint"))
    )
