"""How many scenes cover a point, and which is newest, without comparing points with scenes.

Map cells form a hierarchy of sizes. A scene's box is written down in the largest cells that it covers fully, where only a
count and the newest scene are kept, whatever the number of scenes. A point asks the one cell of each size that holds it.
Boxes meet points one by one only in the smallest cells along their edges, after equal boxes were merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.operators.catalog import box_parts
from groundshift.operators.ordering import with_position
from groundshift.session import checkpointed

# Cell sizes in degrees, each four times the one before. As powers of two they divide coordinates exactly.
SIZES = (1.0, 4.0, 16.0, 64.0)
_AXES = (("x", "x0", "x1"), ("y", "y0", "y1"))


def _span(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def _covered(size: float) -> dict[str, Column]:
    """First and last cell of ``size`` that a box covers fully, along both axes. There are none where last < first."""
    return {lo: F.ceil(F.col(lo) / size) for _, lo, _ in _AXES} | {hi: F.floor(F.col(hi) / size) - 1 for _, _, hi in _AXES}


def _cells(boxes: DataFrame, outer: dict[str, Column], inner: dict[str, Column] | None) -> DataFrame:
    """The cells ``ix``, ``iy`` of the outer rectangle that are not in the inner one, for every box."""
    rows = boxes.withColumn("iy", F.explode(F.when(outer["x0"] <= outer["x1"], _span(outer["y0"], outer["y1"]))))
    columns = _span(outer["x0"], outer["x1"])
    if inner is not None:
        beside = F.concat(_span(outer["x0"], inner["x0"] - 1), _span(inner["x1"] + 1, outer["x1"]))
        cut = (inner["x0"] <= inner["x1"]) & F.col("iy").between(inner["y0"], inner["y1"])
        columns = F.when(cut, beside).otherwise(columns)
    return rows.withColumn("ix", F.explode(columns))


def scene_coverage(points: DataFrame, listings: DataFrame) -> DataFrame:
    """``points`` (with ``lat`` and ``lon``) and, for each row, ``n_granules``, ``latest_granule`` and ``latest_start``.

    ``listings`` has one row per granule with its box and ``time_start``. Edges count as covered. Boxes are read as in
    :func:`groundshift.operators.catalog.boxes_meet`; coordinates are not wrapped. Scenes of equal start go by name.
    """
    order = [F.col("time_start").desc(), F.col("granule_id").asc()]
    ranked = checkpointed(with_position(listings.select("granule_id", "time_start", "lon_min", "lat_min", "lon_max", "lat_max"), order, "age", "long"), "scenes_by_age")
    box = ["x0", "x1", "y0", "y1"]
    summary = F.count(F.lit(1)).alias("n"), F.min("age").alias("age")
    boxes = checkpointed(box_parts(ranked, "age").groupBy(*box).agg(*summary), "boxes")

    whole = None
    for size, larger in zip(SIZES, (*SIZES[1:], None), strict=True):
        inner = None
        if larger is not None:  # cells inside a larger covered cell are counted there
            times, parent = int(larger / size), _covered(larger)
            inner = {c: parent[c] * times + (times - 1 if c in ("x1", "y1") else 0) for c in box}
        level = _cells(boxes, _covered(size), inner).select(F.lit(size).alias("size"), "ix", "iy", "n", "age")
        whole = level if whole is None else whole.unionByName(level)
    whole = whole.groupBy("size", "ix", "iy").agg(F.sum("n").alias("n"), F.min("age").alias("age"))
    touched = {c: F.floor(F.col(c) / SIZES[0]) for c in box}
    edges = _cells(boxes, touched, _covered(SIZES[0]))

    places = checkpointed(points.select("lat", "lon").distinct(), "places")
    cell = [F.floor(F.col("lon") / F.col("size")).alias("ix"), F.floor(F.col("lat") / F.col("size")).alias("iy")]
    asked = places.withColumn("size", F.explode(F.array(*map(F.lit, SIZES)))).select("lat", "lon", "size", *cell)
    inside = F.col("lon").between(F.col("x0"), F.col("x1")) & F.col("lat").between(F.col("y0"), F.col("y1"))
    found = asked.join(whole, ["size", "ix", "iy"]).select("lat", "lon", "n", "age").union(
        asked.filter(F.col("size") == SIZES[0]).join(edges, ["ix", "iy"]).filter(inside).select("lat", "lon", "n", "age")
    )
    found = found.groupBy("lat", "lon").agg(F.sum("n").alias("n_granules"), F.min("age").alias("age"))
    newest = ranked.select("age", F.col("granule_id").alias("latest_granule"), F.col("time_start").alias("latest_start"))
    found = points.join(found, ["lat", "lon"], "left").join(newest, "age", "left")
    return found.select(*points.columns, F.coalesce("n_granules", F.lit(0)).cast("long").alias("n_granules"), "latest_granule", "latest_start")
