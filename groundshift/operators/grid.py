"""Grid operators: snap pixels to cells, reduce cells per granule, and follow cells across granules.

Cells are keyed by ``(granule_id, iy, ix)``: overlapping granules give separate cells, and a cell's
pixels come from one granule only. A cell can still hold millions of pixels. Exact medians of such cells are
found by counting passes over the written pixels, so no task holds or sorts a large cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundshift.functions.dates import parse_ymd
from groundshift.operators.selection import MOST_HELD, exact_median
from groundshift.session import checkpointed, join_small

# Grid cell size in degrees (about 100 km) and the fewest valid pixels a cell needs.
GRID_DEG = 0.9
MIN_PIXELS = 3
DAYS_PER_YEAR = 365.25
# How much finer than the requested rank error the per-cell quantile sketch is built.
SKETCH_ACCURACY_FACTOR = 4.0


def cell_centre(index: str, g: float) -> Column:
    """The latitude or longitude of a cell's centre, rounded to 3 decimals."""
    return F.rint(F.col(index) * F.lit(g) * F.lit(1000.0)) / F.lit(1000.0) + F.lit(0.0)


def cell_index(coordinate: str, g: float) -> Column:
    """The cell that a latitude or longitude lies in: the nearest multiple of ``g``, ties to even."""
    return F.rint(F.col(coordinate) / F.lit(g)).cast("long")


def grid_snap(pixels: DataFrame, g: float = GRID_DEG) -> DataFrame:
    """Cell indices (nearest multiple of ``g``, ties to even) and the cell centre rounded to 3 decimals."""
    return (
        pixels.withColumn("iy", cell_index("lat", g))
        .withColumn("ix", cell_index("lon", g))
        .select("granule_id", "row", "col", "iy", "ix", cell_centre("iy", g).alias("cell_lat"), cell_centre("ix", g).alias("cell_lon"), "disp_mm")
    )


def grid_median(snapped: DataFrame, min_pixels: int = MIN_PIXELS, g: float = GRID_DEG, most_held: int = MOST_HELD) -> DataFrame:
    """Exact median displacement and pixel count per (granule_id, iy, ix), keeping cells with n >= min_pixels.

    Rows without ``row`` are marks: their granules are left out as a whole (see :func:`raster.marked_pixels`). The
    pixels are written once, 8 bytes each besides their repeated keys, and every pass reads that table.
    """
    pixels = snapped.select("granule_id", "iy", "ix", "disp_mm", F.col("row").isNull().alias("mark")) if "row" in snapped.columns else snapped
    pixels = checkpointed(pixels, "cell_pixels")
    if "mark" in pixels.columns:
        marked = checkpointed(pixels.filter("mark").select("granule_id").distinct(), "marked_granules")
        if not marked.isEmpty():
            pixels = join_small(pixels, marked, "granule_id", "left_anti")
    return (
        exact_median(pixels, ["granule_id", "iy", "ix"], "disp_mm", most_held)
        .filter(F.col("n") >= min_pixels)
        .select("granule_id", "iy", "ix", cell_centre("iy", g).alias("lat"), cell_centre("ix", g).alias("lon"), "disp_mm", "n")
    )


def approx_cell_median(snapped: DataFrame, min_pixels: int = MIN_PIXELS, eps: float = 0.01) -> DataFrame:
    """Per cell, a value whose rank is within ``eps * n`` of the median rank, from a mergeable quantile sketch.

    The sketch has a fixed size per cell and merges map-side, so no cell's values are ever gathered. Its
    accuracy is set four times finer than ``eps``: merging partial sketches from several tasks adds their
    errors, and the quantile position itself can sit half a rank from (n + 1) / 2.
    """
    accuracy = max(1, int(math.ceil(SKETCH_ACCURACY_FACTOR / eps)))
    return (
        snapped.groupBy("granule_id", "iy", "ix")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("disp_mm", 0.5, accuracy).alias("disp_mm_approx"))
        .filter(F.col("n") >= min_pixels)
        .select("granule_id", "iy", "ix", "n", "disp_mm_approx")
    )


def attach_granule_meta(cells: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each cell with its granule's dates and baseline ('' and 12 when the granule has no attributes)."""
    return cells.join(baseline, "granule_id", "left").select(
        "granule_id", "iy", "ix", "disp_mm", "n",
        F.coalesce("ref_date", F.lit("")).alias("ref_date"),
        F.coalesce("sec_date", F.lit("")).alias("sec_date"),
        F.coalesce("baseline_days", F.lit(12)).cast("int").alias("baseline_days"),
    )


def seasonal_cell_motion(cells: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per (iy, ix, season): granules covering the cell, median of their cell medians, total pixels."""
    return (
        cells.join(seasons, "granule_id")
        .groupBy("iy", "ix", "season")
        .agg(
            F.count_distinct("granule_id").alias("n_granules"),
            F.median("disp_mm").alias("median_disp_mm"),
            F.sum("n").cast("long").alias("total_pixels"),
        )
    )


def cell_rate_series(with_meta: DataFrame) -> DataFrame:
    """Per cell, granule displacement as cm/year in acquisition order with a running mean.

    Rows whose secondary date does not parse or whose baseline is 0 drop.
    """
    sec = parse_ymd(F.col("sec_date"))
    rated = (
        with_meta.withColumn("_d", sec)
        .filter(F.col("_d").isNotNull() & (F.col("baseline_days") != 0))
        .withColumn("rate_cm_yr", F.col("disp_mm") / F.lit(10.0) * F.lit(DAYS_PER_YEAR) / F.col("baseline_days"))
    )
    w = Window.partitionBy("iy", "ix").orderBy("_d", "sec_date", "granule_id")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rated.select(
        "iy", "ix", "granule_id", "sec_date", "rate_cm_yr",
        F.row_number().over(w).cast("int").alias("seq"),
        F.avg("rate_cm_yr").over(running).alias("running_mean"),
    )


def overlapping_granule_cells(cells: DataFrame) -> DataFrame:
    """Cells present in two or more granules, with the spread of their medians."""
    return (
        cells.groupBy("iy", "ix")
        .agg(F.count(F.lit(1)).alias("n_granules"), F.min("disp_mm").alias("min_disp_mm"), F.max("disp_mm").alias("max_disp_mm"))
        .filter(F.col("n_granules") >= 2)
        .withColumn("spread", F.col("max_disp_mm") - F.col("min_disp_mm"))
    )


def grid_output_rows(enriched: DataFrame, with_meta: DataFrame, source: str, as_of=None, season_from: str = "as_of") -> DataFrame:
    """Labelled cells shaped as grid output rows, keeping the identifying cell and polygon keys.

    Values are rounded as published: coordinates to 5 decimals, displacement to hundredths with halves to
    even; unmatched labels are empty and an empty place becomes 'Unknown'.
    """
    from groundshift.functions.dates import season_of

    if season_from == "as_of":
        season = season_of(F.lit(str(as_of)[:10]))
    elif season_from == "sec_date":
        season = season_of(F.col("sec_date"))
    else:
        raise ValueError(f"season_from must be 'as_of' or 'sec_date', not {season_from!r}")
    names = {lvl: F.coalesce(F.col(lvl), F.lit("")) for lvl in ("state", "county", "zip")}
    place = F.trim(F.concat(names["county"], F.lit(" "), names["state"]))
    meta = with_meta.select("granule_id", "iy", "ix", "ref_date", "sec_date", "baseline_days")
    return enriched.join(meta, ["granule_id", "iy", "ix"], "left").select(
        "granule_id", "iy", "ix", "state_id", "county_id", "zip_id",
        F.bround("lat", 5).alias("lat"),
        F.bround("lon", 5).alias("lon"),
        (F.rint(F.col("disp_mm") * F.lit(100.0)) / F.lit(100.0)).alias("subsidence_value"),
        F.lit("mm/interval").alias("subsidence_unit"),
        F.when(place == "", F.lit("Unknown")).otherwise(place).alias("location_name"),
        names["state"].alias("state"),
        names["county"].alias("county"),
        names["zip"].alias("zip"),
        season.alias("season"),
        F.coalesce("sec_date", F.lit("")).alias("source_date"),
        F.lit(source).alias("source"),
        F.coalesce("ref_date", F.lit("")).alias("ref_date"),
        F.coalesce("sec_date", F.lit("")).alias("sec_date"),
        F.coalesce("baseline_days", F.lit(12)).cast("int").alias("baseline_days"),
    )


def union_reference_rows(measured: DataFrame, reference: DataFrame | None) -> DataFrame:
    """Every measured row and every reference row, repeats kept, units left mixed; the 14 export columns."""
    from groundshift.schemas import GRID_ROW_SCHEMA

    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in GRID_ROW_SCHEMA.fields]
    out = measured.select(*cols)
    if reference is not None:
        out = out.unionByName(reference.select(*cols))
    return out


def grid_median_sorted(snapped: DataFrame, min_pixels: int = MIN_PIXELS, g: float = GRID_DEG) -> DataFrame:
    """Exact per-cell median and count like :func:`grid_median`, without holding any cell in one task.

    Pixels are sorted globally by (granule_id, iy, ix, disp_mm); range partitioning splits a hot cell's values
    across many tasks. Each row gets its global position, each cell its first position and count (a partial
    aggregate), and the one or two middle positions of each cell are picked with a join on the position,
    a key that is unique per row and so cannot skew. The positioned pixels are written once to the shared
    folder, since three steps read them. Use this for grids whose cells may hold more values than one
    task can buffer; :func:`grid_median` is cheaper otherwise.
    """
    from groundshift.operators.ordering import with_position

    order = [F.col("granule_id").asc(), F.col("iy").asc(), F.col("ix").asc(), F.col("disp_mm").asc()]
    positioned = checkpointed(
        with_position(snapped.select("granule_id", "iy", "ix", "disp_mm"), order, "pos", position_type="long"),
        "sorted_pixels",
    )
    cells = (
        positioned.groupBy("granule_id", "iy", "ix")
        .agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_pixels)
    )
    middle = cells.select(
        "granule_id", "iy", "ix", "n",
        F.explode(F.array_distinct(F.array(
            F.col("first") + F.floor((F.col("n") - 1) / 2), F.col("first") + F.floor(F.col("n") / 2)
        ))).alias("pos"),
    )
    picked = positioned.select("pos", "disp_mm").join(middle, "pos")
    return (
        picked.groupBy("granule_id", "iy", "ix", "n")
        .agg(F.avg("disp_mm").alias("disp_mm"))
        .select("granule_id", "iy", "ix", cell_centre("iy", g).alias("lat"), cell_centre("ix", g).alias("lon"), "disp_mm", "n")
    )
