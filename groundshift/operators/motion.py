"""Movement layers: cell displacement spread over calendar days, and rates summarised by administrative area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundshift.functions.dates import parse_ymd, season_of
from groundshift.functions.rates import signed_rate_cm
from groundshift.functions.text import is_finite
from groundshift.operators.grid import GRID_DEG, cell_centre, cell_index
from groundshift.operators.selection import MOST_HELD, exact_median
from groundshift.operators.spatial import point_in_polygon_join
from groundshift.session import checkpointed

# Rates are added and taken away again along the days of a cell; as decimals they cancel exactly.
_EXACT = "decimal(38,18)"


def daily_motion(with_meta: DataFrame, g: float = GRID_DEG) -> DataFrame:
    """Per cell and calendar day, how many granules span the day and the mean of their daily displacement.

    A granule's displacement in a cell is spread evenly over the days after the earlier of its two dates, up to and
    including the later one. Granules without two different valid dates are left out. Each granule gives two events, a
    start and an end. Events of a day are summed first, so a cell has at most one row for each day before the sweep.
    """
    ref, sec = parse_ymd(F.col("ref_date")), parse_ymd(F.col("sec_date"))
    spans = with_meta.withColumns({"first": F.date_add(F.least(ref, sec), 1), "end": F.date_add(F.greatest(ref, sec), 1)}).filter(ref != sec)
    rate = (F.col("disp_mm") / F.datediff("end", "first")).cast(_EXACT)
    events = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("granules"), rate.alias("mm")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("granules"), (-rate).cast(_EXACT).alias("mm")),
    )
    changes = (
        spans.select("iy", "ix", F.explode(events).alias("e"))
        .groupBy("iy", "ix", F.col("e.day").alias("day"))
        .agg(F.sum("e.granules").alias("granules"), F.sum("e.mm").alias("mm"))
    )
    in_order = Window.partitionBy("iy", "ix").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = changes.select(
        "iy", "ix", "day", F.lead("day").over(in_order).alias("next"),
        F.sum("granules").over(so_far).alias("n_granules"), F.sum("mm").over(so_far).alias("mm"),
    ).filter(F.col("n_granules") > 0)
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return stretches.select(
        "iy", "ix", cell_centre("iy", g).alias("lat"), cell_centre("ix", g).alias("lon"), days.alias("day"),
        "n_granules", (F.col("mm").cast("double") / F.col("n_granules")).alias("mm_per_day"),
    )


def area_motion(rates: DataFrame, boundaries: DataFrame, level: str, g: float = GRID_DEG, most_held: int = MOST_HELD) -> DataFrame:
    """Per polygon of ``level`` and season: its cells, its granules and the median rate over all its rows.

    ``rates`` has a row for each cell and granule. A cell belongs to every polygon that holds its centre. The rows are
    written once, as the median of a large area reads them in several passes.
    """
    rates = checkpointed(rates.select("iy", "ix", "granule_id", season_of(F.col("sec_date")).alias("season"), "rate_cm_yr"), "rates")
    centres = rates.select("iy", "ix").distinct().select("iy", "ix", cell_centre("iy", g).alias("lat"), cell_centre("ix", g).alias("lon"))
    areas = point_in_polygon_join(centres, boundaries, level).filter(F.col("polygon_id").isNotNull())
    areas = centres.join(areas, ["lat", "lon"]).select("iy", "ix", "polygon_id")
    rows = checkpointed(rates.join(areas, ["iy", "ix"]), "area_rates")
    key = ["polygon_id", "season"]
    sizes = rows.groupBy(*key, "iy", "ix").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(F.count(F.lit(1)).alias("n_cells"))
    granules = rows.select(*key, "granule_id").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_granules"))
    medians = exact_median(rows, key, "rate_cm_yr", most_held).select(*key, F.col("rate_cm_yr").alias("median_rate_cm_yr"))
    names = boundaries.filter(F.col("level") == level).select("polygon_id", "name")
    found = medians.join(sizes, key).join(granules, key).join(names, "polygon_id")
    return found.select("polygon_id", "name", "season", "n_cells", "n_granules", "median_rate_cm_yr")


def reference_check(reference: DataFrame, rates: DataFrame, g: float = GRID_DEG) -> DataFrame:
    """Each reference row beside the median of the rates measured in its grid cell, and their difference.

    Published rates are magnitudes of subsidence, so they count as negative. Rows without a usable place or value stay.
    """
    value = F.when(is_finite(F.col("subsidence_value")), signed_rate_cm(F.col("subsidence_value"), F.coalesce("subsidence_unit", F.lit(""))))
    placed = is_finite(F.col("lat")) & is_finite(F.col("lon"))
    rows = reference.select("row_id", value.alias("published_cm_yr"), *[F.when(placed, cell_index(c, g)).alias(i) for i, c in (("iy", "lat"), ("ix", "lon"))])
    rates = checkpointed(rates.select("iy", "ix", "rate_cm_yr"), "rates")
    measured = exact_median(rates, ["iy", "ix"], "rate_cm_yr").select("iy", "ix", F.col("n").alias("n_granules"), F.col("rate_cm_yr").alias("measured_cm_yr"))
    return rows.join(measured, ["iy", "ix"], "left").select(
        "row_id", "published_cm_yr", "iy", "ix", F.coalesce("n_granules", F.lit(0)).cast("long").alias("n_granules"),
        "measured_cm_yr", (F.col("measured_cm_yr") - F.col("published_cm_yr")).alias("difference"),
    )
