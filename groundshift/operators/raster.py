"""Raster operators: interferogram tiles to located, masked displacement pixels.

Plan shape, chosen for archives where ``raster_tiles`` is by far the largest table:

* Everything decided per granule (chosen polarisation, tile shape status, axis group, coordinate system,
  coherence presence) comes from scans that skip the ``values`` column, and is small.
* Per-tile axis coordinates are assembled from the 1-D axis slices with a bucketed equi-join on tile
  geometry, again without touching pixel values.
* Tile values are read once and shuffled once, keyed by ``(granule_id, row0, col0)``: one grouping removes
  repeated tiles and pairs each phase tile with the coherence tile at the same place. Tiles stored in buckets of
  that key (:mod:`groundshift.sources.tile_store`) are grouped without any shuffle. Skewed granules do not matter
  because the key is the tile, not the granule.
* Pixels are then produced map-side with ``posexplode``; reprojection, conversion and masks are plain column
  expressions inside the same stage. The next shuffle is the per-cell aggregation.

A tile with too few or too many values spoils its whole granule. Queries that return pixels check the value counts first.
Cell queries need no such pass: a spoilt tile sends one mark down the same stream, and the cells of marked granules are
removed after the aggregation.

Coherence cut differently from the phase is laid onto the phase tiles first, for the granules where that happens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.functions.text import is_finite
from groundshift.operators.attributes import georeference_resolve
from groundshift.operators.projection import add_lonlat
from groundshift.session import checkpointed, join_small

# Radar wavelength in metres (L-band) used to turn unwrapped phase into line-of-sight displacement.
L_BAND_WAVELENGTH_M = 0.2422
# Pixels whose coherence is at or below this value are treated as noise.
COHERENCE_THRESHOLD = 0.3
# Width of the index buckets used to match tiles with axis slices.
AXIS_BLOCK = 1024
# Most rows of a counted table of granules and layers that is sent to every task.
BROADCAST_ROWS = 1_000_000

TILE_KEY = ["granule_id", "row0", "col0"]
PIXEL_COLUMNS = ["granule_id", "row", "col", "x", "y", "phase", "coherence", "has_coherence"]


def tile_index(tiles: DataFrame, with_counts: bool = True) -> DataFrame:
    """One row per distinct tile: granule_id, layer, pol, row0, col0, height, width and its value count.

    The index is a few dozen bytes per tile against the tile's whole array, so it is written once to the shared
    checkpoint folder and every per-granule decision (layer choice, shape check, usable granules) reads it,
    instead of each decision rescanning the raster table. Without counts, ``values`` is not read at all.
    """
    key = ["granule_id", "layer", "pol", "row0", "col0"]
    counts = [F.size("values").alias("n_values")] if with_counts else []
    return checkpointed(tiles.select(*key, "height", "width", *counts).dropDuplicates(key), "tile_index")


def layer_select(tiles: DataFrame) -> DataFrame:
    """Per (granule_id, layer): 'HH' if any tile has it, else 'VV', else the ungrouped layer ''."""
    return (
        tiles.groupBy("granule_id", "layer")
        .agg(F.max(F.col("pol") == "HH").alias("_hh"), F.max(F.col("pol") == "VV").alias("_vv"))
        .select("granule_id", "layer", F.when(F.col("_hh"), "HH").when(F.col("_vv"), "VV").otherwise("").alias("pol"))
    )


def selected_tiles(tiles: DataFrame, choice: DataFrame | None = None) -> DataFrame:
    """Tiles of the chosen polarisation of each granule and layer (repeated copies still present)."""
    choice = layer_select(tiles) if choice is None else choice
    return join_small(tiles, choice, ["granule_id", "layer", "pol"], "left_semi")


def tile_shape_check(tiles: DataFrame, choice: DataFrame | None = None) -> DataFrame:
    """Per granule: distinct selected tiles, tiles whose value count is not height x width, and a status."""
    if "n_values" not in tiles.columns:
        tiles = tiles.select("granule_id", "layer", "pol", "row0", "col0", "height", "width", F.size("values").alias("n_values"))
    sel = selected_tiles(tiles, choice)
    per_tile = sel.dropDuplicates(["granule_id", "layer", "pol", "row0", "col0"])
    bad = F.col("n_values") != F.col("height") * F.col("width")
    return (
        per_tile.groupBy("granule_id")
        .agg(F.count(F.lit(1)).alias("n_tiles"), F.count(F.when(bad, 1)).alias("n_bad"))
        .withColumn("status", F.when(F.col("n_bad") == 0, "ok").otherwise("bad_shape"))
    )


def usable_granules(tiles: DataFrame, axes: DataFrame, attrs: DataFrame, choice: DataFrame) -> DataFrame:
    """Granules whose tiles pass the shape check and whose axes are found, with their coordinate system and
    whether they carry a coherence layer. One small row per granule. An index without value counts passes all shapes."""
    checked = tile_shape_check(tiles, choice).filter(F.col("status") == "ok") if "n_values" in tiles.columns else tiles
    ok = checked.select("granule_id").distinct()
    geo = georeference_resolve(tiles, axes, attrs).filter(F.col("x_pol").isNotNull() & F.col("y_pol").isNotNull())
    coh = choice.filter(F.col("layer") == "coherence").select("granule_id", F.lit(True).alias("has_coherence"))
    return (
        ok.join(geo, "granule_id")
        .join(coh, "granule_id", "left")
        .withColumn("has_coherence", F.coalesce("has_coherence", F.lit(False)))
    )


def _axis_arrays(geoms: DataFrame, axes: DataFrame, granules: DataFrame, axis: str, block: int) -> DataFrame:
    """Per (granule_id, origin, length) of tiles along ``axis``: the dense coordinate array of that span.

    Tile spans and axis slices are both cut into ``block``-wide index buckets and equi-joined on
    (granule_id, bucket); a tile/slice pair is kept only in the bucket holding the first index they share,
    so it is counted once. Indices no slice covers give NULL coordinates; where slices overlap, the slice
    with the smallest start wins.
    """
    origin, length = ("col0", "width") if axis == "x" else ("row0", "height")
    pol_col = f"{axis}_pol"
    slices = (
        axes.filter(F.col("axis") == axis)
        .join(granules.select("granule_id", F.col(pol_col).alias("pol")), ["granule_id", "pol"], "left_semi")
        .dropDuplicates(["granule_id", "pol", "axis", "start"])
        .select("granule_id", "start", "coords", F.size("coords").alias("n"))
        .filter(F.col("n") > 0)
        .withColumn("b", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("n") - 1) / block))))
    )
    spans = (
        geoms.select("granule_id", F.col(origin).alias("o"), F.col(length).alias("len"))
        .distinct()
        .withColumn("b", F.explode(F.sequence(F.floor(F.col("o") / block), F.floor((F.col("o") + F.col("len") - 1) / block))))
    )
    lo = F.greatest(F.col("o"), F.col("start"))
    hi = F.least(F.col("o") + F.col("len"), F.col("start") + F.col("n"))
    pieces = (
        spans.join(slices, ["granule_id", "b"])
        .filter((lo < hi) & (F.floor(lo / block) == F.col("b")))
        .select(
            "granule_id", "o", "len",
            F.struct(
                F.col("start").alias("start"),
                (lo - F.col("o")).alias("off"),
                F.slice("coords", lo - F.col("start") + 1, hi - lo).alias("v"),
            ).alias("p"),
        )
        .groupBy("granule_id", "o", "len")
        .agg(F.sort_array(F.collect_list("p")).alias("pieces"))
    )

    def at(i: Column) -> Column:
        hit = F.filter("pieces", lambda p: (p["off"] <= i) & (i < p["off"] + F.size(p["v"])))
        first = F.get(hit, 0)
        return F.get(first["v"], i - first["off"])

    dense = F.transform(F.sequence(F.lit(0), F.col("len") - 1), at)
    return pieces.select("granule_id", F.col("o").alias(origin), F.col("len").alias(length), dense.alias(f"{axis}s"))


def tile_frames(
    tiles: DataFrame, axes: DataFrame, attrs: DataFrame, block: int = AXIS_BLOCK, index: DataFrame | None = None
) -> DataFrame:
    """Phase tile frames: one row per selected phase tile of a usable granule, with its pixels' coherence.

    Frames hold everything a tile's pixels need: granule_id, row0, col0, height, width, phase_values,
    coh_values, aligned, has_coherence, xs, ys, epsg, supported. ``spoilt`` marks tiles of a wrong size, which are
    also returned when only their coherence is there. ``coh_values`` lies on the phase tile's grid:
    the coherence tile of the same geometry when there is one, otherwise values gathered from the coherence
    tiles that overlap it; NULL when the granule has no coherence layer.

    Every decision is taken on the tile index (metadata only). Phase and coherence arrays come from one scan and are
    de-duplicated and paired by one grouping on the tile key. Only coherence of another tiling is read again, to be
    laid onto the phase grid at tile level.
    """
    index = tile_index(tiles) if index is None else index
    choice = layer_select(index)
    granules = checkpointed(usable_granules(index, axes, attrs, choice), "usable_granules")
    chosen = checkpointed(choice.join(granules.select("granule_id"), "granule_id", "left_semi"), "chosen_layers")
    selected = index.join(chosen, ["granule_id", "layer", "pol"], "left_semi")

    geoms = selected.filter(F.col("layer") == "phase").select(*TILE_KEY, "height", "width")
    coh_geoms = selected.filter(F.col("layer") == "coherence").select(
        *TILE_KEY, F.col("height").alias("c_height"), F.col("width").alias("c_width")
    )
    xs = _axis_arrays(geoms, axes, granules, "x", block)
    ys = _axis_arrays(geoms, axes, granules, "y", block)
    same_shape = (F.col("c_height") == F.col("height")) & (F.col("c_width") == F.col("width"))
    meta = (
        geoms.join(coh_geoms, TILE_KEY, "left")
        .join(xs, ["granule_id", "col0", "width"], "left")
        .join(ys, ["granule_id", "row0", "height"], "left")
        .join(granules.select("granule_id", "epsg", "supported", "has_coherence"), "granule_id")
        .select(
            *TILE_KEY, F.col("height").alias("m_height"), F.col("width").alias("m_width"), "xs", "ys", "epsg",
            "supported", "has_coherence", F.coalesce(same_shape, F.lit(False)).alias("aligned"),
        )
    )
    targets = checkpointed(
        meta.filter(F.col("has_coherence") & ~F.col("aligned")).select(
            *TILE_KEY, F.col("m_height").alias("height"), F.col("m_width").alias("width")
        ),
        "misaligned_tiles",
    )

    # One short row per granule and layer; the arrays stay where they are while it is small enough to send around.
    few = F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen
    sel = tiles.join(few, ["granule_id", "layer", "pol"], "left_semi")

    def of_layer(layer: str) -> Column:
        return F.first(F.when(F.col("layer") == layer, F.struct("height", "width", "values")), ignorenulls=True).alias(layer)

    frames = sel.groupBy(*TILE_KEY).agg(of_layer("phase"), of_layer("coherence"))
    aligned = F.col("coherence.values")
    retiled = None
    if not targets.isEmpty():
        misaligned = targets.select("granule_id").distinct()
        coh = (
            sel.filter(F.col("layer") == "coherence")
            .join(misaligned, "granule_id", "left_semi")
            .dropDuplicates(TILE_KEY)
            .select(*TILE_KEY, F.col("height").alias("c_height"), F.col("width").alias("c_width"), F.col("values").alias("c_values"))
        )
        retiled = _coherence_on_phase_grid(targets, coh_geoms.join(misaligned, "granule_id", "left_semi"), coh, block)
        frames = frames.join(retiled, TILE_KEY, "left")
    coherence = F.when(F.col("aligned"), aligned)
    if retiled is not None:
        coherence = coherence.when(F.col("has_coherence"), F.col("retiled"))
    same_tile = (F.col("m_height") == F.col("phase.height")) & (F.col("m_width") == F.col("phase.width"))
    spoilt = _wrong_size("phase") | _wrong_size("coherence")
    return (
        frames.join(meta, TILE_KEY, "left")
        .filter(same_tile | spoilt)
        .select(
            *TILE_KEY, F.col("phase.height").alias("height"), F.col("phase.width").alias("width"),
            F.col("phase.values").alias("phase_values"), coherence.alias("coh_values"),
            "aligned", "has_coherence", "xs", "ys", "epsg", "supported", spoilt.alias("spoilt"),
        )
    )


def _wrong_size(layer: str) -> Column:
    """Whether a layer's tile is there and does not hold height x width values."""
    return F.coalesce(F.size(f"{layer}.values") != F.col(f"{layer}.height") * F.col(f"{layer}.width"), F.lit(False))


def _coherence_on_phase_grid(targets: DataFrame, coh_geoms: DataFrame, coh: DataFrame, block: int) -> DataFrame:
    """Per target phase tile: the coherence values of its pixels, taken from coherence tiles of another tiling.

    ``targets`` are phase tiles (granule_id, row0, col0, height, width) whose coherence tile does not share
    their geometry; ``coh_geoms`` and ``coh`` are the coherence tiles of the same granules, without and with
    values. Overlapping pairs are found on metadata with a bucketed equi-join (each pair kept only in the block
    holding the top-left corner of the overlap). Of each pair, the runs of values in the overlap's rows are copied, and
    a phase tile's rows are put together from these runs. Pixels no coherence tile covers are NULL.
    """

    def in_blocks(df: DataFrame, r0: str, c0: str, h: str, w: str) -> DataFrame:
        by = F.sequence(F.floor(F.col(r0) / block), F.floor((F.col(r0) + F.col(h) - 1) / block))
        bx = F.sequence(F.floor(F.col(c0) / block), F.floor((F.col(c0) + F.col(w) - 1) / block))
        return df.filter((F.col(h) > 0) & (F.col(w) > 0)).withColumn("by", F.explode(by)).withColumn("bx", F.explode(bx))

    t = in_blocks(targets, "row0", "col0", "height", "width")
    c = in_blocks(
        coh_geoms.select("granule_id", F.col("row0").alias("c_row0"), F.col("col0").alias("c_col0"), "c_height", "c_width"),
        "c_row0", "c_col0", "c_height", "c_width",
    )
    top = F.greatest(F.col("row0"), F.col("c_row0"))
    left = F.greatest(F.col("col0"), F.col("c_col0"))
    overlap = (top < F.least(F.col("row0") + F.col("height"), F.col("c_row0") + F.col("c_height"))) & (
        left < F.least(F.col("col0") + F.col("width"), F.col("c_col0") + F.col("c_width"))
    )
    pairs = (
        t.join(c, ["granule_id", "by", "bx"])
        .filter(overlap & (F.floor(top / block) == F.col("by")) & (F.floor(left / block) == F.col("bx")))
        .select(*TILE_KEY, "height", "width", "c_row0", "c_col0", "c_height", "c_width")
    )
    values = coh.select("granule_id", F.col("row0").alias("c_row0"), F.col("col0").alias("c_col0"), "c_height", "c_width", "c_values")
    # Values move once to meet their pairs. After that only the overlap is cut out and shuffled; a scene-sized tile is
    # not copied to every phase tile it touches. Repeated coherence tiles give equal pieces, which change nothing.
    bottom = F.least(F.col("row0") + F.col("height"), F.col("c_row0") + F.col("c_height"))
    right = F.least(F.col("col0") + F.col("width"), F.col("c_col0") + F.col("c_width"))
    offset = F.col("left") - F.col("c_col0") + 1

    def run(row: Column) -> Column:
        """The overlap's part of one coherence row, filled up where the tile ends early."""
        return _filled(F.slice("c_values", (row - F.col("c_row0")) * F.col("c_width") + offset, F.col("w")), F.col("w"))

    piece = F.struct(
        F.col("left").alias("left"), F.col("top").alias("top"), F.col("bottom").alias("bottom"),
        F.transform(F.sequence(F.col("top"), F.col("bottom") - 1), run).alias("runs"),
    )
    pieces = (
        values.join(pairs, ["granule_id", "c_row0", "c_col0", "c_height", "c_width"])
        .withColumns({"top": top, "left": left, "bottom": bottom, "w": right - left})
        .groupBy(*TILE_KEY)  # the tile key alone, so that the arrays stay in place when they are joined by it
        .agg(F.first("height").alias("height"), F.first("width").alias("width"), F.sort_array(F.collect_list(piece)).alias("pieces"))
    )

    def whole_row(row: Column) -> Column:
        """One row of the phase tile: the runs of its pieces from left to right, with nulls in the gaps."""
        here = F.filter("pieces", lambda p: (p["top"] <= row) & (row < p["bottom"]))

        def append(line: Column, p: Column) -> Column:
            line = _filled(line, p["left"] - F.col("col0"))
            values = F.get(p["runs"], row - p["top"])
            seen = F.size(line) - (p["left"] - F.col("col0"))  # where tiles overlap, the left one stands
            return F.concat(line, F.slice(values, seen + 1, F.greatest(F.size(values) - seen, F.lit(0))))

        return _filled(F.aggregate(here, F.array().cast("array<double>"), append), F.col("width"))

    grid = F.flatten(F.transform(F.sequence(F.col("row0"), F.col("row0") + F.col("height") - 1), whole_row))
    return pieces.select(*TILE_KEY, grid.alias("retiled"))


def _filled(values: Column, size: Column) -> Column:
    """``values`` with nulls added up to ``size``; a longer array stays as it is."""
    missing = F.greatest(size - F.size(values), F.lit(0))
    return F.concat(values, F.array_repeat(F.lit(None).cast("double"), missing))


def coherence_retile(tiles: DataFrame, coherence: DataFrame, block: int = AXIS_BLOCK) -> DataFrame:
    """Per selected phase tile, the coherence of its pixels as one array in the tile's own order.

    ``coherence`` holds the layers to take it from, cut in any way; HH is preferred, then VV, then the ungrouped layer.
    Pixels without a delivered value are null. Granules without any coherence tile get no array.
    """
    phase = tiles.filter(F.col("layer") == "phase").select("granule_id", "layer", "pol", "row0", "col0", "height", "width")
    targets = selected_tiles(phase).dropDuplicates(TILE_KEY).select(*TILE_KEY, "height", "width")
    named = coherence.withColumn("layer", F.lit("coherence"))
    choice = checkpointed(layer_select(named), "chosen_layers")
    # One short row per granule, so the arrays stay where they are while these are few enough to send around.
    coh = selected_tiles(named, F.broadcast(choice) if choice.count() <= BROADCAST_ROWS else choice).select(
        *TILE_KEY, F.col("height").alias("c_height"), F.col("width").alias("c_width"), F.col("values").alias("c_values")
    )
    laid = _coherence_on_phase_grid(targets, coh.drop("c_values").dropDuplicates(TILE_KEY), coh, block)
    known = coherence.select("granule_id").distinct().withColumn("known", F.lit(True))
    nothing = F.array_repeat(F.lit(None).cast("double"), F.col("height") * F.col("width"))
    found = targets.join(known, "granule_id", "left").join(laid, TILE_KEY, "left")
    return found.select(*TILE_KEY, "height", "width", F.when(F.col("known"), F.coalesce("retiled", nothing)).alias("coherence"))


def _explode(frames: DataFrame) -> DataFrame:
    """One row per pixel. Phase and coherence are zipped first, so only scalars and the two short axes ride along."""
    k = F.col("k")
    i = F.floor(k / F.col("width")).cast("int")
    j = (k % F.col("width")).cast("int")
    coherence = F.coalesce(F.slice("coh_values", F.lit(1), F.size("phase_values")), F.array().cast("array<double>"))
    pixels = F.zip_with("phase_values", coherence, lambda p, c: F.struct(p.alias("phase"), c.alias("coherence")))
    return frames.select(
        "granule_id",
        F.posexplode(pixels).alias("k", "pixel"),
        "row0", "col0", "width", "xs", "ys", "has_coherence", "epsg", "supported",
    ).select(
        "granule_id",
        (F.col("row0") + i).alias("row"),
        (F.col("col0") + j).alias("col"),
        F.get(F.col("xs"), j).alias("x"),
        F.get(F.col("ys"), i).alias("y"),
        "pixel.phase",
        "pixel.coherence",
        "has_coherence", "epsg", "supported",
    )


def located_pixels(
    tiles: DataFrame, axes: DataFrame, attrs: DataFrame, block: int = AXIS_BLOCK, index: DataFrame | None = None
) -> DataFrame:
    """Phase pixels with map coordinates, aligned coherence, coherence flag, and the granule's coordinate system.

    Every phase tile is exploded once; its coherence already lies on its grid (see :func:`tile_frames`).
    """
    frames = tile_frames(tiles, axes, attrs, block, index).filter(~F.col("spoilt"))
    return (
        _explode(frames)
        .select(*PIXEL_COLUMNS, "epsg", "supported")
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def raster_to_pixels(tiles: DataFrame, axes: DataFrame, attrs: DataFrame, block: int = AXIS_BLOCK) -> DataFrame:
    return located_pixels(tiles, axes, attrs, block).select(*PIXEL_COLUMNS)


def reproject_pixels(located: DataFrame) -> DataFrame:
    """Projected x, y to WGS84 lon, lat per the granule's code; granules with unsupported codes are dropped."""
    return add_lonlat(located.filter(F.col("supported"))).select(
        "granule_id", "row", "col", "lon", "lat", "phase", "coherence", "has_coherence"
    )


def phase_to_displacement(pixels: DataFrame, wavelength: float = L_BAND_WAVELENGTH_M) -> DataFrame:
    """Line-of-sight displacement in millimetres: -(wavelength / 4 pi) * phase * 1000; not annualised."""
    factor = -(wavelength / (4 * math.pi))
    return pixels.select(
        "granule_id", "row", "col", "lon", "lat",
        (F.lit(factor) * F.col("phase") * F.lit(1000.0)).alias("disp_mm"),
        "coherence", "has_coherence",
    )


def valid_pixel_filter(pixels: DataFrame) -> DataFrame:
    """Keep finite, non-zero displacement; zero (either sign) is the no-data value."""
    return pixels.filter(is_finite(F.col("disp_mm")) & (F.col("disp_mm") != 0))


def coherence_filter(pixels: DataFrame, threshold: float = COHERENCE_THRESHOLD) -> DataFrame:
    """Keep pixels with finite coherence above ``threshold``, or every pixel of a granule without coherence."""
    keep = ~F.col("has_coherence") | (is_finite(F.col("coherence")) & (F.col("coherence") > F.lit(float(threshold))))
    return pixels.filter(F.coalesce(keep, F.lit(False)))


def displacement_pixels(
    tiles: DataFrame,
    axes: DataFrame,
    attrs: DataFrame,
    wavelength: float = L_BAND_WAVELENGTH_M,
    threshold: float = COHERENCE_THRESHOLD,
    block: int = AXIS_BLOCK,
    index: DataFrame | None = None,
) -> DataFrame:
    """Kept displacement pixels: located, reprojected, converted and masked. ``index`` is a prebuilt
    :func:`tile_index` of ``tiles``, for callers that also use it for their own decisions."""
    located = located_pixels(tiles, axes, attrs, block, index)
    return coherence_filter(valid_pixel_filter(phase_to_displacement(reproject_pixels(located), wavelength)), threshold)


def marked_pixels(tiles: DataFrame, axes: DataFrame, attrs: DataFrame, block: int = AXIS_BLOCK) -> DataFrame:
    """Kept displacement pixels of all granules from one pass over the tiles, with marks for those to be removed.

    A tile of a wrong size gives one row without ``row`` and ``col`` in place of its pixels. The caller removes all of
    that granule (see :func:`groundshift.operators.grid.without_marked`).
    """
    frames = tile_frames(tiles, axes, attrs, block, tile_index(tiles, with_counts=False))
    spoilt = F.col("spoilt")
    # The mark's values pass every mask, so it reaches the aggregation like any kept pixel.
    one = {"phase_values": F.array(F.lit(1.0)), "xs": F.array(F.lit(0.0)), "ys": F.array(F.lit(0.0)), "width": F.lit(1),
           "has_coherence": F.lit(False), "epsg": F.lit(4326), "supported": F.lit(True), "row0": F.lit(None).cast("int")}
    types = dict(frames.dtypes)
    frames = frames.withColumns({c: F.when(spoilt, v.cast(types[c])).otherwise(F.col(c)) for c, v in one.items()})
    located = _explode(frames).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return coherence_filter(valid_pixel_filter(phase_to_displacement(reproject_pixels(located))))
