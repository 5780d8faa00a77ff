import pytest

from groundshift.plans import raster as q

from .compare import assert_same, duck
from .conftest import data_root

CASES = [
    ("layer_select", q.layer_select, q.LAYER_SELECT_SQL),
    ("tile_shape_check", q.tile_shape_check, q.TILE_SHAPE_CHECK_SQL),
    ("raster_to_pixels", q.raster_to_pixels, q.RASTER_TO_PIXELS_SQL),
    ("reproject_pixels", q.reproject_pixels, q.REPROJECT_PIXELS_SQL),
    ("phase_to_displacement", q.phase_to_displacement, q.PHASE_TO_DISPLACEMENT_SQL),
    ("valid_pixel_filter", q.valid_pixel_filter, q.VALID_PIXEL_FILTER_SQL),
    ("coherence_filter", q.coherence_filter, q.COHERENCE_FILTER_SQL),
    ("grid_snap", q.grid_snap, q.GRID_SNAP_SQL),
    ("grid_median", q.grid_median, q.GRID_MEDIAN_SQL),
    ("attach_granule_meta", q.attach_granule_meta, q.ATTACH_GRANULE_META_SQL),
    ("seasonal_cell_motion", q.seasonal_cell_motion, q.SEASONAL_CELL_MOTION_SQL),
    ("cell_rate_series", q.cell_rate_series, q.CELL_RATE_SERIES_SQL),
    ("overlapping_granule_cells", q.overlapping_granule_cells, q.OVERLAPPING_GRANULE_CELLS_SQL),
    ("misaligned_coherence_retile", q.misaligned_coherence_retile, q.MISALIGNED_COHERENCE_RETILE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raster_query_matches_sql(spark, name, query, sql, scale):
    folder = f"{data_root()}/{scale}"
    assert_same(query(spark, folder), duck(folder), sql)


def test_coherence_of_another_tiling_lies_on_phase_pixels(spark):
    from groundshift.operators import raster as ops

    # Made-up granule: a 6 x 8 grid, phase in 3 x 4 tiles, coherence in 2 x 8 strips with the last strip missing,
    # one strip delivered twice.
    tiles = []
    for r0 in (0, 3):
        for c0 in (0, 4):
            vals = [float((r0 + i) * 10 + (c0 + j) + 1) for i in range(3) for j in range(4)]
            tiles.append(("g", "phase", "HH", r0, c0, 3, 4, vals))
    for r0 in (0, 2):
        vals = [((r0 + i) * 8 + j) / 100.0 for i in range(2) for j in range(8)]
        tiles.append(("g", "coherence", "VV", r0, 0, 2, 8, vals))
    tiles.append(tiles[-1])
    tiles_df = spark.createDataFrame(
        tiles, "granule_id string, layer string, pol string, row0 int, col0 int, height int, width int, values array<double>"
    )
    axes = spark.createDataFrame(
        [("g", "", "x", 0, [float(j) for j in range(8)]), ("g", "", "y", 0, [float(-i) for i in range(6)])],
        "granule_id string, pol string, axis string, start int, coords array<double>",
    )
    attrs = spark.createDataFrame([], "granule_id string, source_file string, path string, raw array<binary>")
    got = {(r.row, r.col): (r.phase, r.coherence) for r in ops.raster_to_pixels(tiles_df, axes, attrs).collect()}
    want = {
        (i, j): (float(i * 10 + j + 1), (i * 8 + j) / 100.0 if i < 4 else None)
        for i in range(6) for j in range(8)
    }
    assert got == want


@pytest.mark.parametrize("eps", [0.01, 0.2])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_cell_median_rank_error(spark, scale, eps):
    folder = f"{data_root()}/{scale}"
    snapped = q.grid_snap(spark, folder)
    values = {}
    for r in snapped.select("granule_id", "iy", "ix", "disp_mm").collect():
        values.setdefault((r.granule_id, r.iy, r.ix), []).append(r.disp_mm)
    got = {(r.granule_id, r.iy, r.ix): (r.n, r.disp_mm_approx) for r in q.approx_cell_median(spark, folder, eps=eps).collect()}
    assert set(got) == {k for k, v in values.items() if len(v) >= 3}
    for key, (n, v) in got.items():
        ordered = sorted(values[key])
        assert n == len(ordered)
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert ranks, f"{key}: {v} is not a value of the cell"
        target = (n + 1) / 2
        assert min(abs(r - target) for r in ranks) <= eps * n + 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sorted_median_equals_hash_median(spark, scale):
    from .compare import spark_rows

    folder = f"{data_root()}/{scale}"
    assert spark_rows(q.grid_median(spark, folder, method="sorted")) == spark_rows(q.grid_median(spark, folder))


def test_sorted_median_splits_a_hot_cell(spark):
    from groundshift.operators import grid as grid_ops

    # Made-up pixels: one hot cell with an even count and ties, a cell with an odd count, one below support.
    hot = [("g", 1, 1, float(v % 97) - 40.0) for v in range(20000)]
    rows = hot + [("g", 2, 2, 3.0), ("g", 2, 2, 1.0), ("g", 2, 2, 2.0), ("h", 1, 1, 5.0), ("h", 1, 1, 6.0)]
    snapped = spark.createDataFrame(rows, "granule_id string, iy long, ix long, disp_mm double").repartition(8)
    got = {(r.granule_id, r.iy, r.ix): (r.disp_mm, r.n) for r in grid_ops.grid_median_sorted(snapped).collect()}
    ordered = sorted(v for *_, v in hot)
    want_hot = (ordered[9999] + ordered[10000]) / 2
    assert got == {("g", 1, 1): (want_hot, 20000), ("g", 2, 2): (2.0, 3)}


def test_retiled_coherence_does_not_depend_on_the_cut(spark):
    from groundshift.operators import raster as ops

    # Made-up layer of 7 x 9 pixels, cut as one tile, as rows, as columns and as odd blocks; phase lies beyond its edge too.
    kind = "granule_id string, layer string, pol string, row0 int, col0 int, height int, width int, values array<double>"
    phase = [("g", "phase", "VV", r, c, 5, 4, [1.0]) for r in (0, 5) for c in (0, 4, 8)] + [("h", "phase", "", 0, 0, 1, 1, [])]
    tiles = spark.createDataFrame(phase, kind)

    def cut(height: int, width: int) -> list[tuple]:
        return [
            ("g", "x", "HH", r, c, min(height, 7 - r), min(width, 9 - c), [float(i * 9 + j) for i in range(r, min(r + height, 7)) for j in range(c, min(c + width, 9))])
            for r in range(0, 7, height) for c in range(0, 9, width)
        ]

    want = {(r, c): [float(i * 9 + j) if i < 7 and j < 9 else None for i in range(r, r + 5) for j in range(c, c + 4)] for _, _, _, r, c, *_ in phase[:-1]}
    for height, width in ((7, 9), (1, 9), (7, 1), (2, 4), (3, 5)):
        rows = cut(height, width)
        coherence = spark.createDataFrame([*rows, rows[-1], ("g", "x", "VV", 0, 0, 1, 1, [9.0])], kind).drop("layer")
        got = ops.coherence_retile(tiles, coherence, block=3).collect()
        assert {(r.row0, r.col0): r.coherence for r in got if r.granule_id == "g"} == want
        assert [r.coherence for r in got if r.granule_id == "h"] == [None]
    # A tile that ends early leaves its last pixels open.
    early = [(*t[:-1], t[-1][:-3]) for t in cut(7, 9)]
    got = ops.coherence_retile(tiles, spark.createDataFrame(early, kind).drop("layer")).filter("row0 = 5 and col0 = 4").first()
    assert got.coherence[:8] == [49.0, 50.0, 51.0, 52.0, 58.0, 59.0, None, None]


def test_retiled_coherence_moves_arrays_no_more_than_needed(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = q.misaligned_coherence_retile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortAggregate" not in plan  # whole tiles are not sorted to drop repeats
    by_tile = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(by_tile) <= 17


def test_one_tile_of_a_wrong_size_removes_its_granule(spark):
    from groundshift.operators import grid as grid_ops
    from groundshift.operators import raster as ops

    # Made-up granules: sound; a short phase tile; an empty one; short coherence without phase at its place.
    kind = "granule_id string, layer string, pol string, row0 int, col0 int, height int, width int, values array<double>"
    rows = [(g, "phase", "HH", 0, 0, 2, 2, [1.0, 2.0, 3.0, 4.0]) for g in "abcd"] + [(g, "coherence", "HH", 0, 0, 2, 2, [0.9] * 4) for g in "ad"]
    rows += [("b", "phase", "HH", 2, 0, 2, 2, [1.0]), ("c", "phase", "HH", 2, 0, 2, 2, []), ("d", "coherence", "HH", 8, 0, 2, 2, [0.9])]
    axes = [(g, "HH", axis, 0, [40.0, 40.01, 40.02, 40.03]) for g in "abcd" for axis in "xy"]
    axes = spark.createDataFrame(axes, "granule_id string, pol string, axis string, start int, coords array<double>")
    attrs = spark.createDataFrame([], "granule_id string, source_file string, path string, raw array<binary>")
    pixels = ops.marked_pixels(spark.createDataFrame(rows, kind), axes, attrs)
    got = grid_ops.grid_median(grid_ops.grid_snap(pixels)).collect()
    assert [(r.granule_id, r.n) for r in got] == [("a", 4)]
