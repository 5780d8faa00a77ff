"""Scenes that cover observations, against SQL and a comparison of every point with every box."""

import datetime as dt

import numpy as np
import pytest

from groundshift.operators.coverage import scene_coverage
from groundshift.plans import observations as q

from .compare import assert_same, duck
from .conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coverage_matches_sql(spark, scale):
    folder = f"{data_root()}/{scale}"
    assert_same(q.hotspot_scene_coverage(spark, folder), duck(folder), q.HOTSPOT_SCENE_COVERAGE_SQL)


def test_coverage_equals_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(4)
    # Made-up boxes from points to half the globe, on whole and broken degrees, over the antimeridian, with equal starts.
    boxes = [(-180.0, -90.0, 180.0, 90.0), (170.0, -10.0, -170.0, 10.0), (4.0, 4.0, 8.0, 8.0), (4.0, 4.0, 4.0, 4.0), (3.0, 9.0, 5.0, 1.0), (None, 0.0, 1.0, 1.0), (-16.0, -16.0, 16.0, 16.0)]
    for _ in range(60):
        x, y, w, h = random.uniform(-170, 100), random.uniform(-80, 10), *random.choice([0.5, 3.0, 40.0, 70.0], 2)
        boxes.append(tuple(float(v) for v in np.round([x, y, x + w, y + h], int(random.integers(0, 3)))))
    scenes = [(f"g{k:02}", dt.datetime(2025, 1, 1 + k % 5), *box) for k, box in enumerate(boxes)]
    points = [(0.0, 0.0), (4.0, 4.0), (8.0, 8.0), (0.0, 180.0), (0.0, -180.0), (0.0, 190.0), (16.0, -16.0), (90.0, 0.0), (0.5, 175.5)]
    points += [tuple(float(v) for v in np.round([random.uniform(-80, 80), random.uniform(-180, 180)], 1)) for _ in range(150)]
    points += points[:3]

    def covers(box: tuple, lat: float, lon: float) -> bool:
        if None in box:
            return False
        x0, y0, x1, y1 = box
        return y0 <= lat <= y1 and (x0 <= lon <= x1 if x0 <= x1 else x0 <= lon <= 180 or -180 <= lon <= x1)

    listings = spark.createDataFrame(scenes, "granule_id string, time_start timestamp_ntz, lon_min double, lat_min double, lon_max double, lat_max double")
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "line_no long, lat double, lon double")
    got = {r.line_no: (r.n_granules, r.latest_granule, r.latest_start) for r in scene_coverage(table, listings).collect()}
    for i, (lat, lon) in enumerate(points):
        some = sorted((s for s in scenes if covers(s[2:], lat, lon)), key=lambda s: (-s[1].toordinal(), s[0]))
        assert got[i] == ((len(some), *some[0][:2]) if some else (0, None, None)), (lat, lon)
    assert len(got) == len(points)
