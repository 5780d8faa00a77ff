"""Movement layers and exact selection, against SQL and plain Python."""

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundshift.operators import motion
from groundshift.operators import selection
from groundshift.plans import motion as q

from .compare import assert_same, duck
from .conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_motion_matches_sql(spark, scale):
    folder = f"{data_root()}/{scale}"
    assert_same(q.daily_motion_job(spark, folder), duck(folder), q.DAILY_MOTION_JOB_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_area_motion_matches_sql(spark, scale):
    folder = f"{data_root()}/{scale}"
    assert_same(q.area_motion_job(spark, folder), duck(folder), q.AREA_MOTION_JOB_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reference_check_matches_sql(spark, scale):
    folder = f"{data_root()}/{scale}"
    assert_same(q.reference_check_job(spark, folder), duck(folder), q.REFERENCE_CHECK_JOB_SQL)


def test_daily_motion_of_overlapping_spans(spark):
    # Made-up spans: nested, touching, reversed, of very different size, with a gap, of one day only, and without dates.
    rows = [
        (1, 1, "2025-01-01", "2025-01-13", 12.0), (1, 1, "2025-01-05", "2025-01-09", 1e9), (1, 1, "2025-01-13", "2025-01-25", -3.0),
        (1, 1, "2025-03-05", "2025-03-01", 0.1), (1, 1, "2025-01-01", "2025-01-01", 5.0), (1, 2, "", "2025-01-09", 5.0), (2, 1, "2025-1-2", "2025-01-03", 7.0),
    ]
    days = defaultdict(list)
    for iy, ix, a, b, mm in rows:
        if a and a != b:
            a, b = sorted(dt.date(*map(int, d.split("-"))) for d in (a, b))
            for k in range((b - a).days):
                days[iy, ix, a + dt.timedelta(days=k + 1)].append(mm / (b - a).days)
    table = spark.createDataFrame(rows, "iy long, ix long, ref_date string, sec_date string, disp_mm double")
    got = {(r.iy, r.ix, r.day): (r.n_granules, r.mm_per_day) for r in motion.daily_motion(table).collect()}
    assert got.keys() == days.keys()
    for key, (n, mm) in got.items():
        assert n == len(days[key]) and mm == pytest.approx(sum(days[key]) / n, rel=1e-12)
    total = sum(n * mm for (iy, ix, _), (n, mm) in got.items() if (iy, ix) == (1, 1))
    assert total == pytest.approx(12.0 + 1e9 - 3.0 + 0.1)


@pytest.mark.parametrize("values", [[float(v % 97) - 40.5 for v in range(5000)], [1e300, -1e300, 5e-324, 0.0, 1e-320, 2e-320, 3.0], [2.0] * 40, [0.1, 0.2]])
def test_counting_passes_find_the_median(spark, values):
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0)], "k string, v double").repartition(5)
    got = {r.k: (r.v, r.n) for r in selection.exact_median(rows, ["k"], "v", most_held=1).collect()}
    ordered = sorted(values)
    assert got == {"a": (ordered[(len(values) - 1) // 2] / 2 + ordered[len(values) // 2] / 2, len(values)), "b": (1.0, 1)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.floats(-1e9, 1e9)), min_size=1, max_size=60))
def test_counting_passes_equal_plain_medians(spark, rows):
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    table = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.v for r in selection.exact_median(table, ["k"], "v", most_held=3).collect()}
    assert got == pytest.approx({k: median(v) for k, v in groups.items()})
