import datetime as dt

import pytest

from groundshift.operators import catalog as ops
from groundshift.plans import catalog as q

from .compare import assert_same, duck

CASES = [
    ("catalog_filter", q.catalog_filter, q.CATALOG_FILTER_SQL),
    ("asset_manifest", q.asset_manifest, q.ASSET_MANIFEST_SQL),
    ("catalog_bbox_join", q.catalog_bbox_join, q.CATALOG_BBOX_JOIN_SQL),
    ("latest_per_product", q.latest_per_product, q.LATEST_PER_PRODUCT_SQL),
    ("catalog_freshness", q.catalog_freshness, q.CATALOG_FRESHNESS_SQL),
    ("granule_cap", q.granule_cap, q.GRANULE_CAP_SQL),
    ("lookback_window", q.lookback_window, q.LOOKBACK_WINDOW_SQL),
    ("catalog_search", q.catalog_search, q.CATALOG_SEARCH_SQL),
    ("catalog_late_listings", q.catalog_late_listings, q.CATALOG_LATE_LISTINGS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_query_matches_sql(spark, name, query, sql, scale, tables_dir, odd_dir):
    folder = tables_dir if scale == "sf0.01" else odd_dir
    assert_same(query(spark, folder), duck(folder), sql)


def _listing(spark, rows):
    schema = (
        "granule_id string, short_name string, title string, time_start timestamp_ntz, time_end timestamp_ntz, "
        "lon_min double, lat_min double, lon_max double, lat_max double, links array<struct<href:string>>, "
        "ingested_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def test_manifest_takes_first_exact_suffix(spark):
    t = dt.datetime(2026, 1, 1)
    links = [{"href": u} for u in ("a.xml", "b.H5", "c.h5?x=1", None, "x/d.h5", "e.h5")]
    df = _listing(spark, [
        ("g1", "P", "g1", t, t, 0.0, 0.0, 1.0, 1.0, links, t),
        ("g2", "P", "g2", t, t, 0.0, 0.0, 1.0, 1.0, [], t),
        ("g3", "P", "g3", t, t, 0.0, 0.0, 1.0, 1.0, None, t),
    ])
    rows = ops.asset_manifest(df).collect()
    assert [(r.granule_id, r.url, r.file_name) for r in rows] == [("g1", "x/d.h5", "d.h5")]


def test_current_listing_is_latest_ingested(spark):
    t = dt.datetime(2026, 1, 1)
    df = _listing(spark, [
        ("g1", "P", "old", t, t, 0.0, 0.0, 1.0, 1.0, [], t),
        ("g1", "P", "new", t, t, 0.0, 0.0, 1.0, 1.0, [], t + dt.timedelta(days=40)),
        ("g1", "P", "new", t, t, 0.0, 0.0, 1.0, 1.0, [], t + dt.timedelta(days=40)),
    ])
    rows = ops.current_listings(df).collect()
    assert len(rows) == 1 and rows[0].title == "new"


def test_boxes_meet_edges_antimeridian_and_points(spark):
    areas = spark.createDataFrame(
        [(1, 170.0, 50.0, -170.0, 70.0), (2, -118.0, 34.5, -118.0, 34.5), (3, -100.0, 40.0, -90.0, 30.0), (4, 0.0, 0.0, None, 1.0)],
        "area_id long, lon_min double, lat_min double, lon_max double, lat_max double",
    )
    boxes = spark.createDataFrame(
        [("east", 175.0, 60.0, 179.0, 61.0), ("west", -175.0, 60.0, -171.0, 61.0), ("edge", -170.0, 70.0, -160.0, 80.0),
         ("cross", 179.0, 55.0, -179.0, 56.0), ("pt", -119.0, 34.0, -118.0, 34.5), ("miss", -60.0, 60.0, -50.0, 61.0),
         ("inv", -95.0, 35.0, -94.0, 36.0)],
        "granule_id string, lon_min double, lat_min double, lon_max double, lat_max double",
    )
    got = sorted((r.area_id, r.granule_id) for r in ops.boxes_meet(areas, "area_id", boxes, "granule_id", 7.0).collect())
    assert got == [(1, "cross"), (1, "east"), (1, "edge"), (1, "west"), (2, "pt")]


def test_granule_cap_uncapped_positions_are_dense(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(f"g{i:03d}", "P", None, t + dt.timedelta(hours=i // 3), None, 0.0, 0.0, 1.0, 1.0, None, t) for i in range(200)]
    df = _listing(spark, rows).repartition(7)
    got = ops.granule_cap(df, None).collect()
    pos = {r.granule_id: r.position for r in got}
    assert sorted(pos.values()) == list(range(1, 201))
    assert pos["g000"] == 1 and pos["g199"] == 200 and pos["g100"] == 101


def test_freshness_absent_product(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(f"g{i}", "P", None if i == 6 else f"t{i}", t + dt.timedelta(days=i), None, 0.0, 0.0, 1.0, 1.0, None, t) for i in range(7)]
    got = {r.product: r for r in ops.catalog_freshness(spark, _listing(spark, rows), ["P", "Q"]).collect()}
    assert got["P"].hits == 5 and got["P"].total_granules == 7 and got["P"].sample_titles == ["", "t5", "t4"]
    assert got["Q"].hits == 0 and got["Q"].sample_titles == [] and got["Q"].error is None


def test_freshness_report_keeps_null_error(spark, tables_dir, tmp_path):
    out = str(tmp_path / "report")
    q.catalog_freshness(spark, tables_dir, report_dir=out).collect()
    import glob
    import json
    files = glob.glob(f"{out}/*.json")
    docs = [json.loads(line) for f in files for line in open(f) if line.strip()]
    assert len(docs) == 1
    assert docs[0]["generated_at"] == "2026-11-30T00:00:00Z"
    assert all("error" in v and v["error"] is None for v in docs[0]["datasets"].values())
    assert set(docs[0]["datasets"]) == set(q.FRESHNESS_PRODUCTS)


def test_late_listings_threshold(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [("a", "P", None, t, None, 0.0, 0.0, 1.0, 1.0, None, t + dt.timedelta(days=30)),
            ("b", "P", None, t, None, 0.0, 0.0, 1.0, 1.0, None, t + dt.timedelta(days=30, seconds=1))]
    r = ops.catalog_late_listings(_listing(spark, rows)).collect()[0]
    assert (r.n, r.n_late) == (2, 1)
    assert r.max_delay_hours == pytest.approx(720 + 1 / 3600)


def test_window_function_plans_partial_limit(spark, tables_dir):
    plan = q.latest_per_product(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
