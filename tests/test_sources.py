"""File readers: made-up files with awkward rows, and exact round trips of the archive's tables."""

import json
import os
import tempfile

import pytest

from groundshift.plans.catalog import catalog_page_manifest
from groundshift.operators.spatial import point_in_polygon_join
from groundshift.sources import files

from .compare import spark_rows
from .conftest import data_root


def _folder():
    return tempfile.mkdtemp(prefix="files-")


def test_sidecar_files_round_trip(spark):
    folder = f"{data_root()}/sf0.01"
    table = spark.read.parquet(f"{folder}/sidecar_docs.parquet")
    out = _folder()
    for r in table.collect():
        with open(os.path.join(out, r.file_name), "w", encoding="utf-8") as fh:
            fh.write(r.doc)
    assert spark_rows(files.read_sidecar_files(spark, out)) == spark_rows(table)


def test_hotspot_csv_reader_keeps_text_as_published(spark):
    out = _folder()
    # Made-up feed file: quoted comma, doubled quotes, CRLF endings, a blank line, a leading-zero code,
    # an empty field and padded fields.
    text = (
        'record_id,location_name,postal_code,latitude,longitude,subsidence_value,subsidence_unit\r\n'
        'a1,"Vel, North","09000", 12.5 ,-3,4.2,in/year\r\n'
        '\r\n'
        'a2,"Say ""Hi""",,1,2,,cm/year\r\n'
    )
    with open(os.path.join(out, "feed.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = sorted(files.read_hotspot_csv(spark, out, "mirror", 4).collect(), key=lambda r: r.record_id)
    assert [r.location_name for r in rows] == ["Vel, North", 'Say "Hi"']
    assert rows[0].postal_code == "09000" and rows[0].latitude == "12.5"
    assert rows[1].postal_code == "" and rows[1].subsidence_value == ""
    assert rows[0].lat is None and rows[0].unit is None
    assert len({r.line_no for r in rows}) == 2 and {r.feed for r in rows} == {"mirror"}


def test_catalog_pages(spark):
    out = _folder()
    # Made-up search pages: two entries, an empty feed, a page without entries, and a truncated page.
    pages = {
        "p1.json": {"feed": {"entry": [{"title": "G1", "links": [{"href": "https://h/G1.h5"}]}, {"title": "G2"}]}},
        "p2.json": {"feed": {}},
        "p3.json": {"other": 1},
    }
    for name, doc in pages.items():
        with open(os.path.join(out, name), "w") as fh:
            json.dump(doc, fh)
    with open(os.path.join(out, "p4.json"), "w") as fh:
        fh.write('{"feed": {"entry": [')
    got = sorted((r.page, r.position, r.title, None if r.links is None else [l.href for l in r.links])
                 for r in files.read_catalog_pages(spark, out).collect())
    assert got == [("p1.json", 0, "G1", ["https://h/G1.h5"]), ("p1.json", 1, "G2", None)]
    assert [r.page for r in files.unreadable_catalog_pages(spark, out).collect()] == ["p4.json"]


def test_geojson_boundaries_feed_the_containment_join(spark):
    out = _folder()
    square = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]
    other = [[10, 10], [12, 10], [12, 12], [10, 12], [10, 10]]
    # Made-up county layer: a polygon with a hole, a two-part multipolygon and a point to skip.
    doc = {"type": "FeatureCollection", "features": [
        {"properties": {"NAMELSAD": "Holed County"}, "geometry": {"type": "Polygon", "coordinates": [square, hole]}},
        {"properties": {"NAMELSAD": "Split County"}, "geometry": {"type": "MultiPolygon",
                                                                "coordinates": [[other], [[[20, 20], [21, 20], [21, 21], [20, 20]]]]}},
        {"properties": {"NAMELSAD": "Dot"}, "geometry": {"type": "Point", "coordinates": [5, 5]}},
    ]}
    with open(os.path.join(out, "county.json"), "w") as fh:
        json.dump(doc, fh)
    other_layer = _folder()
    with open(os.path.join(other_layer, "state.json"), "w") as fh:
        json.dump({"features": [{"properties": {"NAME": "Round State"}, "geometry": {"type": "Polygon", "coordinates": [other]}}]}, fh)
    layers = files.read_boundary_layers(spark, {"state": other_layer, "county": out})
    assert layers.count() == layers.select("polygon_id").distinct().count() == 3
    layer = layers.filter("level = 'county'")
    shapes = {r.name: [len(ring) for ring in r.rings] for r in layer.collect()}
    assert shapes == {"Holed County": [5, 5], "Split County": [5, 4]}
    pts = spark.createDataFrame([(0.5, 0.5), (2.0, 2.0), (11.0, 11.0), (20.7, 20.2)], "lat double, lon double")
    got = {(r.lat, r.lon): r.name for r in point_in_polygon_join(pts, layer, "county").collect()}
    assert got == {(0.5, 0.5): "Holed County", (2.0, 2.0): None, (11.0, 11.0): "Split County", (20.7, 20.2): None}


def test_granule_files_to_tiles_and_axes(spark):
    import numpy as np

    from groundshift.sources import granules

    out = _folder()
    # Made-up granules: one with HH phase and VV coherence, one with only an ungrouped phase layer.
    rng = np.random.default_rng(7)
    arrays = {
        "g1": {
            granules.dataset_path("HH", "unwrappedPhase"): rng.normal(size=(7, 10)).astype(np.float32),
            granules.dataset_path("VV", "coherenceMagnitude"): rng.uniform(size=(7, 10)).astype(np.float32),
            granules.dataset_path("HH", "xCoordinates"): np.arange(10, dtype=np.float64) * 80.0,
            granules.dataset_path("HH", "yCoordinates"): np.arange(7, dtype=np.float64) * -80.0,
        },
        "g2": {granules.dataset_path("", "unwrappedPhase"): rng.normal(size=(3, 5))},
    }
    rows = []
    for gid, datasets in arrays.items():
        path = os.path.join(out, f"{gid}.npz")
        np.savez(path, **datasets)
        rows.append((gid, path))
    manifest = spark.createDataFrame(rows, "granule_id string, path string")

    got = {(r.granule_id, r.layer, r.pol, r.row0, r.col0): (r.height, r.width, list(r.values))
           for r in granules.read_granule_tiles(manifest, tile=4).collect()}
    want = {}
    for gid, datasets in arrays.items():
        for name, arr in datasets.items():
            if arr.ndim != 2:
                continue
            layer = "phase" if name.endswith("unwrappedPhase") else "coherence"
            pol = name.split("/")[-2] if name.split("/")[-2] in ("HH", "VV") else ""
            for r0 in range(0, arr.shape[0], 4):
                for c0 in range(0, arr.shape[1], 4):
                    block = arr[r0:r0 + 4, c0:c0 + 4].astype(np.float64)
                    want[(gid, layer, pol, r0, c0)] = (block.shape[0], block.shape[1], block.ravel().tolist())
    assert got == want

    axes = {(r.granule_id, r.pol, r.axis): (r.start, list(r.coords)) for r in granules.read_granule_axes(manifest).collect()}
    assert axes == {
        ("g1", "HH", "x"): (0, [j * 80.0 for j in range(10)]),
        ("g1", "HH", "y"): (0, [i * -80.0 for i in range(7)]),
    }


def test_granule_files_to_attributes(spark):
    import numpy as np

    from groundshift.operators.attributes import acquisition_dates, epsg_codes
    from groundshift.sources import granules

    out = _folder()
    ident = "/science/LSAR/identification/"
    proj = "/science/LSAR/GUNW/grids/frequencyA/unwrappedInterferogram/projection"
    # Made-up granule: dates as bytes, an invalid UTF-8 byte, a projection code as an attribute, a raster to skip.
    np.savez(
        os.path.join(out, "g1.npz"),
        **{
            ident + "referenceZeroDopplerStartTime": np.array(b"2026-03-01T10:00:00.123456789"),
            ident + "secondaryZeroDopplerStartTime": np.array(b"2026-03-13T10:00:00"),
            ident + "missionId": np.array(b"LSM\xff"),
            proj + "@epsg_code": np.array(32611),
            proj + "/unwrappedPhase": np.zeros((9, 9)),
        },
    )
    manifest = spark.createDataFrame([("g1", os.path.join(out, "g1.npz"))], "granule_id string, path string")
    attrs = granules.read_granule_attrs(manifest)
    rows = {r.path: [bytes(b) for b in r.raw] for r in attrs.collect()}
    assert rows[proj + "@epsg_code"] == [b"32611"] and rows[ident + "missionId"] == [b"LSM\xff"]
    assert proj + "/unwrappedPhase" not in rows
    assert {r.source_file for r in attrs.collect()} == {"g1.npz"}
    dates = acquisition_dates(attrs).collect()[0]
    assert (dates.ref_date, dates.sec_date) == ("2026-03-01", "2026-03-13")
    assert epsg_codes(attrs).collect()[0].epsg == 32611


def test_csv_files_with_different_headers_load_together(spark):
    out = _folder()
    # Made-up feeds: the same columns in another order, and one with short headers.
    for name, text in {
        "a.csv": "latitude,longitude,subsidence_value\n1,2,3\n",
        "b.csv": "longitude,latitude,subsidence_value\n20,10,30\n",
        "c.csv": "lat,lon,value\n100,200,300\n",
    }.items():
        with open(os.path.join(out, name), "w") as fh:
            fh.write(text)
    rows = files.read_hotspot_csv(spark, out, "made_up", 1).collect()
    assert sorted((r.latitude, r.longitude, r.lat, r.lon) for r in rows if r.latitude) == [("1", "2", None, None), ("10", "20", None, None)]
    assert [(r.lat, r.lon, r.value) for r in rows if r.lat] == [("100", "200", "300")]
    assert len({r.line_no for r in rows}) == 3


def test_long_attributes_are_kept_and_hdf5_attributes_refused(spark):
    import numpy as np

    from groundshift.sources import granules

    out = _folder()
    # A made-up list of 200 names, and a raster that is no attribute.
    names = np.array([f"file{i}" for i in range(200)])
    np.savez(os.path.join(out, "g.npz"), **{"/inputs": names, granules.dataset_path("HH", "unwrappedPhase"): np.zeros((2, 2))})
    manifest = spark.createDataFrame([("g", os.path.join(out, "g.npz"))], "granule_id string, path string")
    rows = granules.read_granule_attrs(manifest).collect()
    assert [(r.path, len(r.raw)) for r in rows] == [("/inputs", 200)]
    with pytest.raises(ValueError, match="npz"):
        granules.read_granule_attrs(manifest, kind="hdf5")


def test_page_manifest_takes_the_latest_page(spark):
    import datetime as dt

    page = lambda host: json.dumps({"feed": {"entry": [{"title": "g", "links": [{"href": f"https://{host}/g.xml"}, {"href": f"https://{host}/g.h5"}]}]}})
    # Made-up pages: one granule harvested twice, a page without entries and a cut one.
    rows = [("p1", dt.datetime(2026, 1, 1), page("old")), ("p2", dt.datetime(2026, 1, 2), page("new")), ("p3", dt.datetime(2026, 1, 3), "{}"), ("p4", dt.datetime(2026, 1, 4), '{"feed": {"ent')]
    out = _folder()
    spark.createDataFrame(rows, "page_name string, harvested_at timestamp_ntz, doc string").write.parquet(out + "/catalog_pages.parquet")
    assert [tuple(r) for r in catalog_page_manifest(spark, out).collect()] == [("g", "https://new/g.h5", "g.h5")]
