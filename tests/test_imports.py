"""Stored search pages and raw boundary features against plain readings with the json module."""

import json

import pytest

from groundshift.plans import catalog, spatial
from groundshift.sources.csv_io import read_csv_text
from groundshift.sources.files import boundary_table, page_manifest
from groundshift.sources.tables import read_table

from .conftest import data_root

NAMES = {"state": "NAME", "county": "NAMELSAD", "zip": "ZCTA5CE20"}


def parsed(doc: str):
    try:
        found = json.loads(doc)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_manifest_matches_a_plain_reading(spark, tmp_path, scale):
    folder = f"{data_root()}/{scale}"
    best, broken = {}, set()
    for page in read_table(spark, folder, "catalog_pages").collect():
        doc = parsed(page.doc)
        if doc is None:
            broken.add(page.page_name)
        for entry in ((doc or {}).get("feed") or {}).get("entry") or []:
            links = [x["href"] for x in entry.get("links") or [] if (x.get("href") or "").endswith(".h5")]
            if links:
                name, key = links[0].rsplit("/", 1)[-1], (page.harvested_at, links[0])
                old = best.get(name)
                if old is None or key[0] > old[0] or (key[0] == old[0] and key[1] < old[1]):
                    best[name] = key
    rows = catalog.page_manifest_job(spark, folder, f"{tmp_path}/out").collect()
    assert len(rows) == len(best) and {r.file_name: (r.harvested_at, r.url) for r in rows} == best
    assert {r.page_name for r in read_csv_text(spark, f"{tmp_path}/out/unparsed_pages", ["page_name"]).collect()} == broken


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_boundary_import_matches_a_plain_reading(spark, scale):
    folder = f"{data_root()}/{scale}"
    want = {}
    for row in read_table(spark, folder, "boundary_features").collect():
        doc = parsed(row.doc) or {}
        shape = doc.get("geometry") or {"type": "Polygon", "coordinates": []}
        parts = [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
        rings = [[tuple(p) for p in ring] for part in parts for ring in part]
        want[row.layer, row.feature_no] = ((doc.get("properties") or {}).get(NAMES[row.layer]), rings)
    rows = spatial.boundary_import_job(spark, folder).collect()
    assert {(r.level, r.feature_no): (r.name, [[tuple(p) for p in ring] for ring in r.rings]) for r in rows} == want
    assert len({r.polygon_id for r in rows}) == len(rows) == len(want)


def test_broken_texts(spark):
    # Made-up texts that end early, go on after the object, or are no object.
    good = '{"properties": {"NAME": "A"}, "geometry": {"type": "Polygon", "coordinates": [[[1, 2], [3, 4], [1, 2]]]}}'
    docs = [good, good[:-1], good + "]", "[" + good + "]", "null", "", None, '{"properties": null, "geometry": null}']
    features = spark.createDataFrame([("state", i, d) for i, d in enumerate(docs)], "layer string, feature_no long, doc string")
    got = {r.feature_no: (r.name, len(r.rings)) for r in boundary_table(features).collect()}
    assert got == {0: ("A", 1)} | {i: (None, 0) for i in range(1, len(docs))}
    pages = spark.createDataFrame([("p", None, d) for d in docs], "page_name string, harvested_at timestamp_ntz, doc string")
    assert page_manifest(pages).count() == 0
