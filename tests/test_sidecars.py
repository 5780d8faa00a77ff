"""Sidecar parsing and display rows, checked against plain-Python readings of the same documents."""

import json
import math

import pytest

from groundshift.operators import sidecars as ops
from groundshift.plans import sidecars as q

from .conftest import data_root

SCALES = ["sf0.01", "odd"]


def _docs(spark, folder):
    return [(r.file_name, r.doc) for r in spark.read.parquet(f"{folder}/sidecar_docs.parquet").collect()]


def _parse(doc):
    try:
        obj = json.loads(doc)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v) and float(v) == int(v):
        return int(v)
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_matches_python(spark, scale):
    folder = f"{data_root()}/{scale}"
    want = {}
    for name, doc in _docs(spark, folder):
        o = _parse(doc)
        if o is None:
            want[name] = (False,) + (None,) * 10
            continue
        ident = o.get("identification") or {}
        poly = o.get("boundingPolygonLatLon")
        qa = o.get("qaStats")
        want[name] = (
            True, o.get("source_file"),
            ident.get("granuleId"), ident.get("missionId"), ident.get("productType"),
            _int(ident.get("trackNumber")), _int(ident.get("frameNumber")), _int(ident.get("absoluteOrbitNumber")),
            ident.get("orbitPassDirection"),
            len(poly) if isinstance(poly, list) else 0,
            len(qa) if isinstance(qa, dict) else 0,
        )
    got = {r.file_name: tuple(r)[1:] for r in q.sidecar_ingest_job(spark, folder).collect()}
    assert got == want


def _sci(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v):
        mant, exp = f"{v:.3e}".split("e")
        return f"{mant}e{exp[0]}{int(exp[1:])}"
    return json.dumps(v) if not isinstance(v, str) else v


@pytest.mark.parametrize("scale", SCALES)
def test_qa_stat_labels_match_python(spark, scale):
    folder = f"{data_root()}/{scale}"
    want = set()
    for name, doc in _docs(spark, folder):
        o = _parse(doc)
        qa = o.get("qaStats") if o else None
        if not isinstance(qa, dict):
            continue
        for pol, stats in qa.items():
            if isinstance(stats, dict):
                for k, v in stats.items():
                    want.add((name, pol, k, k.replace("_", " "), _sci(v)))
    got = {tuple(r) for r in q.qa_stat_labels(spark, folder).collect()}
    assert got == want


def _num_text(v):
    if isinstance(v, float) and math.isfinite(v) and v == int(v):
        return str(int(v))
    return str(v)


@pytest.mark.parametrize("scale", SCALES)
def test_unpivot_and_labels_match_python(spark, scale):
    folder = f"{data_root()}/{scale}"
    rows, labels = set(), set()
    for name, doc in _docs(spark, folder):
        o = _parse(doc)
        if o is None:
            continue
        i = o.get("identification") or {}
        tf = f"{'?' if i.get('trackNumber') is None else _num_text(i['trackNumber'])} / " \
             f"{'?' if i.get('frameNumber') is None else _num_text(i['frameNumber'])}"
        orbit = f"{'?' if i.get('absoluteOrbitNumber') is None else _num_text(i['absoluteOrbitNumber'])} " \
                f"({i.get('orbitPassDirection') or '?'})"
        cands = [("Granule", i.get("granuleId")), ("Instrument", i.get("instrumentName")), ("Mission", i.get("missionId")),
                 ("Track / Frame", tf), ("Orbit", orbit), ("Look direction", i.get("lookDirection")),
                 ("Product DOI", i.get("productDoi")), ("Spec version", i.get("productSpecificationVersion"))]
        for pos, (label, v) in enumerate(cands, start=1):
            if v is not None and v != "":
                rows.add((name, pos, label, str(v)))
        title = f"{i.get('missionId') or 'Testsat'} {i.get('productType') or 'L2'} ({i.get('radarBand') or 'L'}-band)"
        labels.add((name, title, f"Acquired {i.get('zeroDopplerStartTime') or 'unknown'}.",
                    f"Processed {i.get('processingDateTime') or 'unknown'} at {i.get('processingCenter') or '—'}."))
    assert {tuple(r) for r in q.metadata_unpivot(spark, folder).collect()} == rows
    assert {tuple(r) for r in q.granule_label(spark, folder, mission="Testsat").collect()} == labels


def test_parse_edge_documents(spark):
    # Made-up documents covering each way a sidecar can fail to parse, plus NaN and a whole float.
    docs = spark.createDataFrame([
        ("ok", '{"identification": {"trackNumber": 7.0, "orbitPassDirection": ""}, "qaStats": {"HH": {"min_value": NaN, "x_y": 2509.3, "n": null}}}'),
        ("truncated", '{"identification": {"trackNumber": 1'),
        ("array", '[{"a": 1}]'),
        ("two", '{"a": 1}{"b": 2}'),
        ("trailing", '{"a": 1} junk'),
        ("bracket", '{"a": 1}]'),
        ("bracket and more", '{"a": 1}] junk'),
        ("empty", ""),
    ], "file_name string, doc string")
    ingest = {r.file_name: r for r in ops.sidecar_ingest(docs).collect()}
    assert [n for n, r in sorted(ingest.items()) if r.ok] == ["ok"]
    assert ingest["ok"].trackNumber == 7 and ingest["ok"].n_vertices == 0 and ingest["ok"].n_pols == 1
    assert ingest["truncated"].n_pols is None and ingest["truncated"].source_file is None
    stats = {r.stat: (r.label, r.display) for r in ops.qa_stat_labels(docs).collect()}
    assert stats == {"min_value": ("min value", "NaN"), "x_y": ("x y", "2.509e+3"), "n": ("n", "null")}
    rows = {r.label: r.value for r in ops.metadata_unpivot(docs).collect()}
    assert rows == {"Track / Frame": "7 / ?", "Orbit": "? (?)"}


def test_numbers_and_number_like_text(spark):
    # Made-up statistics: a number kept as JSON text stays text, and only whole numbers are integers.
    doc = '{"identification": {"trackNumber": 12.7, "frameNumber": 12.0}, "qaStats": {"HH": {"a": "0.5", "b": 0.5, "c": "7d"}}}'
    docs = spark.createDataFrame([("f", doc)], "file_name string, doc string")
    assert {r.stat: r.display for r in ops.qa_stat_labels(docs).collect()} == {"a": '"0.5"', "b": "5.000e-1", "c": '"7d"'}
    row = ops.sidecar_ingest(docs).first()
    assert row.trackNumber is None and row.frameNumber == 12


def test_attribute_text_that_only_looks_like_a_number(spark):
    from groundshift.operators.attributes import QA_GROUP, qa_stats_collect

    values = {"min_value": b"7d", "max_value": b"0x1p3", "mean_value": b" 1.5e3 ", "sample_stddev": b"nan"}
    attrs = spark.createDataFrame([("g", QA_GROUP + "HH/" + k, [bytearray(v)]) for k, v in values.items()], "granule_id string, path string, raw array<binary>")
    row = qa_stats_collect(attrs).first()
    assert (row.min_value, row.max_value, row.mean_value) == (None, None, 1500.0) and row.sample_stddev != row.sample_stddev


def test_statistics_keep_the_json_text_of_strings(spark):
    # Made-up statistics: texts with quotes, backslashes and line breaks, and texts that look like special numbers.
    stats = {"a": 'say "x"', "b": "back\\slash", "c": "two\nlines", "d": "NaN", "e": float("nan"), "f": "é", "g": "", "h": ': "NaN"', "i": "-Infinity", "j": None}
    docs = spark.createDataFrame([("f", json.dumps({"qaStats": {"HH": stats}}, ensure_ascii=False))], "file_name string, doc string")
    got = {r.stat: r.display for r in ops.qa_stat_labels(docs).collect()}
    assert got == {k: json.dumps(v, ensure_ascii=False) for k, v in stats.items()}
