import pytest
from pyspark.sql import functions as F

from groundshift.functions.dates import baseline_days, season_of
from groundshift.operators import attributes as ops
from groundshift.operators import footprint as fp
from groundshift.plans import attributes as q

from .compare import assert_same, duck

CASES = [
    ("attribute_normalize", q.attribute_normalize, q.ATTRIBUTE_NORMALIZE_SQL),
    ("acquisition_dates", q.acquisition_dates, q.ACQUISITION_DATES_SQL),
    ("temporal_baseline", q.temporal_baseline, q.TEMPORAL_BASELINE_SQL),
    ("season_label", q.season_label, q.SEASON_LABEL_SQL),
    ("identification_extract", q.identification_extract, q.IDENTIFICATION_EXTRACT_SQL),
    ("qa_stats_collect", q.qa_stats_collect, q.QA_STATS_COLLECT_SQL),
    ("footprint_vertices", q.footprint_vertices, q.FOOTPRINT_VERTICES_SQL),
    ("footprint_center", q.footprint_center, q.FOOTPRINT_CENTER_SQL),
    ("georeference_resolve", q.georeference_resolve, q.GEOREFERENCE_RESOLVE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_attribute_query_matches_sql(spark, name, query, sql, scale):
    from .conftest import data_root
    folder = f"{data_root()}/{scale}"
    assert_same(query(spark, folder), duck(folder), sql)


def _attrs(spark, rows):
    return spark.createDataFrame(rows, "granule_id string, source_file string, path string, raw array<binary>")


def test_decode_replaces_invalid_bytes_and_joins_lists(spark):
    df = _attrs(spark, [
        ("g", "f", "/a", [bytearray(b"SDS-\xff\xfeB")]),
        ("g", "f", "/b", [bytearray(b"x"), bytearray(b"y")]),
        ("g", "f", "/b", [bytearray(b"x"), bytearray(b"y")]),
    ])
    rows = {r.path: r for r in ops.attribute_normalize(df).collect()}
    assert rows["/a"].value == "SDS-��B"
    assert rows["/b"].value == '["x","y"]' and rows["/b"].items == ["x", "y"]
    assert len(rows) == 2


def test_dates_fall_back_and_baseline(spark):
    p = ops.IDENTIFICATION
    df = _attrs(spark, [
        ("g1", "f", p + "referenceZeroDopplerStartTime", [bytearray(b"")]),
        ("g1", "f", p + "referenceDatetime", [bytearray(b"2024-01-01T00:00:00")]),
        ("g1", "f", p + "secondaryZeroDopplerStartTime", [bytearray(b"2024-01-25T10:00:00.123456789")]),
        ("g2", "f", p + "secondaryZeroDopplerStartTime", [bytearray(b"2024-02-30T00:00:00")]),
        ("g3", "f", "/other", [bytearray(b"1")]),
    ])
    got = {r.granule_id: r for r in ops.temporal_baseline(ops.acquisition_dates(df)).collect()}
    assert (got["g1"].ref_date, got["g1"].sec_date, got["g1"].baseline_days) == ("2024-01-01", "2024-01-25", 24)
    assert (got["g2"].ref_date, got["g2"].sec_date, got["g2"].baseline_days) == ("", "2024-02-30", 12)
    assert (got["g3"].ref_date, got["g3"].baseline_days) == ("", 12)


def test_date_rules(spark):
    df = spark.createDataFrame([("2024-1-5", "2024-01-05", "2024-12-01"), ("2024-03-01", "2024-3-1", ""),
                                ("2024-02-30", "2024-02-01", "2024-06-15T00:00")], "a string, b string, c string")
    got = df.select(baseline_days(F.col("a"), F.col("b")).alias("d"), season_of(F.col("c")).alias("s")).collect()
    assert [(r.d, r.s) for r in got] == [(0, "Winter"), (0, "annual"), (12, "Summer")]


def test_identification_integers_and_rejects(spark):
    p = ops.IDENTIFICATION
    df = _attrs(spark, [
        ("g1", "f", p + "trackNumber", [bytearray(b"0")]),
        ("g1", "f", p + "frameNumber", [bytearray(b"12"), bytearray(b"12")]),
        ("g1", "f", p + "absoluteOrbitNumber", [bytearray(b"7x")]),
        ("g2", "f", "/science/LSAR/QA/data/frequencyA/HHHH/min_value", [bytearray(b"nan")]),
    ])
    ident = ops.identification_extract(df).collect()
    assert len(ident) == 1 and (ident[0].trackNumber, ident[0].frameNumber, ident[0].absoluteOrbitNumber) == (0, None, None)
    assert [r.granule_id for r in ops.identification_rejects(df).collect()] == ["g2"]
    qa = ops.qa_stats_collect(df).collect()[0]
    assert qa.pol == "HHHH" and qa.min_value != qa.min_value and qa.max_value is None


def test_footprint_parse_rules(spark):
    df = spark.createDataFrame(
        [("a", "POLYGON ((1 2 9, x y, 3, 4 5))"), ("b", "POINT (1 2)"), ("c", ""), ("d", None),
         ("e", "MULTIPOLYGON (((1 2, 3 4, 1 2)), ((5 6, 7 8, 5 6)))"), ("f", "POLYGON ((0 0, 1 0, 0 1, 0 0), (0.1 0.1, 0.2 0.1, 0.1 0.1))")],
        "granule_id string, boundingPolygon string",
    )
    v = fp.footprint_vertices(df).collect()
    by = {}
    for r in v:
        by.setdefault(r.granule_id, []).append((r.pos, r.lat, r.lon))
    assert by["a"] == [(0, 2.0, 1.0), (1, 5.0, 4.0)]
    assert by["e"] == [(0, 4.0, 3.0), (1, 2.0, 1.0)]
    assert by["f"] == [(0, 0.0, 0.0), (1, 0.0, 1.0), (2, 1.0, 0.0), (3, 0.1, 0.2), (4, 0.1, 0.1)] and "b" not in by and "c" not in by
    centers = {r.granule_id: r for r in fp.footprint_center(fp.footprint_vertices(df)).collect()}
    assert centers["a"].center_lat == 3.5 and centers["a"].center_lon == 2.5
    assert sorted(r.granule_id for r in fp.empty_footprints(df, fp.footprint_vertices(df)).collect()) == ["b", "c", "d"]
