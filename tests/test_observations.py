import re

import pytest
from pyspark.sql import functions as F

from groundshift.functions.rates import rate_text, severity_bucket, signed_rate_cm
from groundshift.operators import observations as ops
from groundshift.plans import observations as q

from .compare import assert_same, duck
from .conftest import data_root

CASES = [
    ("signed_rate_cm", q.signed_rate_cm, q.SIGNED_RATE_CM_SQL),
    ("normalize_observations", q.normalize_observations, q.NORMALIZE_OBSERVATIONS_SQL),
    ("source_failover", q.source_failover, q.SOURCE_FAILOVER_SQL),
    ("motion_direction", q.motion_direction, q.MOTION_DIRECTION_SQL),
    ("severity_class", q.severity_class, q.SEVERITY_CLASS_SQL),
    ("rate_label", q.rate_label, q.RATE_LABEL_SQL),
    ("place_label", q.place_label, q.PLACE_LABEL_SQL),
    ("region_filter", q.region_filter, q.REGION_FILTER_SQL),
    ("distinct_regions", q.distinct_regions, q.DISTINCT_REGIONS_SQL),
    ("selection_extent", q.selection_extent, q.SELECTION_EXTENT_SQL),
    ("rank_by_magnitude", q.rank_by_magnitude, q.RANK_BY_MAGNITUDE_SQL),
    ("region_rate_summary", q.region_rate_summary, q.REGION_RATE_SUMMARY_SQL),
    ("region_set_filter", q.region_set_filter, q.REGION_SET_FILTER_SQL),
    ("hotspot_report_job", q.hotspot_report_job, q.HOTSPOT_REPORT_JOB_SQL),
    ("hotspot_conform", q.hotspot_conform, q.HOTSPOT_CONFORM_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_observation_query_matches_sql(spark, name, query, sql, scale):
    folder = f"{data_root()}/{scale}"
    assert_same(query(spark, folder), duck(folder), sql)


FEED_SCHEMA = (
    "line_no long, feed string, feed_priority int, record_id string, location_name string, country string, "
    "admin_level_1 string, area_type string, area_name string, postal_code string, latitude string, longitude string, "
    "lat string, lon string, subsidence_value string, value string, subsidence_unit string, unit string, "
    "baseline_days string, source_label string, source_url string, observation_notes string"
)


def _line(no, feed, prio, **kw):
    cols = [c.split()[0] for c in FEED_SCHEMA.split(", ")]
    row = {c: None for c in cols}
    row.update(line_no=no, feed=feed, feed_priority=prio, **kw)
    return tuple(row[c] for c in cols)


def test_rate_rules(spark):
    df = spark.createDataFrame(
        [("10", "IN/year"), ("-3", "cm/year"), ("12abc", None), ("abc", None), ("2.5", "mm/interval")],
        "v string, u string",
    )
    cm = signed_rate_cm(ops.leading_number(F.col("v")), F.coalesce("u", F.lit("cm/year")))
    got = [r.cm for r in df.select(cm.alias("cm")).collect()]
    assert got[0] == pytest.approx(-25.4) and got[1:4] == [-3.0, -12.0, None]
    assert got[4] == pytest.approx(-2.5 * 2.54)


def test_classes_and_labels(spark):
    df = spark.createDataFrame([(-0.19,), (-0.2,), (-2.0,), (-7.0,), (15.0,), (-0.04,), (-33.02,), (0.25,)], "cm double")
    rows = df.select(severity_bucket(F.col("cm")).alias("b"), rate_text(F.col("cm")).alias("t")).collect()
    assert [r.b for r in rows] == [None, 0, 1, 2, 3, None, 3, 0]
    assert [r.t for r in rows] == ["-0.2 cm/yr", "-0.2 cm/yr", "-2.0 cm/yr", "-7.0 cm/yr", "+15.0 cm/yr",
                                   "-0.0 cm/yr", "-33.0 cm/yr", "+0.3 cm/yr"]


def test_normalize_aliases_and_interval_units(spark):
    # Feed lines made up for the test.
    feed = spark.createDataFrame([
        _line(1, "curated", 2, latitude="", lat="5", longitude="1", subsidence_value="3"),
        _line(2, "curated", 2, latitude=" 36.50 ", longitude="-120", subsidence_value="12", subsidence_unit="mm/interval", baseline_days="12"),
        _line(3, "curated", 2, latitude="1", longitude="2", subsidence_value="1", subsidence_unit="mm/interval", baseline_days="0"),
        _line(4, "curated", 2, record_id="r4", latitude="0.0005", longitude="2", subsidence_value="n/a"),
    ], FEED_SCHEMA)
    got = {r.line_no: r for r in ops.normalize_observations(feed).collect()}
    assert set(got) == {2}
    assert got[2].cm == pytest.approx(36.525) and got[2].id == "36.5,-120" and got[2].place == "Unknown"


def test_failover_prefers_first_feed_with_valid_rows(spark):
    feed = spark.createDataFrame([
        _line(1, "staging", 1, latitude="NaN", longitude="1", subsidence_value="3"),
        _line(2, "curated", 2, latitude="1", longitude="1", subsidence_value="3"),
        _line(3, "mirror", 4, lat="1", lon="1", value="3"),
    ], FEED_SCHEMA)
    obs = ops.normalize_observations(feed)
    got = ops.source_failover(obs, ops.empty_observations(spark)).collect()
    assert [r.line_no for r in got] == [2]
    fallback = obs.filter(F.col("line_no") == 3)
    none = ops.source_failover(obs.filter(F.lit(False)), fallback).collect()
    assert len(none) == 1 and none[0].line_no is None and none[0].feed == "mirror"


def test_rank_and_regions_are_dense(spark):
    rows = [(i, "f", 1, f"id{i % 7}", "p", f"R{i % 5}" if i % 6 else "", "C", "", "", "", "", "", 0.0, 0.0, float(-(i % 9)))
            for i in range(300)]
    obs = spark.createDataFrame(rows, "line_no long, feed string, feed_priority int, id string, place string, region string, "
                                "country string, area string, zip string, source string, source_url string, notes string, "
                                "lat double, lon double, cm double").repartition(5)
    ranks = ops.rank_by_magnitude(obs).collect()
    assert sorted(r.rank for r in ranks) == list(range(1, 301))
    best = min(ranks, key=lambda r: r.rank)
    assert best.cm == -8.0 and best.id == "id0" and best.line_no == 35
    regions = sorted((r.position, r.region) for r in ops.distinct_regions(obs).collect())
    assert regions == [(1, "R0"), (2, "R1"), (3, "R2"), (4, "R3"), (5, "R4")]
    extent = ops.selection_extent(ops.region_filter(obs, "nowhere")).collect()[0]
    assert extent.n == 0 and extent.lat_min is None


def test_published_report_matches_report_of_the_feed(spark):
    import tempfile

    from pyspark.sql import functions as F

    from groundshift.operators import observations as ops
    from groundshift.sources.tables import Archive

    folder = f"{data_root()}/sf0.01"
    got = q.published_hotspot_report(spark, folder, out_dir=tempfile.mkdtemp(prefix="pub-") + "/csv")
    feed = Archive(spark, folder).hotspot_feed.filter(F.col("feed") == "curated")
    want = ops.hotspot_report(ops.normalize_observations(feed), "all", "cm")
    cols = [c for c in got.columns if c not in ("line_no", "rank")]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_rate_text_rounds_the_decimal_value(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from groundshift.functions.rates import rate_text

    # Made-up rates next to rounding ties, a zero, a tiny negative and the documented example.
    values = [-3.4499999999999997, 3.45, 0.05, 0.25, -33.02, 0.0, -1e-9, 14.95, 2.675]
    df = spark.createDataFrame([(v,) for v in values], "cm double")
    got = [r.t for r in df.select(rate_text(df.cm).alias("t")).collect()]
    want = []
    for v in values:
        mag = Decimal(repr(abs(v))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        want.append(f"{'+' if v > 0 else '-' if v < 0 else ''}{mag} cm/yr")
    assert got == want
    assert got[4] == "-33.0 cm/yr" and got[6] == "-0.0 cm/yr"


def test_labels_match_python_at_scale(spark):
    from decimal import ROUND_HALF_UP, Decimal

    folder = f"{data_root()}/sf0.1"
    src = {r.line_no: r for r in q.source_failover(spark, folder).collect()}
    for unit in ("cm", "in"):
        got = {r.line_no: r.rate_text for r in q.rate_label(spark, folder, unit=unit).collect()}
        for line_no, r in src.items():
            v = r.cm if unit == "cm" else r.cm / 2.54
            mag = Decimal(repr(abs(v))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            assert got[line_no] == f"{'+' if v > 0 else '-' if v < 0 else ''}{mag} {unit}/yr", (line_no, v)
    got = {r.line_no: (r.direction, r.severity_bucket) for r in q.severity_class(spark, folder).collect()}
    for line_no, r in src.items():
        m = abs(r.cm)
        want = ("stable", None) if m < 0.2 else (
            "subsidence" if r.cm < 0 else "uplift", 0 if m < 2 else 1 if m < 7 else 2 if m < 15 else 3)
        assert got[line_no] == want


_LEADING_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _python_observations(rows):
    """Plain-Python reading of the feed: trimmed text, header aliases, numeric prefixes, unit rules."""
    import math

    def trim(s):
        return None if s is None else s.strip(" \t\n\r\f")

    def number(s):
        m = _LEADING_NUMBER.match(s) if s is not None else None
        return float(m.group(0)) if m else None

    def short(x):
        return str(int(x)) if x == int(x) and abs(x) < 1e15 else repr(x)

    out = {}
    for r in rows:
        pick = lambda a, b: trim(r[a]) if r[a] is not None else trim(r[b])
        lat, lon = number(pick("latitude", "lat")), number(pick("longitude", "lon"))
        v = number(pick("subsidence_value", "value"))
        unit = pick("subsidence_unit", "unit") if (r["subsidence_unit"] is not None or r["unit"] is not None) else "cm/year"
        if unit.lower() == "mm/interval":
            days = number(trim(r["baseline_days"]))
            cm = None if v is None or not days else v / 10 * 365.25 / days
        else:
            cm = None if v is None else -abs(v * (2.54 if "in" in unit.lower() else 1.0))
        if not all(x is not None and math.isfinite(x) for x in (lat, lon, cm)):
            continue
        text = lambda c, default="": trim(r[c]) or default
        out[r["line_no"]] = (
            text("record_id") or f"{short(lat)},{short(lon)}", text("location_name", "Unknown"), text("admin_level_1"),
            text("country"), text("area_name"), text("postal_code"), text("source_label", "Dataset"),
            round(lat, 9), round(lon, 9), round(cm, 9),
        )
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_normalize_matches_python_reading(spark, scale):
    folder = f"{data_root()}/{scale}"
    want = _python_observations(spark.read.parquet(f"{folder}/hotspot_feed.parquet").collect())
    got = {r.line_no: (r.id, r.place, r.region, r.country, r.area, r.zip, r.source, round(r.lat, 9), round(r.lon, 9), round(r.cm, 9))
           for r in q.normalize_observations(spark, folder).collect()}
    assert got == want
