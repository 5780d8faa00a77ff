"""Metadata sidecar documents: parse, quarantine, and shape them for display.

A sidecar is one JSON document per granule with ``source_file``, ``identification``, ``boundingPolygonLatLon``
and ``qaStats``. Documents are parsed with ``from_json`` into text maps, so any field may be missing or of an
unexpected type without failing the row; a nested object or array stays as its JSON text until a later step
parses it. The bare ``NaN`` token is read as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.functions.text import JSON_OPTIONS, NOT_FINITE, json_object, number

# Put before texts such as "NaN", which the parser would not tell from the number.
TEXT_MARK = "\ue000"

# Identification fields reported per document by the ingest job.
INGEST_TEXT_FIELDS = ("granuleId", "missionId", "productType")
INGEST_INT_FIELDS = ("trackNumber", "frameNumber", "absoluteOrbitNumber")

# Defaults of the product title when a document leaves them out: mission, product level and radar band.
DEFAULT_MISSION = "SAR"
DEFAULT_PRODUCT_TYPE = "L2"
DEFAULT_BAND = "L"


def _text_map(text: Column) -> Column:
    return F.from_json(text, "map<string,string>", JSON_OPTIONS)


def parse_sidecars(docs: DataFrame) -> DataFrame:
    """Per document: ``ok`` and, when it parses, ``top`` (top-level fields as text), ``ident`` and ``qa`` maps.

    A document parses only if it is exactly one JSON object. A missing or null ``identification`` is an empty map.
    """
    parsed = docs.select("file_name", json_object(F.col("doc")).alias("top"))
    ident = F.coalesce(_text_map(F.col("top")["identification"]), F.create_map().cast("map<string,string>"))
    return parsed.select(
        "file_name",
        F.col("top").isNotNull().alias("ok"),
        "top",
        F.when(F.col("top").isNotNull(), ident).alias("ident"),
        _text_map(F.col("top")["qaStats"]).alias("qa"),
    )


def json_integer(text: Column) -> Column:
    """A whole JSON number as an integer (``160`` and ``160.0`` give 160); anything else gives NULL."""
    value = number(text, finite=True)
    return F.when(value == F.floor(value), value.try_cast("int"))


def sidecar_ingest(docs: DataFrame) -> DataFrame:
    """One row per document: whether it parses, its source file, key identification fields and sizes.

    Documents that do not parse keep their file name with every other column NULL, so they can be
    quarantined by ``ok = false``.
    """
    p = parse_sidecars(docs)
    ok = F.col("ok")
    ident = F.col("ident")
    n_vertices = F.coalesce(F.size(F.from_json(F.col("top")["boundingPolygonLatLon"], "array<string>", JSON_OPTIONS)), F.lit(-1))
    n_pols = F.coalesce(F.size(F.col("qa")), F.lit(-1))
    return p.select(
        "file_name",
        ok.alias("ok"),
        F.col("top")["source_file"].alias("source_file"),
        *[ident[f].alias(f) for f in INGEST_TEXT_FIELDS],
        *[json_integer(ident[f]).alias(f) for f in INGEST_INT_FIELDS],
        ident["orbitPassDirection"].alias("orbitPassDirection"),
        F.when(ok, F.greatest(n_vertices, F.lit(0))).cast("int").alias("n_vertices"),
        F.when(ok, F.greatest(n_pols, F.lit(0))).cast("int").alias("n_pols"),
    ).select(
        "file_name", "ok", "source_file", "granuleId", "missionId", "productType",
        "trackNumber", "frameNumber", "absoluteOrbitNumber", "orbitPassDirection", "n_vertices", "n_pols",
    )


def quarantined_sidecars(docs: DataFrame) -> DataFrame:
    """File names of documents that do not parse, with the reason."""
    return parse_sidecars(docs).filter(~F.col("ok")).select("file_name", F.lit("unparseable JSON").alias("reason"))


def scientific(text: Column) -> Column:
    """Display text of a JSON value: a finite number as d.ddd e±x (3 decimals, exponent without leading
    zeros, halves away from zero); anything else as its JSON text, ``null`` for a JSON null."""
    v = number(text, finite=True)
    finite = v.isNotNull() & (F.abs(v) < F.lit(float("inf")))
    formatted = F.regexp_replace(F.format_string("%.3e", v), r"e([+-])0*([0-9])", "e$1$2")
    return F.when(finite, formatted).otherwise(F.coalesce(text, F.lit("null")))


def qa_stat_labels(docs: DataFrame) -> DataFrame:
    """One display row per (document, polarisation, statistic) of a parsed document's ``qaStats``."""
    texts = F.regexp_replace("doc", r':(\s*)"([+-]?(?:NaN|INF|Infinity))"', f':$1"{TEXT_MARK}$2"')
    pols = (
        parse_sidecars(docs.withColumn("doc", texts))
        .filter(F.col("ok") & F.col("qa").isNotNull())
        .select("file_name", F.explode("qa").alias("pol", "stats_json"))
    )
    stats = pols.select("file_name", "pol", "stats_json", F.explode(_text_map(F.col("stats_json"))).alias("stat", "v"))
    # The text map drops the quotes of JSON strings; the compact text of the object still has them. It also quotes
    # NaN and infinity tokens, which are numbers.
    quoted = F.contains("stats_json", F.concat(F.lit('"'), F.col("stat"), F.lit('":"'))) & ~F.col("v").rlike(NOT_FINITE)
    as_json = F.to_json(F.struct(F.regexp_replace("v", f"^{TEXT_MARK}", "").alias("v")))
    return stats.select(
        "file_name", "pol", "stat",
        F.regexp_replace("stat", "_", " ").alias("label"),
        F.when(quoted, F.substring(as_json, F.lit(6), F.length(as_json) - 6)).otherwise(scientific(F.col("v"))).alias("display"),
    )


def _number_text(text: Column) -> Column:
    """A numeric field printed as an integer when it is whole (``7895.0`` gives ``7895``); other text unchanged."""
    as_long = text.try_cast("double").try_cast("long")
    whole = as_long.isNotNull() & (as_long.cast("double") == text.try_cast("double"))
    return F.when(whole, as_long.cast("string")).otherwise(text)


def metadata_unpivot(docs: DataFrame) -> DataFrame:
    """Eight ordered label/value rows per parsed document; empty values drop, the two composites never do."""
    p = parse_sidecars(docs).filter(F.col("ok"))
    ident = F.col("ident")
    q = F.lit("?")
    track_frame = F.concat(
        F.coalesce(_number_text(ident["trackNumber"]), q), F.lit(" / "), F.coalesce(_number_text(ident["frameNumber"]), q)
    )
    direction = ident["orbitPassDirection"]
    orbit = F.concat(
        F.coalesce(_number_text(ident["absoluteOrbitNumber"]), q),
        F.lit(" ("), F.when(direction.isNull() | (direction == ""), q).otherwise(direction), F.lit(")"),
    )
    rows = [
        ("Granule", ident["granuleId"]),
        ("Instrument", ident["instrumentName"]),
        ("Mission", ident["missionId"]),
        ("Track / Frame", track_frame),
        ("Orbit", orbit),
        ("Look direction", ident["lookDirection"]),
        ("Product DOI", ident["productDoi"]),
        ("Spec version", ident["productSpecificationVersion"]),
    ]
    candidates = F.array(*[F.struct(F.lit(label).alias("label"), v.alias("value")) for label, v in rows])
    return (
        p.select("file_name", F.posexplode(candidates).alias("i", "r"))
        .filter(F.col("r.value").isNotNull() & (F.col("r.value") != ""))
        .select("file_name", (F.col("i") + 1).cast("int").alias("pos"), F.col("r.label").alias("label"), F.col("r.value").alias("value"))
    )


def granule_label(docs: DataFrame, mission: str = DEFAULT_MISSION) -> DataFrame:
    """Title, acquisition caption and processing caption per parsed document, with defaults for empty fields."""
    ident = F.col("ident")

    def or_default(field: str, default: str) -> Column:
        v = ident[field]
        return F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(v)

    title = F.concat(
        or_default("missionId", mission), F.lit(" "), or_default("productType", DEFAULT_PRODUCT_TYPE),
        F.lit(" ("), or_default("radarBand", DEFAULT_BAND), F.lit("-band)"),
    )
    acquired = F.concat(F.lit("Acquired "), or_default("zeroDopplerStartTime", "unknown"), F.lit("."))
    processed = F.concat(
        F.lit("Processed "), or_default("processingDateTime", "unknown"),
        F.lit(" at "), or_default("processingCenter", "—"), F.lit("."),
    )
    return (
        parse_sidecars(docs)
        .filter(F.col("ok"))
        .select("file_name", title.alias("title"), acquired.alias("acquired"), processed.alias("processed"))
    )
