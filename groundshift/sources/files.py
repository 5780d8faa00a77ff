"""Readers for the archive's raw file formats, each producing the table the operators expect.

* catalog search pages (JSON, one page per file) -> one row per listed entry
* published hotspot feeds (CSV with a header) -> feed lines with every field as text
* boundary layers (GeoJSON feature collections) -> polygons with rings of (lon, lat)
* metadata sidecars (one JSON document per file) -> (file_name, doc)

All of them are Spark readers: files are split across tasks and nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.functions.text import json_object

# Feed columns under their long and short headers; a column a file's header lacks is NULL.
FEED_TEXT_COLUMNS = (
    "record_id", "location_name", "country", "admin_level_1", "area_type", "area_name", "postal_code",
    "latitude", "longitude", "lat", "lon", "subsidence_value", "value", "subsidence_unit", "unit",
    "baseline_days", "source_label", "source_url", "observation_notes",
)

# Property that names an area in each boundary layer (state, county and zip code tabulation area).
BOUNDARY_NAME_PROPERTY = {"state": "NAME", "county": "NAMELSAD", "zip": "ZCTA5CE20"}

CATALOG_PAGE_SCHEMA = "feed struct<entry: array<struct<title: string, links: array<struct<href: string>>>>>"


def _catalog_pages(spark: SparkSession, path: str) -> DataFrame:
    """Each page file as one row: its name, whether it is a JSON object, and the parsed page."""
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.substring_index(F.input_file_name(), "/", -1).alias("page"),
        F.from_json("value", "map<string,string>").isNotNull().alias("readable"),
        F.from_json("value", CATALOG_PAGE_SCHEMA).alias("p"),
    )


def read_catalog_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per entry of stored catalog pages: page file, position in the page, title and links.

    A page without ``feed`` or ``entry`` gives no rows; a page that is not JSON gives no rows and appears in
    :func:`unreadable_catalog_pages`.
    """
    return (
        _catalog_pages(spark, path)
        .filter("readable")
        .select("page", F.posexplode("p.feed.entry").alias("position", "e"))
        .select("page", F.col("position").cast("int").alias("position"), "e.title", "e.links")
    )


def unreadable_catalog_pages(spark: SparkSession, path: str) -> DataFrame:
    """Page files that are not one JSON object, for the catalog report's error slot."""
    return _catalog_pages(spark, path).filter(~F.col("readable")).select("page")


PAGE_SCHEMA = (
    "feed struct<entry: array<struct<id: string, title: string, short_name: string, time_start: string, "
    "links: array<struct<href: string>>>>>"
)


def page_listings(pages: DataFrame) -> DataFrame:
    """Listings of stored catalog pages, in the columns that the catalog operators read.

    ``pages`` has ``doc``, one page of search results as JSON, and ``harvested_at``. A page that does not parse, or has
    no entries, gives no rows. The title names the granule; an entry without one goes by its id.
    """
    entries = pages.select("harvested_at", F.explode(F.from_json("doc", PAGE_SCHEMA)["feed"]["entry"]).alias("e"))
    return entries.select(
        F.coalesce("e.title", "e.id").alias("granule_id"),
        "e.short_name",
        "e.title",
        F.to_timestamp_ntz(F.regexp_replace("e.time_start", "Z$", "")).alias("time_start"),
        "e.links",
        F.col("harvested_at").alias("ingested_at"),
    ).where("granule_id is not null")


def read_hotspot_csv(spark: SparkSession, path: str, feed: str, priority: int) -> DataFrame:
    """Feed lines of CSV files with a header, every field as trimmed text, absent columns NULL.

    Quoted fields may hold commas and doubled quotes; blank lines are skipped; LF and CRLF both end a line.
    An empty field of a present column is the empty string. ``line_no`` is a unique id that increases with
    the line's place in the files. Types are never inferred, so codes such as ``09000`` keep their leading
    zeros.
    """
    lines = spark.read.text(path).where(F.trim("value") != "").select(F.col("_metadata.file_path").alias("file"), "value")
    # One row for each file. Files are read together with those that have the same header.
    lines = lines.withColumn("place", F.monotonically_increasing_id())
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header")).collect()
    files: dict[str, list[str]] = {}
    for row in sorted(headers, key=lambda row: row["file"]):
        files.setdefault(row["header"].strip(), []).append(row["file"])
    if not files:
        return spark.createDataFrame([], f"line_no long, feed string, feed_priority int, {', '.join(f'{c} string' for c in FEED_TEXT_COLUMNS)}")
    rows = None
    for same in files.values():
        part = _feed_fields(spark, same)
        rows = part if rows is None else rows.unionByName(part)
    return rows.select(
        (F.monotonically_increasing_id() + F.lit(1)).alias("line_no"),
        F.lit(feed).alias("feed"),
        F.lit(priority).cast("int").alias("feed_priority"),
        *FEED_TEXT_COLUMNS,
    )


def _feed_fields(spark: SparkSession, files: list[str]) -> DataFrame:
    """The feed's text columns of CSV files that share one header."""
    raw = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(files)
    )
    present = set(raw.columns)
    return raw.select(
        *[
            F.coalesce(F.col(c), F.lit("")).alias(c) if c in present else F.lit(None).cast("string").alias(c)
            for c in FEED_TEXT_COLUMNS
        ]
    )


def boundary_polygons(features: DataFrame) -> DataFrame:
    """Polygons of raw boundary features: polygon_id, level, name and rings of (lon, lat).

    ``features`` has ``layer``, ``feature_no`` (unique within a layer) and ``doc``, the feature as GeoJSON. Repeated
    rows count once. Polygon and MultiPolygon features are kept (a multipolygon contributes all rings of all its
    parts); others are skipped. The id combines the number with the layer, so layers never share one.
    """
    schema = "properties map<string,string>, geometry struct<type: string, coordinates: string>"
    f = features.dropDuplicates(["layer", "feature_no"]).withColumn("f", F.from_json("doc", schema))
    levels = list(BOUNDARY_NAME_PROPERTY)
    level = F.array_position(F.lit(levels), F.col("layer")) - 1
    name = F.coalesce(*[F.when(F.col("layer") == k, F.col("f.properties").getItem(v)) for k, v in BOUNDARY_NAME_PROPERTY.items()])
    polygon = F.from_json("f.geometry.coordinates", "array<array<array<double>>>")
    multi = F.flatten(F.from_json("f.geometry.coordinates", "array<array<array<array<double>>>>"))
    rings = F.when(F.col("f.geometry.type") == "Polygon", polygon).when(F.col("f.geometry.type") == "MultiPolygon", multi)
    vertex = lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat"))
    return (
        f.where(F.col("layer").isin(levels))
        .select(
            (F.col("feature_no") * len(levels) + level).alias("polygon_id"),
            F.col("layer").alias("level"),
            name.alias("name"),
            F.transform(rings, lambda ring: F.transform(ring, vertex)).alias("rings"),
        )
        .where(F.col("rings").isNotNull())
    )


def boundary_table(features: DataFrame) -> DataFrame:
    """Every raw boundary feature once, with an id that is unique across the layers, its name and all its rings.

    Unlike :func:`boundary_polygons`, no feature is left out: without geometry, or if its text does not parse, it has no
    rings. Each layer's features get every third id.
    """
    levels = list(BOUNDARY_NAME_PROPERTY)
    place = F.array_position(F.lit(levels), F.col("layer")) - 1
    f = features.dropDuplicates(["layer", "feature_no"]).withColumn("f", json_object(F.col("doc")))
    f = f.withColumn("g", F.from_json(F.col("f")["geometry"], "type string, coordinates string"))
    properties = F.from_json(F.col("f")["properties"], "map<string,string>")
    name = F.coalesce(*[F.when(F.col("layer") == k, properties[v]) for k, v in BOUNDARY_NAME_PROPERTY.items()])
    polygon = F.from_json("g.coordinates", "array<array<array<double>>>")
    multi = F.flatten(F.from_json("g.coordinates", "array<array<array<array<double>>>>"))
    rings = F.when(F.col("g.type") == "Polygon", polygon).when(F.col("g.type") == "MultiPolygon", multi)
    points = F.transform(rings, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat"))))
    nothing = F.array().cast("array<array<struct<lon:double,lat:double>>>")
    return f.select(
        F.col("layer").alias("level"), "feature_no", (F.col("feature_no") * len(levels) + place).alias("polygon_id"),
        name.alias("name"), F.coalesce(points, nothing).alias("rings"),
    )


def page_manifest(pages: DataFrame) -> DataFrame:
    """Each granule file that stored search pages link to, with its link on the page harvested last.

    An entry's link is its first one that ends with ``.h5``. Of links harvested at the same time, the first in code-point
    order counts.
    """
    feed = F.from_json(json_object(F.col("doc"))["feed"], "entry array<struct<links: array<struct<href: string>>>>")
    entries = pages.select("harvested_at", F.explode(feed["entry"]).alias("e"))
    link = F.get(F.filter("e.links", lambda x: F.coalesce(x["href"].endswith(".h5"), F.lit(False))), 0)["href"]
    links = entries.select("harvested_at", link.alias("url")).where("url is not null")
    links = links.groupBy(F.substring_index("url", "/", -1).alias("file_name"), "harvested_at").agg(F.min("url").alias("url"))
    latest = links.groupBy("file_name").agg(F.max(F.struct("harvested_at", "url")).alias("latest"))
    return latest.select("file_name", "latest.url", "latest.harvested_at")


def unparsed_pages(pages: DataFrame) -> DataFrame:
    """Names of the stored pages that are not one JSON object."""
    return pages.where(json_object(F.col("doc")).isNull()).select("page_name")


def read_boundary_layers(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All boundary layers as one table; ``paths`` gives the GeoJSON feature collection of each layer."""
    rows = None
    for layer, path in paths.items():
        collection = spark.read.schema("features array<string>").option("multiLine", "true").json(path)
        part = collection.select(F.explode("features").alias("doc")).select(
            F.lit(layer).alias("layer"), F.monotonically_increasing_id().alias("feature_no"), "doc"
        )
        rows = part if rows is None else rows.union(part)
    return boundary_polygons(rows)


def read_sidecar_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per sidecar file: its file name and whole text, the shape the sidecar operators read."""
    return (
        spark.read.text(path, wholetext=True)
        .select(F.substring_index(F.input_file_name(), "/", -1).alias("file_name"), F.col("value").alias("doc"))
    )
