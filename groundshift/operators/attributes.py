"""Granule attribute operators: decoding, identification, acquisition dates, QA statistics and georeferencing.

``granule_attrs`` holds one row per small dataset or attribute of a granule file (an attribute is written
``dataset@name``), with the stored value as bytes. Per-granule tables are built with one grouped
aggregation of conditional ``max`` values, which combines map-side; repeated copies of a row do not change a
``max``, so they need no separate de-duplication there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.functions.dates import baseline_days, date_prefix, season_of
from groundshift.functions.text import number, utf8, whole_integer

IDENTIFICATION = "/science/LSAR/identification/"
PROJECTION = "/science/LSAR/GUNW/grids/frequencyA/unwrappedInterferogram/projection"
QA_GROUP = "/science/LSAR/QA/data/frequencyA/"

# The identification fields kept in metadata, in document order.
IDENTIFICATION_FIELDS = (
    "granuleId", "instrumentName", "missionId", "trackNumber", "frameNumber", "absoluteOrbitNumber",
    "orbitPassDirection", "lookDirection", "productDoi", "productSpecificationVersion", "processingCenter",
    "processingDateTime", "productType", "radarBand", "zeroDopplerStartTime", "zeroDopplerEndTime",
    "boundingPolygon",
)
INTEGER_FIELDS = ("trackNumber", "frameNumber", "absoluteOrbitNumber")

# Acquisition time fields: the primary field and its fallback, for each pass.
REFERENCE_TIME_FIELDS = ("referenceZeroDopplerStartTime", "referenceDatetime")
SECONDARY_TIME_FIELDS = ("secondaryZeroDopplerStartTime", "secondaryDatetime")

# Stored QA statistics per polarisation.
QA_STATS = ("min_value", "max_value", "mean_value", "sample_stddev")

# Coordinate system codes the reprojection supports: geographic, two polar stereographic, and UTM north/south.
GEOGRAPHIC_EPSG = 4326
POLAR_EPSG = (3413, 3031)
UTM_NORTH = (32601, 32660)
UTM_SOUTH = (32701, 32760)

STRICT_INTEGER = r"^[+-]?[0-9]+$"


def decode_attributes(attrs: DataFrame) -> DataFrame:
    """Add ``items`` (each stored element as UTF-8 text) and ``value`` (the single item, or a JSON array)."""
    items = F.transform("raw", lambda b: utf8(b))
    return (
        attrs.withColumn("items", items)
        .withColumn("value", F.when(F.size("items") == 1, F.get("items", 0)).otherwise(F.to_json("items")))
    )


def attribute_normalize(attrs: DataFrame) -> DataFrame:
    """One decoded row per (granule_id, path); repeated copies count once."""
    return decode_attributes(attrs.dropDuplicates(["granule_id", "path"])).select("granule_id", "path", "value", "items")


def _field(path: str) -> Column:
    return F.max(F.when(F.col("path") == F.lit(path), F.col("value")))


def acquisition_dates(attrs: DataFrame) -> DataFrame:
    """Per granule in the table: reference and secondary dates (first 10 characters) with fallback fields."""
    decoded = decode_attributes(attrs.select("granule_id", "path", "raw"))

    def pick(fields):
        primary, fallback = (_field(IDENTIFICATION + f) for f in fields)
        return date_prefix(F.coalesce(F.nullif(primary, F.lit("")), fallback, F.lit("")))

    return decoded.groupBy("granule_id").agg(
        pick(REFERENCE_TIME_FIELDS).alias("ref_date"),
        pick(SECONDARY_TIME_FIELDS).alias("sec_date"),
    )


def temporal_baseline(dates: DataFrame) -> DataFrame:
    """Whole days between the two dates; 12 when either does not parse."""
    return dates.select("granule_id", "ref_date", "sec_date", baseline_days(F.col("ref_date"), F.col("sec_date")).alias("baseline_days"))


def season_label(dates: DataFrame, as_of=None, season_from: str = "as_of") -> DataFrame:
    """Season of the run date (default) or of each granule's secondary date."""
    if season_from == "as_of":
        source = F.lit(str(as_of)[:10])
    elif season_from == "sec_date":
        source = F.col("sec_date")
    else:
        raise ValueError(f"season_from must be 'as_of' or 'sec_date', not {season_from!r}")
    return dates.select("granule_id", season_of(source).alias("season"))


def identification_extract(attrs: DataFrame) -> DataFrame:
    """Per granule with identification: the 17 fields, integers typed, absent fields NULL."""
    decoded = decode_attributes(
        attrs.select("granule_id", "path", "raw").filter(F.col("path").startswith(IDENTIFICATION))
    )
    aggs = [_field(IDENTIFICATION + f).alias(f) for f in IDENTIFICATION_FIELDS]
    wide = decoded.groupBy("granule_id").agg(*aggs)
    cols = [
        (F.when(F.col(f).rlike(STRICT_INTEGER), F.col(f).try_cast("int")) if f in INTEGER_FIELDS else F.col(f)).alias(f)
        for f in IDENTIFICATION_FIELDS
    ]
    return wide.select("granule_id", *cols)


def identification_rejects(attrs: DataFrame) -> DataFrame:
    """Granules that have attributes but no identification group, with the reason."""
    has_id = F.max(F.col("path").startswith(IDENTIFICATION).cast("int"))
    return (
        attrs.groupBy("granule_id").agg(has_id.alias("_has"))
        .filter(F.col("_has") == 0)
        .select("granule_id", F.lit("no identification").alias("reason"))
    )


def qa_stats_collect(attrs: DataFrame) -> DataFrame:
    """Stored QA statistics per (granule_id, polarisation); nothing is recomputed from pixels."""
    pattern = "^" + QA_GROUP + r"([^/]+)/([^/]+)$"
    decoded = decode_attributes(
        attrs.select("granule_id", "path", "raw").filter(F.col("path").startswith(QA_GROUP))
    )
    parts = decoded.select(
        "granule_id",
        F.regexp_extract("path", pattern, 1).alias("pol"),
        F.regexp_extract("path", pattern, 2).alias("stat"),
        "value",
    ).filter((F.col("pol") != "") & F.col("stat").isin(*QA_STATS))
    aggs = [F.max(F.when(F.col("stat") == s, number(F.col("value")))).alias(s) for s in QA_STATS]
    return parts.groupBy("granule_id", "pol").agg(*aggs)


def epsg_codes(attrs: DataFrame) -> DataFrame:
    """Per granule with a projection dataset: the coordinate system code, 4326 when the text is not an integer."""
    decoded = decode_attributes(
        attrs.select("granule_id", "path", "raw").filter(F.col("path").isin(PROJECTION, PROJECTION + "@epsg_code"))
    )
    text = F.coalesce(_field(PROJECTION + "@epsg_code"), _field(PROJECTION))
    return (
        decoded.groupBy("granule_id").agg(text.alias("_t"))
        .select("granule_id", F.coalesce(whole_integer(F.col("_t")), F.lit(GEOGRAPHIC_EPSG)).alias("epsg"))
    )


def supported_epsg(code: Column) -> Column:
    return (
        (code == GEOGRAPHIC_EPSG)
        | code.isin(*POLAR_EPSG)
        | code.between(*UTM_NORTH)
        | code.between(*UTM_SOUTH)
    )


def georeference_resolve(tiles: DataFrame, axes: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per raster granule: the group holding its x and y axes (HH, else ungrouped) and its coordinate system."""
    granules = tiles.select("granule_id").distinct()

    def axis_pol(axis: str) -> Column:
        hh = F.max((F.col("axis") == axis) & (F.col("pol") == "HH"))
        base = F.max((F.col("axis") == axis) & (F.col("pol") == ""))
        return F.when(hh, F.lit("HH")).when(base, F.lit(""))

    groups = axes.groupBy("granule_id").agg(axis_pol("x").alias("x_pol"), axis_pol("y").alias("y_pol"))
    epsg = F.coalesce(F.col("epsg"), F.lit(GEOGRAPHIC_EPSG)).cast("int")
    return (
        granules.join(groups, "granule_id", "left")
        .join(epsg_codes(attrs), "granule_id", "left")
        .select("granule_id", "x_pol", "y_pol", epsg.alias("epsg"), supported_epsg(epsg).alias("supported"))
    )
