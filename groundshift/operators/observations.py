"""Observation operators: raw feed lines to clean, classified and ranked subsidence observations.

Feeds arrive as text. A field is present when it is not NULL (an empty string is present but empty), so the
long and short header aliases are resolved per line by presence. Numbers are read as the longest leading
decimal prefix of the trimmed text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.functions.rates import direction, interval_rate_cm, rate_text, severity_bucket, signed_rate_cm
from groundshift.functions.text import is_finite, leading_number, or_default
from groundshift.operators.ordering import with_position
from groundshift.schemas import HOTSPOT_COLUMNS, OBSERVATION_SCHEMA

DEFAULT_UNIT = "cm/year"
INTERVAL_UNIT = "mm/interval"

# Whitespace removed from both ends of every text field.
_EDGE_SPACE = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"


def clean(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def shortest_text(x: Column) -> Column:
    """Shortest decimal text of a double: whole numbers without '.0', tiny magnitudes without an exponent."""
    whole = x == F.rint(x)
    tiny = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", "")
    return (
        F.when(whole & (F.abs(x) < F.lit(1e15)), x.cast("long").cast("string"))
        .when(F.abs(x) >= F.lit(1e-3), x.cast("string"))
        .otherwise(tiny)
    )


def feed_rates(feed: DataFrame) -> DataFrame:
    """Per line: the published rate as downward cm/year by the unit rule (no interval handling)."""
    value = clean(F.coalesce("subsidence_value", "value"))
    unit = F.coalesce("subsidence_unit", "unit", F.lit(DEFAULT_UNIT))
    return feed.select("line_no", signed_rate_cm(leading_number(value), unit).alias("cm"))


def normalize_observations(feed: DataFrame) -> DataFrame:
    """Clean observations: coordinates, signed cm/year rate and text fields with defaults; unusable lines drop."""
    lat = leading_number(clean(F.coalesce("latitude", "lat")))
    lon = leading_number(clean(F.coalesce("longitude", "lon")))
    value = leading_number(clean(F.coalesce("subsidence_value", "value")))
    unit = F.coalesce(clean("subsidence_unit"), clean("unit"), F.lit(DEFAULT_UNIT))
    baseline = leading_number(clean("baseline_days"))
    cm = F.when(F.lower(unit) == INTERVAL_UNIT, interval_rate_cm(value, baseline)).otherwise(signed_rate_cm(value, unit))
    parsed = feed.select(
        "line_no", "feed", "feed_priority",
        lat.alias("lat"), lon.alias("lon"), cm.alias("cm"),
        *[clean(c).alias(c) for c in (
            "record_id", "location_name", "source_label", "admin_level_1", "country", "area_name",
            "postal_code", "source_url", "observation_notes",
        )],
    ).filter(is_finite(F.col("lat")) & is_finite(F.col("lon")) & is_finite(F.col("cm")))
    generated_id = F.concat(shortest_text(F.col("lat")), F.lit(","), shortest_text(F.col("lon")))
    return parsed.select(
        "line_no", "feed", "feed_priority",
        F.coalesce(F.nullif("record_id", F.lit("")), generated_id).alias("id"),
        or_default(F.col("location_name"), "Unknown").alias("place"),
        F.coalesce("admin_level_1", F.lit("")).alias("region"),
        F.coalesce("country", F.lit("")).alias("country"),
        F.coalesce("area_name", F.lit("")).alias("area"),
        F.coalesce("postal_code", F.lit("")).alias("zip"),
        or_default(F.col("source_label"), "Dataset").alias("source"),
        F.coalesce("source_url", F.lit("")).alias("source_url"),
        F.coalesce("observation_notes", F.lit("")).alias("notes"),
        "lat", "lon", "cm",
    )


def empty_observations(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], OBSERVATION_SCHEMA)


def source_failover(observations: DataFrame, fallback: DataFrame) -> DataFrame:
    """All rows of the most preferred feed that has any valid row; the fallback rows when no feed has one.

    The choice is a one-row aggregate joined back on a constant key, so no data passes through the driver and
    no cross join is planned.
    """
    best = observations.agg(F.min(F.struct("feed_priority", "feed")).alias("_b")).select(
        F.col("_b.feed_priority").alias("feed_priority"), F.col("_b.feed").alias("feed")
    )
    chosen = observations.join(F.broadcast(best), ["feed_priority", "feed"], "left_semi")
    none_valid = observations.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0).select(F.lit(1).alias("_k"))
    backup = (
        fallback.withColumn("line_no", F.lit(None).cast("long"))
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(none_valid), "_k", "left_semi")
        .drop("_k")
    )
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields]
    return chosen.select(*cols).unionByName(backup.select(*cols))


def severity_class(obs: DataFrame) -> DataFrame:
    return obs.select("line_no", "cm", direction(F.col("cm")).alias("direction"), severity_bucket(F.col("cm")).alias("severity_bucket"))


def motion_direction(obs: DataFrame) -> DataFrame:
    return obs.select("line_no", direction(F.col("cm")).alias("direction"))


def rate_label(obs: DataFrame, unit: str = "cm") -> DataFrame:
    return obs.select("line_no", rate_text(F.col("cm"), unit).alias("rate_text"))


def place_label(obs: DataFrame) -> DataFrame:
    parts = [F.nullif(F.col(c), F.lit("")) for c in ("area", "region", "country")]
    return obs.select(
        "line_no",
        F.concat_ws(", ", *parts).alias("popup_line"),
        F.concat_ws(" · ", *parts).alias("card_line"),
        F.when(F.col("zip") != "", F.concat(F.lit("Postal "), F.col("zip"))).otherwise(F.lit("")).alias("postal_line"),
    )


def region_filter(obs: DataFrame, region: str = "all") -> DataFrame:
    """Rows of one region by exact match; 'all' keeps every row."""
    return obs if region == "all" else obs.filter(F.col("region") == F.lit(region))


def distinct_regions(obs: DataFrame) -> DataFrame:
    """Distinct non-empty regions with their 1-based place in code point order."""
    regions = obs.filter(F.col("region") != "").select("region").distinct()
    return with_position(regions, [F.col("region").asc()], "position")


def selection_extent(selected: DataFrame) -> DataFrame:
    """One row: count and bounding box of the selected rows (NULL bounds when there are none)."""
    return selected.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
    )


def magnitude_order() -> list[Column]:
    return [F.abs(F.col("cm")).desc(), F.col("id").asc(), F.col("line_no").asc()]


def rank_by_magnitude(selected: DataFrame) -> DataFrame:
    """Rank 1..n by |cm| descending, then id, then line_no; no limit."""
    return with_position(selected.select("line_no", "id", "cm"), magnitude_order(), "rank")


def hotspot_conform(feed: DataFrame, feed_name: str = "curated") -> DataFrame:
    """One feed's lines in the 14 published columns, as stored text; absent columns become ''."""
    return feed.filter(F.col("feed") == F.lit(feed_name)).select(
        "line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in HOTSPOT_COLUMNS]
    )


def region_rate_summary(obs: DataFrame) -> DataFrame:
    d = direction(F.col("cm"))
    return obs.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("cm").alias("min_cm"), F.max("cm").alias("max_cm"), F.avg("cm").alias("mean_cm"),
        F.count(F.when(d == "stable", 1)).alias("n_stable"),
        F.count(F.when(d == "subsidence", 1)).alias("n_subsidence"),
        F.count(F.when(d == "uplift", 1)).alias("n_uplift"),
    )


def region_set_filter(obs: DataFrame, countries=None, regions=None) -> DataFrame:
    """Rows whose country and region are in the given sets; None means no restriction, [] keeps nothing."""
    keep = F.lit(True)
    if countries is not None:
        keep = keep & (F.col("country").isin(*countries) if countries else F.lit(False))
    if regions is not None:
        keep = keep & (F.col("region").isin(*regions) if regions else F.lit(False))
    return obs.filter(keep).select("line_no", "id", "country", "region", "cm")


def hotspot_report(obs: DataFrame, region: str = "all", unit: str = "cm") -> DataFrame:
    """Selected observations classified, labelled and ranked by magnitude."""
    selected = region_filter(obs, region)
    labelled = selected.select(
        "line_no", "id", "place", "region", "country", "cm",
        direction(F.col("cm")).alias("direction"),
        severity_bucket(F.col("cm")).alias("severity_bucket"),
        rate_text(F.col("cm"), unit).alias("rate_text"),
    )
    return with_position(labelled, magnitude_order(), "rank")

