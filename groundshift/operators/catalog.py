"""Catalog operators: current listings, search filters, download manifests and freshness.

Listings are harvested from search pages, so a granule can be listed several times; the current listing of a
granule is the one ingested last. Every search operator works on current listings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundshift.functions.dates import lookback_bounds
from groundshift.operators.ordering import with_position

CATALOG_COLUMNS = (
    "granule_id", "short_name", "title", "time_start", "time_end",
    "lon_min", "lat_min", "lon_max", "lat_max", "links", "ingested_at",
)

# The contiguous United States as lon_min, lat_min, lon_max, lat_max: the default search box.
DEFAULT_SEARCH_BOX = (-125.0, 24.0, -66.0, 49.0)

# Granule-file suffix of a download link (case-sensitive).
GRANULE_FILE_SUFFIX = ".h5"

# Width in degrees of the buckets used to match boxes with an equi-join.
BOX_BUCKET_DEG = 10.0


def current_listings(entries: DataFrame) -> DataFrame:
    """One row per granule: its listing with the greatest ``ingested_at``.

    A grouped ``max`` over a struct led by ``ingested_at`` picks the latest listing with map-side partial
    aggregation, so repeated listings collapse before the shuffle. Ties on ``ingested_at`` fall to the
    remaining fields, which keeps the choice deterministic.
    """
    rest = [c for c in CATALOG_COLUMNS if c not in ("granule_id", "ingested_at")]
    latest = F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in rest])).alias("_latest")
    return (
        entries.groupBy("granule_id")
        .agg(latest)
        .select("granule_id", *[F.col(f"_latest.{c}").alias(c) for c in rest], F.col("_latest.ingested_at").alias("ingested_at"))
    )


def span_end() -> F.Column:
    return F.coalesce(F.col("time_end"), F.col("time_start"))


def catalog_filter(current: DataFrame, product: str, start, end) -> DataFrame:
    """Listings of ``product`` whose acquisition span meets [start, end], both ends inclusive."""
    return current.filter(
        (F.col("short_name") == F.lit(product))
        & (F.col("time_start") <= F.lit(end).cast("timestamp_ntz"))
        & (span_end() >= F.lit(start).cast("timestamp_ntz"))
    )


def file_link() -> F.Column:
    """The first link to a granule file, or NULL."""
    return F.get(F.filter("links", lambda link: link["href"].endswith(GRANULE_FILE_SUFFIX)), 0)["href"]


def asset_manifest(current: DataFrame) -> DataFrame:
    """First link per granule whose href ends with the granule-file suffix, and its file name."""
    return (
        current.select("granule_id", file_link().alias("url"))
        .filter(F.col("url").isNotNull())
        .withColumn("file_name", F.substring_index("url", "/", -1))
    )


def box_parts(df: DataFrame, key: str) -> DataFrame:
    """Split boxes into planar parts: an antimeridian box becomes [lon_min, 180] and [-180, lon_max].

    Boxes with a null bound or with lat_min > lat_max cover nothing and give no part.
    """
    valid = (
        F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull()
        & F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
        & ~F.isnan("lon_min") & ~F.isnan("lon_max") & ~F.isnan("lat_min") & ~F.isnan("lat_max")
        & (F.col("lat_min") <= F.col("lat_max"))
    )
    crosses = F.col("lon_min") > F.col("lon_max")
    parts = F.when(
        crosses,
        F.array(
            F.struct(F.col("lon_min").alias("x0"), F.lit(180.0).alias("x1")),
            F.struct(F.lit(-180.0).alias("x0"), F.col("lon_max").alias("x1")),
        ),
    ).otherwise(F.array(F.struct(F.col("lon_min").alias("x0"), F.col("lon_max").alias("x1"))))
    return (
        df.filter(valid)
        .select(key, F.explode(parts).alias("p"), F.col("lat_min").alias("y0"), F.col("lat_max").alias("y1"))
        .select(key, "p.x0", "p.x1", "y0", "y1")
    )


def _bucketed(parts: DataFrame, deg: float) -> DataFrame:
    bx = F.explode(F.sequence(F.floor(F.col("x0") / deg), F.floor(F.col("x1") / deg)))
    return parts.withColumn("bx", bx).withColumn("by", F.explode(F.sequence(F.floor(F.col("y0") / deg), F.floor(F.col("y1") / deg))))


def boxes_meet(left: DataFrame, left_key: str, right: DataFrame, right_key: str, deg: float = BOX_BUCKET_DEG) -> DataFrame:
    """Pairs of (left_key, right_key) whose boxes share at least one point, edges included.

    Both sides are cut into ``deg``-degree buckets and equi-joined on the bucket, so the join never compares
    all pairs. A pair is kept only in the bucket that holds the lower-left corner of the two boxes'
    intersection, so each part pair appears once; the final ``distinct`` merges antimeridian parts.
    """
    a = _bucketed(box_parts(left, left_key), deg).alias("a")
    b = _bucketed(box_parts(right, right_key), deg).alias("b")
    rx = F.greatest(F.col("a.x0"), F.col("b.x0"))
    ry = F.greatest(F.col("a.y0"), F.col("b.y0"))
    joined = a.join(b, (F.col("a.bx") == F.col("b.bx")) & (F.col("a.by") == F.col("b.by")))
    return (
        joined.filter(
            (F.col("a.x0") <= F.col("b.x1")) & (F.col("b.x0") <= F.col("a.x1"))
            & (F.col("a.y0") <= F.col("b.y1")) & (F.col("b.y0") <= F.col("a.y1"))
            & (F.floor(rx / deg) == F.col("a.bx")) & (F.floor(ry / deg) == F.col("a.by"))
        )
        .select(F.col(f"a.{left_key}").alias(left_key), F.col(f"b.{right_key}").alias(right_key))
        .distinct()
    )


def catalog_bbox_join(areas: DataFrame, current: DataFrame, deg: float = BOX_BUCKET_DEG) -> DataFrame:
    """(area_id, granule_id) for every search area and current listing whose boxes meet."""
    return boxes_meet(areas, "area_id", current, "granule_id", deg)


def latest_per_product(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest listings per product by time_start, ties by granule_id.

    ``row_number() <= k`` plans a partial window group limit before the shuffle, so a dominant product sends at
    most ``k`` rows per map task.
    """
    w = Window.partitionBy("short_name").orderBy(F.col("time_start").desc(), F.col("granule_id").asc())
    return (
        current.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("short_name", F.col("rank").cast("int").alias("rank"), "granule_id", "title", "time_start")
    )


def catalog_freshness(spark: SparkSession, current: DataFrame, products, sample: int = 3, hit_cap: int = 5) -> DataFrame:
    """Per requested product: capped hit count, the newest titles, an error slot and the total count.

    ``products`` is the caller's list, so it is a small literal table; products with no listings report 0 and [].
    """
    products = list(dict.fromkeys(products))
    requested = spark.createDataFrame([(p,) for p in products], "product string")
    current = current.filter(F.col("short_name").isin(products))
    totals = current.groupBy(F.col("short_name").alias("product")).agg(F.count(F.lit(1)).alias("total_granules"))
    newest = (
        latest_per_product(current, sample)
        .groupBy(F.col("short_name").alias("product"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", F.coalesce("title", F.lit("")).alias("t")))).alias("_s"))
        .select("product", F.transform("_s", lambda s: s["t"]).alias("sample_titles"))
    )
    total = F.coalesce(F.col("total_granules"), F.lit(0)).cast("long")
    return (
        requested.join(totals.join(newest, "product", "left"), "product", "left")
        .select(
            "product",
            F.least(total, F.lit(hit_cap).cast("long")).alias("hits"),
            F.coalesce("sample_titles", F.array().cast("array<string>")).alias("sample_titles"),
            F.lit(None).cast("string").alias("error"),
            total.alias("total_granules"),
        )
    )


def granule_cap(filtered: DataFrame, n: int | None = 5) -> DataFrame:
    """The first ``n`` listings in acquisition order (time_start, then granule_id); every listing when ``n`` is None."""
    order = [F.col("time_start").asc(), F.col("granule_id").asc()]
    if n is None:
        return with_position(filtered.select("granule_id", "time_start"), order, "position").select("granule_id", "position")
    top = filtered.select("granule_id", "time_start").orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select("granule_id", F.row_number().over(w).cast("int").alias("position"))


def lookback_window(current: DataFrame, product: str, as_of, days_back: int = 90) -> DataFrame:
    """Listings of ``product`` inside the lookback window ending on ``as_of`` (days_back + 1 calendar days)."""
    start, end = lookback_bounds(as_of, days_back)
    return catalog_filter(current, product, start, end).select(
        "granule_id",
        F.lit(start).cast("timestamp_ntz").alias("window_start"),
        F.lit(end).cast("timestamp_ntz").alias("window_end"),
        "time_start",
    )


def default_area(areas: DataFrame, box=DEFAULT_SEARCH_BOX) -> DataFrame:
    lon_min, lat_min, lon_max, lat_max = box
    return areas.filter(
        (F.col("lon_min") == lon_min) & (F.col("lat_min") == lat_min)
        & (F.col("lon_max") == lon_max) & (F.col("lat_max") == lat_max)
    )


def catalog_search(
    current: DataFrame,
    areas: DataFrame,
    product: str,
    as_of,
    days_back: int = 90,
    area_id: int | None = None,
) -> DataFrame:
    """Listings of ``product`` in the lookback window that meet the search area and have a granule-file link."""
    area = default_area(areas) if area_id is None else areas.filter(F.col("area_id") == F.lit(area_id))
    start, end = lookback_bounds(as_of, days_back)
    linked = catalog_filter(current, product, start, end).withColumn("url", file_link()).filter(F.col("url").isNotNull())
    matched = catalog_bbox_join(area, linked).select("granule_id").distinct()
    return linked.join(matched, "granule_id", "left_semi").select(
        "granule_id", "time_start", "url", F.substring_index("url", "/", -1).alias("file_name")
    )


def catalog_late_listings(current: DataFrame, days: int = 30) -> DataFrame:
    """Per product: listings, listings ingested more than ``days`` after acquisition, and the largest delay in hours."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("time_start"), F.col("ingested_at"))
    return current.groupBy("short_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(delay_us > F.lit(days * 86_400_000_000), 1)).alias("n_late"),
        F.max(delay_us / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time(0, 0, 0))
    return dt.datetime.fromisoformat(str(value))
