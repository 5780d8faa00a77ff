"""Streams give the whole-table result, one row per key, across a stop and restart on the same checkpoint."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from groundshift import streaming
from groundshift.operators.catalog import CATALOG_COLUMNS, current_listings
from groundshift.operators.observations import normalize_observations
from groundshift.streaming.feed import quarantined_lines

from .compare import spark_rows
from .conftest import data_root


def _arrivals(spark, table, order, parts):
    """Split a table into ``parts`` files in arrival order, in a new folder; returns the folder and file list."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    df = spark.read.parquet(table).withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/staged/part{i}"
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return folder, paths


def _move_in(spark, staged, incoming):
    """Make one staged part visible to the stream by copying its data file into the watched folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staged)
    fs = src.getFileSystem(conf)
    for st in fs.listStatus(src):
        name = st.getPath().getName()
        if name.endswith(".parquet"):
            dst = jvm.org.apache.hadoop.fs.Path(f"{incoming}/{staged.rsplit('/', 1)[1]}-{name}")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, st.getPath(), fs, dst, False, conf)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_upsert_stream_restarts_without_repeats(spark, scale):
    tables = f"{data_root()}/{scale}"
    folder, parts = _arrivals(spark, f"{tables}/catalog_entries.parquet", ["ingested_at", "granule_id"], 3)
    incoming, out = f"{folder}/incoming", f"{folder}/out"
    _move_in(spark, parts[0], incoming)
    _move_in(spark, parts[1], incoming)
    streaming.catalog_upsert_stream(spark, tables, out_dir=out, source=incoming, files_per_trigger=1, compact_every=2).collect()
    _move_in(spark, parts[2], incoming)
    got = streaming.catalog_upsert_stream(spark, tables, out_dir=out, source=incoming, files_per_trigger=1, compact_every=2)
    again = streaming.catalog_upsert_stream(spark, tables, out_dir=out, source=incoming, compact_every=2)
    want = current_listings(spark.read.parquet(f"{tables}/catalog_entries.parquet")).select(*CATALOG_COLUMNS)
    assert got.count() == got.select("granule_id").distinct().count()
    assert spark_rows(got) == spark_rows(want)
    assert spark_rows(again) == spark_rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hotspot_feed_stream_keeps_and_quarantines_every_line_once(spark, scale):
    tables = f"{data_root()}/{scale}"
    folder, parts = _arrivals(spark, f"{tables}/hotspot_feed.parquet", ["line_no"], 4)
    incoming, out = f"{folder}/incoming", f"{folder}/out"
    for p in parts[:2]:
        _move_in(spark, p, incoming)
    streaming.hotspot_feed_stream(spark, tables, out_dir=out, source=incoming, files_per_trigger=1).collect()
    for p in parts[2:]:
        _move_in(spark, p, incoming)
    got = streaming.hotspot_feed_stream(spark, tables, out_dir=out, source=incoming, files_per_trigger=2)
    feed = spark.read.parquet(f"{tables}/hotspot_feed.parquet")
    want = normalize_observations(feed)
    assert spark_rows(got) == spark_rows(want)
    quarantined = quarantined_lines(spark, out)
    kept_ids = {r.line_no for r in got.select("line_no").collect()}
    dropped_ids = [r.line_no for r in quarantined.select("line_no").collect()]
    assert len(dropped_ids) == len(set(dropped_ids))
    assert kept_ids.isdisjoint(dropped_ids)
    assert kept_ids | set(dropped_ids) == {r.line_no for r in feed.select("line_no").collect()}


def test_grid_refresh_stream_matches_batch_rows(spark):
    tables = f"{data_root()}/sf0.001"
    folder, parts = _arrivals(spark, f"{tables}/catalog_entries.parquet", ["ingested_at", "granule_id"], 2)
    incoming, out = f"{folder}/incoming", f"{folder}/out"
    _move_in(spark, parts[0], incoming)
    streaming.grid_refresh_stream(spark, tables, out_dir=out, source=incoming).collect()
    _move_in(spark, parts[1], incoming)
    got = streaming.grid_refresh_stream(spark, tables, out_dir=out, source=incoming)
    from groundshift.plans.jobs import labelled_grid_rows
    from groundshift.plans.raster import granule_cells
    from groundshift.plans.spatial import SOURCE_LABEL
    from groundshift.plans.catalog import AS_OF
    from groundshift.operators.catalog import asset_manifest
    from groundshift.sources.tables import Archive

    archive = Archive(spark, tables)
    listed = current_listings(archive.catalog_entries).filter(F.col("short_name") == "LS_L2_GUNW_V1")
    cells, attrs = granule_cells(archive, asset_manifest(listed))
    want = labelled_grid_rows(cells, attrs, archive.boundaries, SOURCE_LABEL, AS_OF, "as_of").select(*got.columns)
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["catalog_upsert_stream", "hotspot_feed_stream"])
def test_stream_result_matches_sql(spark, scale, name):
    from .compare import assert_same, duck

    folder = f"{data_root()}/{scale}"
    sql = {"catalog_upsert_stream": streaming.CATALOG_UPSERT_STREAM_SQL, "hotspot_feed_stream": streaming.HOTSPOT_FEED_STREAM_SQL}[name]
    assert_same(getattr(streaming, name)(spark, folder), duck(folder), sql)


def _listing(granule, day, href, product="LS_L2_GUNW_V1"):
    import datetime as dt

    return (granule, product, granule, dt.datetime(2026, 1, 1), None, 0.0, 0.0, 1.0, 1.0, [(href,)], dt.datetime(2026, 1, day))


LISTING_SCHEMA = (
    "granule_id string, short_name string, title string, time_start timestamp_ntz, time_end timestamp_ntz, lon_min double, "
    "lat_min double, lon_max double, lat_max double, links array<struct<href: string>>, ingested_at timestamp_ntz"
)


@pytest.mark.parametrize("complete", [True, False])
def test_a_replayed_batch_keeps_the_whole_catalog(spark, tmp_path, complete):
    from groundshift.streaming.catalog import merge_listings, newest
    from groundshift.streaming.runner import batch_folder, layer_parts

    root = str(tmp_path)
    handle = merge_listings(root, compact_every=2)
    batches = [spark.createDataFrame([_listing(f"g{i}", 1, "a.h5") for i in some], LISTING_SCHEMA) for some in (range(5), range(3, 9))]
    handle(batches[0], 0)
    if complete:
        handle(batches[1], 1)
    else:  # a base write that was stopped midway leaves a folder without rows or success mark
        (tmp_path / "bases" / batch_folder("", 1).strip("/")).mkdir(parents=True)
    handle(batches[1], 1)
    assert newest(spark.read.parquet(*layer_parts(spark, root))).count() == 9


def test_current_grid_follows_revisions(spark, tmp_path):
    """A revision without a link, or with another product, withdraws a granule; a late old listing does not bring it back."""
    from groundshift.plans.catalog import AS_OF
    from groundshift.streaming.grid import current_grid, refresh_granules

    folder = f"{data_root()}/sf0.001"
    with_rows = streaming.grid_refresh_stream(spark, folder, out_dir=str(tmp_path / "all")).select("granule_id").distinct().limit(2)
    a, b = (r.granule_id for r in with_rows.collect())
    root = str(tmp_path / "steps")
    handle = refresh_granules(spark, folder, root, "LS_L2_GUNW_V1", "made-up", AS_OF, "as_of", compact_every=2)
    granules = lambda: {r.granule_id for r in current_grid(spark, root).select("granule_id").distinct().collect()}
    steps = [
        ([_listing(a, 2, "a.h5"), _listing(b, 2, "b.h5")], {a, b}),
        ([_listing(a, 3, "a.xml"), _listing(b, 3, "b.h5", "OTHER")], set()),
        ([_listing(a, 1, "a.h5"), _listing(b, 4, "b.h5")], {b}),
    ]
    for batch_id, (rows, expected) in enumerate(steps):
        handle(spark.createDataFrame(rows, LISTING_SCHEMA), batch_id)
        assert granules() == expected
