"""Whole jobs: the flagship's output against its parts, quarantine statuses, run counts and published outputs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from groundshift.plans import attributes, catalog, jobs, raster, spatial
from groundshift.schemas import GRID_ROW_COLUMNS
from groundshift.sources.outputs import current_run, new_run, write_counted_csv
from groundshift.sources.tables import Archive, read_table

from .compare import spark_rows
from .conftest import data_root


def test_displacement_grid_job_writes_measured_and_reference_rows(spark):
    folder = f"{data_root()}/sf0.01"
    out = tempfile.mkdtemp(prefix="grid-") + "/out"
    archive = Archive(spark, folder)
    # The first reference row comes twice: the job must keep both.
    reference = read_table(spark, folder, "reference_rows").select(*GRID_ROW_COLUMNS)
    reference = reference.union(reference.limit(1))
    got = jobs.displacement_grid_job(spark, folder, reference=reference, out_dir=out)
    found = catalog.catalog_search(spark, folder)
    cells, attrs = raster.granule_cells(archive, found)
    measured = jobs.labelled_grid_rows(cells, attrs, archive.boundaries, spatial.SOURCE_LABEL, catalog.AS_OF, "as_of")
    assert got.columns == list(reference.columns)
    want = measured.select(*got.columns).unionByName(reference)
    assert spark_rows(got) == spark_rows(want)
    # Only searched granules contribute measured rows.
    assert measured.select("granule_id").distinct().join(found, "granule_id", "left_anti").count() == 0


def test_granule_quarantine_agrees_with_cells(spark):
    folder = f"{data_root()}/sf0.01"
    status = jobs.granule_quarantine(spark, folder)
    assert status.count() == status.select("granule_id").distinct().count()
    assert set(r.status for r in status.select("status").distinct().collect()) <= set(jobs.QUARANTINE_ORDER)
    usable = {r.granule_id for r in status.filter(F.col("status") == "usable").collect()}
    with_cells = {r.granule_id for r in raster.grid_median(spark, folder).select("granule_id").distinct().collect()}
    linked = {r.granule_id for r in status.filter("listed AND has_link").collect()}
    assert usable == with_cells & linked


def test_run_summary_counts_its_parts(spark):
    folder = f"{data_root()}/sf0.001"
    row = jobs.run_summary(spark, folder).collect()
    assert len(row) == 1
    r = row[0]
    assert r.granules_found == catalog.catalog_search(spark, folder).count()
    assert r.grid_rows == spatial.union_reference_rows(spark, folder).count()
    assert r.footprint_vertices == attributes.footprint_vertices(spark, folder).count()
    assert r.hotspots == Archive(spark, folder).hotspot_feed.filter(F.col("feed") == "curated").count()


def test_publish_job_outputs(spark):
    folder = f"{data_root()}/sf0.001"
    out = tempfile.mkdtemp(prefix="publish-") + "/out"
    rows = {r.output: r.rows for r in jobs.hotspot_publish_job(spark, folder, out_dir=out).collect()}
    assert rows["hotspots"] == Archive(spark, folder).hotspot_feed.filter(F.col("feed") == "curated").count()
    assert rows["catalog_report"] == len(catalog.FRESHNESS_PRODUCTS)
    docs = spark.read.json(f"{current_run(spark, out)}/metadata")
    assert rows["metadata"] == docs.count()
    assert {"source_file", "identification", "boundingPolygonLatLon"} <= set(docs.columns)


def test_metadata_pipeline_round_trips(spark):
    folder = f"{data_root()}/sf0.01"
    out = tempfile.mkdtemp(prefix="meta-") + "/out"
    got = jobs.metadata_pipeline(spark, folder, out_dir=out)
    want = jobs.metadata_documents_of(Archive(spark, folder))
    assert spark_rows(got) == spark_rows(want)
    from groundshift.plans import attributes

    ident = attributes.identification_extract(spark, folder).select("granule_id")
    assert got.select("granule_id").distinct().count() == ident.count()
    vertices = attributes.footprint_vertices(spark, folder).groupBy("granule_id").count()
    sizes = got.select("granule_id", F.size("boundingPolygonLatLon").alias("count"))
    assert spark_rows(sizes.join(vertices, "granule_id", "left_semi")) == spark_rows(vertices)


def test_a_run_that_stops_in_the_middle_leaves_the_output_before_it(spark, tmp_path):
    out = str(tmp_path / "out")
    assert current_run(spark, out) is None
    for n in (3, 5):
        with new_run(spark, out) as path:
            assert write_counted_csv(spark.range(n), f"{path}/rows") == n
    with pytest.raises(RuntimeError), new_run(spark, out) as path:
        spark.range(7).write.csv(f"{path}/rows")
        raise RuntimeError("stopped")
    assert spark.read.csv(f"{current_run(spark, out)}/rows", header=True).count() == 5


def test_rows_are_counted_during_the_write(spark, tmp_path):
    """Also behind a shuffle, and for a table that is known to be empty before it runs."""
    shuffled = spark.range(1000).repartition(7).groupBy((F.col("id") % 10).alias("k")).count()
    assert write_counted_csv(shuffled, str(tmp_path / "groups")) == 10
    assert write_counted_csv(spark.range(5).where("false"), str(tmp_path / "none")) == 0
