"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, windows partitioned."""

import re

import pytest

from groundshift.operators.raster import marked_pixels
from groundshift.plans import catalog, observations, raster, sidecars, spatial
from groundshift.sources.tables import Archive
from groundshift.sources.tile_store import store_tiles

from .compare import spark_rows
from .conftest import data_root

QUERIES = [
    ("grid_median", raster.grid_median),
    ("admin_enrichment", spatial.admin_enrichment),
    ("catalog_bbox_join", catalog.catalog_bbox_join),
    ("catalog_search", catalog.catalog_search),
    ("latest_per_product", catalog.latest_per_product),
    ("hotspot_report_job", observations.hotspot_report_job),
    ("rank_by_magnitude", observations.rank_by_magnitude),
    ("sidecar_ingest_job", sidecars.sidecar_ingest_job),
]


def _check_nested_loops(name: str, plan: str) -> None:
    """A nested-loop join may only test rows against a one-row global aggregate (a scalar condition): it must
    be a semi or anti join whose broadcast side is an aggregate without grouping keys."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastNestedLoopJoin" not in line:
            continue
        assert "LeftSemi" in line or "LeftAnti" in line, f"{name}: {line.strip()}"
        depth = len(line) - len(line.lstrip(" :+-"))
        build = []
        for later in lines[i + 1:]:
            if len(later) - len(later.lstrip(" :+-")) <= depth:
                break
            build.append(later)
        broadcast = "\n".join(build[build.index(next(b for b in build if "BroadcastExchange" in b)):])
        assert re.search(r"HashAggregate\(keys=\[\]", broadcast), f"{name}: nested loop over a non-scalar side"


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,query", QUERIES, ids=[q[0] for q in QUERIES])
def test_plan_stays_in_the_engine(spark, name, query):
    plan = _plan(query(spark, f"{data_root()}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert banned not in plan, f"{name} plans {banned}"
    _check_nested_loops(name, plan)
    for first in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        # A window whose specification starts with a sort key has no partitioning; the only such window runs
        # over the per-partition row counts of a distributed sort, one row per partition.
        if " ASC " in f"{first} " or " DESC " in f"{first} ":
            assert "_pid" in first, f"{name}: unpartitioned window over {first}"



def _columns_of(df, operator: str, label: str) -> list[str]:
    """The columns that each physical ``operator`` of the plan reads or returns."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(rf"\(\d+\) {operator}[^\n]*\n{label} \[\d+\]: \[(.*?)\]", plan)


def _with_arrays(columns: list[str]) -> list[str]:
    """Those that hold tile arrays: as read, as grouped tiles, or as the partly grouped tiles of a position."""
    return [c for c in columns if re.search(r"\b(values|phase|coherence)#|row0#\d+, col0#\d+, first#", c)]


def test_cells_read_and_shuffle_tile_values_once(spark):
    archive = Archive(spark, f"{data_root()}/sf0.001")
    pixels = marked_pixels(archive.raster_tiles, archive.raster_axes, archive.granule_attrs)
    assert len(_with_arrays(_columns_of(pixels, "Scan parquet", "Output"))) == 1
    assert len(_with_arrays(_columns_of(pixels, "Exchange", "Input"))) == 1


def test_stored_tiles_meet_without_an_exchange(spark, tmp_path):
    archive = Archive(spark, f"{data_root()}/sf0.001")
    tiles = store_tiles(archive.raster_tiles, "stored_for_plan", f"{tmp_path}/tiles", buckets=4)
    pixels = marked_pixels(tiles, archive.raster_axes, archive.granule_attrs)
    assert len(_with_arrays(_columns_of(pixels, "Scan parquet", "Output"))) == 1
    assert not _with_arrays(_columns_of(pixels, "Exchange", "Input"))
    rows = spark_rows(raster.stored_grid_median(spark, archive.tables_dir, "stored_for_plan"))
    assert rows == spark_rows(raster.grid_median(spark, archive.tables_dir))
