"""Current catalog from a stream of listings: per granule, the listing ingested last.

Each micro-batch writes only its own listings, reduced to the newest per granule, as a delta named after the
batch id; every ``compact_every`` batches the latest base and the deltas after it are merged into a new base.
The current catalog is the latest base plus the deltas after it, reduced with the same grouped maximum as
:func:`current_listings`. A batch therefore costs its own size (plus, at a compaction, one pass over the
catalog), the result does not depend on arrival order or batch size, and a replayed batch rewrites exactly
the folders it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundshift.operators.catalog import CATALOG_COLUMNS, current_listings
from groundshift.plans.catalog import CURRENT_LISTINGS_SQL
from groundshift.sources.tables import table_path
from groundshift.streaming.runner import (
    DEFAULT_COMPACT_EVERY,
    file_stream,
    layer_parts,
    run_until_caught_up,
    stream_root,
    write_layer,
)

def newest(listings: DataFrame) -> DataFrame:
    return current_listings(listings).select(*CATALOG_COLUMNS)


def merge_listings(root: str, compact_every: int):
    """A ``foreachBatch`` handler that adds a batch's newest listings to the layered catalog."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_layer(newest(batch.select(*CATALOG_COLUMNS)), root, batch_id, newest, compact_every)

    return handle


def catalog_upsert_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> DataFrame:
    """Run the catalog stream until it has read every arrived file, and return the current catalog.

    ``source`` is the folder (or file) listings arrive in; by default the archive's ``catalog_entries``.
    ``out_dir`` holds the checkpoint, deltas and bases; calling again with the same ``out_dir`` resumes after
    the last committed batch.
    """
    root = stream_root(spark, "catalog_upsert", out_dir)
    stream = file_stream(spark, source or table_path(tables_dir, "catalog_entries"), files_per_trigger)
    run_until_caught_up(stream, merge_listings(root, compact_every), f"{root}/checkpoint", "catalog_upsert")
    schema = stream.select(*CATALOG_COLUMNS).schema
    parts = layer_parts(spark, root)
    if not parts:
        return spark.createDataFrame([], schema)
    return newest(spark.read.schema(schema).parquet(*parts))


# The final table equals the current listings of the whole table.
CATALOG_UPSERT_STREAM_SQL = f"""
SELECT {", ".join(CATALOG_COLUMNS)} FROM ({CURRENT_LISTINGS_SQL})
"""
