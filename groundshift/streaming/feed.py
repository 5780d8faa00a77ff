"""Normalised observation table from a stream of feed lines, with unusable lines quarantined.

Normalisation is a per-line projection and filter, so each micro-batch is normalised on its own: kept rows go
to ``observations`` and the line numbers of dropped lines to ``quarantine``. Both are layered tables: a delta for
each batch, merged into a base from time to time. Every line arrives in exactly one committed batch, so the tables
hold each line once, whatever the arrival order or batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.operators.observations import normalize_observations
from groundshift.plans.observations import NORMALIZE_OBSERVATIONS_SQL
from groundshift.schemas import OBSERVATION_COLUMNS
from groundshift.sources.tables import table_path
from groundshift.streaming.runner import (
    DEFAULT_COMPACT_EVERY,
    file_stream,
    layer_parts,
    run_until_caught_up,
    stream_root,
    write_layer,
)

QUARANTINE_REASON = "no finite coordinates and rate"


def split_batch(root: str, compact_every: int):
    """A ``foreachBatch`` handler writing a batch's normalised rows and its quarantined line numbers."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            kept = normalize_observations(batch)
            write_layer(kept, f"{root}/observations", batch_id, lambda rows: rows, compact_every)
            dropped = batch.select("line_no", "feed").join(kept.select("line_no"), "line_no", "left_anti")
            dropped = dropped.withColumn("reason", F.lit(QUARANTINE_REASON))
            write_layer(dropped, f"{root}/quarantine", batch_id, lambda rows: rows, compact_every)
        finally:
            batch.unpersist()

    return handle


def read_batches(spark: SparkSession, folder: str, columns) -> DataFrame | None:
    """The rows of all batches of the layered table in ``folder``."""
    parts = layer_parts(spark, folder)
    return spark.read.parquet(*parts).select(*columns) if parts else None


def hotspot_feed_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> DataFrame:
    """Run the feed stream until it has read every arrived file, and return the normalised observations.

    Quarantined line numbers are under ``<out_dir>/quarantine``; see :func:`quarantined_lines`.
    """
    root = stream_root(spark, "hotspot_feed", out_dir)
    stream = file_stream(spark, source or table_path(tables_dir, "hotspot_feed"), files_per_trigger)
    run_until_caught_up(stream, split_batch(root, compact_every), f"{root}/checkpoint", "hotspot_feed")
    kept = read_batches(spark, f"{root}/observations", OBSERVATION_COLUMNS)
    if kept is None:
        return normalize_observations(spark.read.parquet(table_path(tables_dir, "hotspot_feed"))).filter(F.lit(False))
    return kept


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_batches(spark, f"{out_dir.rstrip('/')}/quarantine", ["line_no", "feed", "reason"])


# The kept rows equal the normalised observations of the whole feed.
HOTSPOT_FEED_STREAM_SQL = NORMALIZE_OBSERVATIONS_SQL
