"""JSON sinks: the catalog freshness report and per-granule metadata documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_catalog_report(freshness: DataFrame, path: str, generated_at: str, source: str) -> None:
    """Write ``{generated_at, source, datasets}`` as one JSON document; ``error: null`` is kept.

    ``freshness`` has one row per requested product (a caller-supplied list), so gathering it into one map
    gathers a bounded number of rows.
    """
    entry = F.struct("hits", "sample_titles", "error")
    report = freshness.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("product", entry))).alias("datasets"))
    (
        report.select(F.lit(generated_at).alias("generated_at"), F.lit(source).alias("source"), "datasets")
        .coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row; absent (null) fields are omitted."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)
