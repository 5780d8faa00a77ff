"""Sidecar queries: ingest with quarantine, and the display rows built from parsed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundshift.operators import sidecars as ops
from groundshift.session import fresh_output_dir
from groundshift.sources.tables import Archive


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Archive(spark, tables_dir).sidecar_docs


def sidecar_ingest_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Parsed fields and sizes per document; unparseable documents keep only their file name and ok = false.

    The file names of unparseable documents are also written as Parquet, for the team that repairs the feed: to
    ``quarantine_dir``, or else to a fresh folder below the shared folder.
    """
    docs = _docs(spark, tables_dir)
    quarantine = quarantine_dir or fresh_output_dir(spark, "quarantined_sidecars")
    ops.quarantined_sidecars(docs).write.mode("overwrite").parquet(quarantine)
    return ops.sidecar_ingest(docs)


def qa_stat_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.qa_stat_labels(_docs(spark, tables_dir))


def metadata_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.metadata_unpivot(_docs(spark, tables_dir))


def granule_label(spark: SparkSession, tables_dir: str, mission: str = ops.DEFAULT_MISSION) -> DataFrame:
    return ops.granule_label(_docs(spark, tables_dir), mission)
