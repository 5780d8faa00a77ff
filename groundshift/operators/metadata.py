"""Metadata documents: one nested record per granule with identification, footprint and QA statistics.

A document joins three per-granule tables on ``granule_id``. Each group it gathers (the footprint's vertices,
the QA statistics of each polarisation) belongs to one granule and is bounded by that granule's file, so the
per-granule ``collect_list`` never grows with the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.operators.attributes import IDENTIFICATION_FIELDS, QA_STATS


def metadata_documents(source_files: DataFrame, identification: DataFrame, vertices: DataFrame, qa: DataFrame) -> DataFrame:
    """Per granule with identification: ``source_file``, ``identification`` (present fields only once written),
    ``boundingPolygonLatLon`` as ordered [lat, lon] pairs, and ``qaStats`` as polarisation -> statistics.

    Granules without identification are left out, as the reader of a single file rejects them.
    """
    polygon = (
        vertices.groupBy("granule_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", F.array("lat", "lon").alias("ll")))).alias("_v"))
        .select("granule_id", F.transform("_v", lambda v: v["ll"]).alias("boundingPolygonLatLon"))
    )
    stats = (
        qa.groupBy("granule_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("pol", F.struct(*QA_STATS)))).alias("qaStats"))
    )
    ident = identification.select("granule_id", F.struct(*IDENTIFICATION_FIELDS).alias("identification"))
    files = source_files.groupBy("granule_id").agg(F.min("source_file").alias("source_file"))
    return (
        ident.join(files, "granule_id", "left")
        .join(polygon, "granule_id", "left")
        .join(stats, "granule_id", "left")
        .select(
            "granule_id",
            "source_file",
            "identification",
            F.coalesce("boundingPolygonLatLon", F.array().cast("array<array<double>>")).alias("boundingPolygonLatLon"),
            "qaStats",
        )
    )
