"""Job outputs that take each other's place as a whole.

Each run writes below a new folder of its own and marks that folder once everything is there. Readers take the newest
marked run, so a run that is stopped in the middle of a write leaves the output before it readable. Creating the empty
marker is a single step on every file system. Older runs stay; the storage's retention rule removes them.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from groundshift.sources.csv_io import write_csv

FINISHED = "_FINISHED"


def _path(spark: SparkSession, name: str):
    """A Hadoop path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@contextmanager
def new_run(spark: SparkSession, root: str):
    """The folder of a new run below ``root``. It becomes the current output when the block ends without an error.

    Runs are ordered by the time at which they start.
    """
    folder = f"{root.rstrip('/')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    yield folder
    marker, files = _path(spark, f"{folder}/{FINISHED}")
    files.create(marker, False).close()


def current_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest finished run below ``root``, or None if there is none."""
    path, files = _path(spark, root)
    if not files.exists(path):
        return None
    runs = sorted((entry.getPath().toString() for entry in files.listStatus(path) if entry.isDirectory()), reverse=True)
    return next((run for run in runs if files.exists(_path(spark, f"{run}/{FINISHED}")[0])), None)


def write_counted_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV and return its number of rows, counted during the write."""
    written = Observation()
    write_csv(df.observe(written, F.count(F.lit(1)).alias("rows")), path)
    return written.get.get("rows", 0)
