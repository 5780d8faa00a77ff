"""Shared pieces of the incremental jobs: file sources, batch-keyed folders and running until caught up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from groundshift.session import fresh_output_dir

BATCH_DIGITS = 12

# Batches between two merges of the deltas into a new base.
DEFAULT_COMPACT_EVERY = 16


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one batch's output; zero-padded so names sort in batch order."""
    return f"{root}/batch_id={batch_id:0{BATCH_DIGITS}d}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, with the schema of the files already there.

    ``path`` is a folder that files arrive in, or one file: then its folder is watched for files of that name.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    p, fs = _filesystem(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> None:
    """Process everything available now in micro-batches, then stop. Restarting with the same ``checkpoint``
    continues after the last committed batch."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def stream_root(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_output_dir(spark, job)


def list_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a complete folder under ``root``, ascending. A write that was stopped midway has no success mark."""
    path, fs = _filesystem(spark, root)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        folder = status.getPath()
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
        if status.isDirectory() and folder.getName().startswith("batch_id=") and fs.exists(mark):
            ids.append(int(folder.getName().split("=", 1)[1]))
    return sorted(ids)


def layer_parts(spark: SparkSession, root: str, upto: int | None = None) -> list[str]:
    """Folders that hold a layered table: the latest base and the deltas after it.

    With ``upto``, the table as of that batch. A base of the batch itself does not count then, since a replayed
    batch would read what it is about to replace.
    """
    bases = [b for b in list_batches(spark, f"{root}/bases") if upto is None or b < upto]
    base = bases[-1] if bases else -1
    deltas = [b for b in list_batches(spark, f"{root}/deltas") if b > base and (upto is None or b <= upto)]
    return [batch_folder(f"{root}/bases", b) for b in bases[-1:]] + [batch_folder(f"{root}/deltas", b) for b in deltas]


def write_layer(rows: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame], DataFrame], compact_every: int) -> None:
    """Write a batch's ``rows`` as a delta and, every ``compact_every`` batches, merge all so far into a new base."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(batch_folder(f"{root}/deltas", batch_id))
    if (batch_id + 1) % compact_every == 0:
        merged = merge(spark.read.schema(rows.schema).parquet(*layer_parts(spark, root, batch_id)))
        merged.write.mode("overwrite").parquet(batch_folder(f"{root}/bases", batch_id))
