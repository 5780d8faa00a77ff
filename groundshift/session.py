"""Session helpers: local sessions, the shared checkpoint folder and size-checked joins."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "groundshift", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off and UTC time."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and default outputs below it,
    never to a machine-local temporary folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for checkpoints and job outputs"
        )
    return path.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/groundshift/{job}/{uuid.uuid4().hex}"


# Folders written by ``checkpointed`` inside the innermost open ``scratch_scope`` of the running thread.
_SCOPE: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, when the block ends, the intermediate tables ``checkpointed`` wrote inside it.

    For jobs whose result is a written output: open the scope around the computation and the final write,
    and return a reader of the output after it closes. Only folders created inside the block are removed.
    """
    made: list[str] = []
    outer = _SCOPE.set(made)
    try:
        yield
    finally:
        _SCOPE.reset(outer)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table below the shared folder and reading it back.

    The plan runs once (an RDD checkpoint of an unpersisted plan would run it twice: once to count, once to
    write), the written files survive executor loss, and downstream stages read a small, column-pruned table.
    """
    path = fresh_output_dir(df.sparkSession, f"checkpoints/{name}")
    made = _SCOPE.get()
    if made is not None:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to a derived ``small`` side (a per-granule or per-key summary) without a plan-time count.

    The join is planned as a shuffle join. Adaptive execution measures the small side's shuffle output at run
    time and turns the join into a broadcast join only when that measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond it the shuffle join stays, so the result never
    depends on the side's size and no side is broadcast on a guess.
    """
    return big.join(small, on, how)
