"""Positions over a total order stay dense and right when the rows are many and wide."""

from threading import Thread

from pyspark.sql import functions as F

from groundshift.operators.ordering import with_position
from groundshift.session import checkpointed, scratch_scope


def test_positions_are_dense_and_in_order(spark, tmp_path):
    n = 150_000
    rows = spark.range(n).select("id", (F.xxhash64("id") % 1000).alias("size"), F.repeat(F.sha2(F.col("id").cast("string").cast("binary"), 256), 8).alias("notes"))
    # All columns are written, so that no pruning makes the two uses of the order alike.
    with_position(rows, [F.desc("size"), F.asc("id")], "rank").write.parquet(str(tmp_path / "ranked"))
    ranked = spark.read.parquet(str(tmp_path / "ranked"))
    assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first() == (1, n, n)
    got = [r.id for r in ranked.orderBy("rank").select("id").limit(2000).collect()]
    assert got == [r.id for r in rows.orderBy(F.desc("size"), F.asc("id")).select("id").limit(2000).collect()]


def test_a_scope_removes_only_the_tables_of_its_own_thread(spark):
    kept = []
    with scratch_scope(spark):
        other = Thread(target=lambda: kept.append(checkpointed(spark.range(5))))
        other.start()
        other.join()
        checkpointed(spark.range(3))
    assert kept[0].count() == 5
