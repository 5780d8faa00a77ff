"""Benchmark passages in documents, by SimHash fingerprints of item-sized windows.

Texts are read as lower-case words of letters and digits. A window has as many words as a benchmark item, or all words
of a shorter document. A similar window shares most of its shingles (``SHINGLE`` words each) with the item, in any order.
So windows start at shared shingles, and only where enough of them follow within the window's length. Any other similar
window has such a window beside it that holds the same shared shingles.

Fingerprints of 64 bits are cut into ``BLOCKS`` blocks. Two fingerprints that differ in at most ``RADIUS`` bits have a
block in which they differ in at most ``RADIUS // BLOCKS`` bits. All such near values of each item's blocks are listed, so
an equality join finds every item within the radius. A candidate counts when its weighted shingles, each weighing as
often as it occurs, have a Jaccard similarity of ``PERCENT`` or more. A similar passage whose fingerprint lies beyond the
radius is missed, which is rare and only happens close to the limit.

Items and documents without words match nothing. Items with fewer words than a shingle are compared as one shingle.
Documents are told apart by id and text, so null and repeated ids are answered row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.llm.columns import unused
from groundshift.session import checkpointed

SHINGLE = 5
PERCENT = 75
RADIUS = 15
BLOCKS = 4
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    words = F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of every ``size`` consecutive words, or of all words if there are fewer."""
    places = F.sequence(F.lit(1), F.size(words) - (size - 1))
    many = F.transform(places, lambda i: F.xxhash64(*[F.element_at(words, i + j) for j in range(size)]))
    return F.when(F.size(words) >= size, many).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>"))


def _small(rows: DataFrame) -> DataFrame:
    """Mark a written table for broadcast only if it was counted to be small."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``print``: bit ``b`` is set when more words of ``words`` have bit ``b`` in their hash than not."""
    bits = [F.sum(F.shiftright("h", b).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"bit{b}") for b in range(64)]
    sums = rows.select(*keys, F.explode("words").alias("w")).select(*keys, F.xxhash64("w").alias("h")).groupBy(*keys).agg(*bits)
    whole = F.lit(0).cast("long")
    for b in range(64):
        whole = whole.bitwiseOR(F.when(F.col(f"bit{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))
    return sums.select(*keys, whole.alias("print"))


def _blocks(near: int = 0) -> Column:
    """One row for each block of a fingerprint and each value that differs from it in at most ``near`` bits."""
    width = 64 // BLOCKS
    masks = F.lit([m for m in range(1 << width) if m.bit_count() <= near])

    def values(no: int) -> Column:
        bits = F.shiftrightunsigned("print", no * width).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
        return F.transform(masks, lambda m: F.struct(F.lit(no).alias("no"), bits.bitwiseXOR(m).alias("bits")))

    return F.explode(F.concat(*[values(no) for no in range(BLOCKS)]))


def _n_shingles(words: Column, size: int) -> Column:
    return F.greatest(words - (size - 1), F.lit(1))


def _starts(texts: DataFrame, index: DataFrame, percent: int, size: int) -> DataFrame:
    """Where windows of ``n`` words start that share enough shingles with an item of ``n`` words."""
    # Items shorter than a shingle are looked up by runs of their own length; there are fewer than ``size`` such lengths.
    short = [row.n for row in index.where(F.col("n") < size).select("n").distinct().collect()]

    def hits(run: int) -> DataFrame:
        seen = texts.select("doc_id", "doc_key", F.size("words").alias("length"), F.posexplode(_shingles("words", run)).alias("at", "shingle"))
        items = index.where(F.col("n") == run if run < size else F.col("n") >= size)
        return seen.join(_small(items), "shingle")

    shared = reduce(DataFrame.union, [hits(run) for run in (size, *short)])
    shared = shared.groupBy("doc_id", "doc_key", "length", "item", "n").agg(F.array_sort(F.collect_set("at")).alias("places"))
    in_window = _n_shingles(F.least("length", "n"), size)
    shared = shared.withColumns({
        "in_window": in_window,
        "needed": F.ceil(percent * (in_window + _n_shingles(F.col("n"), size)) / (100 + percent)).cast("int"),
    })
    full = F.filter("places", lambda at, i: F.get("places", i + F.col("needed") - 1) - at < F.col("in_window"))
    start = F.greatest(F.least(F.col("at"), F.col("length") - F.col("n")), F.lit(0))
    found = shared.select("doc_id", "doc_key", "length", "n", F.explode(full).alias("at"))
    return found.select("doc_id", "doc_key", "length", start.alias("start"), "n").distinct()


def _weights(rows: DataFrame, key: str, size: int) -> DataFrame:
    shingles = rows.select(key, F.explode(_shingles("words", size)).alias("shingle"))
    return shingles.groupBy(key, "shingle").agg(F.count("*").alias(f"n_{key}"))


def find(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT, size: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The most similar passage of each document for each item that it holds; of equal ones, the first.

    Columns: ``doc_id``, ``doc_key`` (:func:`key` of the document's row), ``item_id``, ``first_word`` and ``n_words`` of the
    passage, ``doc_words`` and ``similarity``.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where("item_id is not null and size(words) > 0")
    items = checkpointed(items.distinct().select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words", F.size("words").alias("n")), "items")
    index = checkpointed(items.select("item", "n", F.explode(F.array_distinct(_shingles("words", size))).alias("shingle")), "shingles")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key().alias("doc_key"), _words("text").alias("words"))
    starts = checkpointed(_starts(texts, index, percent, size), "starts")

    chosen = starts.select("doc_key", "start", "n").distinct()
    windows = texts.select("doc_key", "words").join(_small(checkpointed(chosen, "windows")), "doc_key")
    windows = windows.select(F.xxhash64("doc_key", "start", "n").alias("window"), "doc_key", "start", "n", F.slice("words", F.col("start") + 1, F.col("n")).alias("words"))
    windows = checkpointed(windows.dropDuplicates(["window"]), "windows")

    left = _fingerprints(windows, ["window", "n"]).select("window", "n", "print", _blocks().alias("block"))
    right = _fingerprints(items, ["item", "n"]).select("item", "n", "print", _blocks(radius // BLOCKS).alias("block"))
    right = right.withColumnRenamed("print", "item_print")
    near = left.join(right, ["n", "block"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
    pairs = checkpointed(near.select("window", "item").distinct(), "candidates")

    in_window, in_item = _weights(windows, "window", size), _weights(items, "item", size)
    shared = pairs.join(in_window, "window").join(in_item, ["item", "shingle"]).groupBy("window", "item")
    shared = shared.agg(F.sum(F.least("n_window", "n_item")).alias("both"))
    # The window of a document shorter than the item has fewer shingles than the item.
    both_sizes = _n_shingles(F.col("n_words"), size) + _n_shingles(F.col("n"), size)
    sizes = shared.join(windows.select("window", "doc_key", "start", "n", F.size("words").alias("n_words")), "window").join(items.select("item", "item_id"), "item")
    found = sizes.withColumn("similarity", F.col("both") / (both_sizes - F.col("both")))
    found = found.where(100 * F.col("both") >= percent * (both_sizes - F.col("both")))
    best = F.max_by(F.struct(F.col("start").alias("first_word"), "n_words", "similarity"), F.struct("similarity", -F.col("start"), "n_words"))
    found = found.groupBy("doc_key", "item_id").agg(best.alias("best"))
    ids = starts.select("doc_id", "doc_key", F.col("length").alias("doc_words")).distinct()
    return found.join(ids, "doc_key").select("doc_id", "doc_key", "item_id", "best.first_word", "best.n_words", "doc_words", "best.similarity")


def key() -> Column:
    """Identifies a document's row by its id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns.

    An item with fewer words than a shingle may be an everyday phrase, so it only removes documents that hold nothing else.
    """
    found_key = unused(docs, "found_key")
    found = find(docs, benchmark).where((F.col("n_words") >= SHINGLE) | (F.col("n_words") == F.col("doc_words")))
    found = checkpointed(found.select(F.col("doc_key").alias(found_key)).distinct(), "contaminated")
    return docs.join(_small(found), key() == F.col(found_key), "left_anti")
