"""Token counts of documents, with a cache of counts that later runs reuse.

A count is stored under two digests: that of the tokenizer file and that of the normalised text. The cache is a Parquet
folder that only grows. A run looks all texts up, encodes each distinct text without a count once, and appends those
counts. A run that is stopped before its append is committed leaves the cache as it was. Two runs at a time, or repeated
rows of one id, may store a count twice, which does no harm.

Texts that differ only in ASCII spacing or in the case of A-Z share a count, as the tokenizer drops white space and lower-cases.
Texts with ``<|`` keep their case, because special tokens are matched before lower-casing.

Null texts count as empty ones, with no token. Rows with null or repeated ids are answered row by row. An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groundshift.llm.words import slices
from groundshift.session import checkpointed

KEPT_PARTS = 500_000
BROADCAST_ROWS = 1_000_000
#: A text with more copies than this is joined by broadcast, so at most one row in so many is broadcast.
HOT_COPIES = 100_000
_CACHE = "tokenizer string, digest binary, n_tokens long"


class Counts:
    """Token counts of texts. Tokens never reach over ASCII white space, so the counts of the parts between are kept."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        self.known: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        cut = [text.split() for text in texts]
        new = [part for part in set(chain.from_iterable(cut)) if part not in self.known]
        found = self.library.encode_batch_fast([part.decode() for part in new], add_special_tokens=False)
        self.known.update(zip(new, map(len, found), strict=True))
        return [sum(map(self.known.__getitem__, parts)) for parts in cut]


@lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> Counts:
    return Counts(tokenizer_file)


def version(tokenizer_file: str) -> str:
    """Digest of the tokenizer file. Counts of another version are never used."""
    with open(tokenizer_file, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def content_digest(text: Column) -> Column:
    """Digest of a text in the form that all texts of the same tokens by spacing and ASCII case share."""
    spaced = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
    lower = F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.unhex(F.sha2(F.when(F.contains(text, F.lit("<|")), spaced).otherwise(lower), 256))


def read_cache(docs: DataFrame, cache: str, tokenizer: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of all texts counted with this tokenizer. The folder is made if needed."""
    spark = docs.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    stored = spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return stored.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _encode(tokenizer_file: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer_file)
        for batch in batches:
            for a, b in slices(batch["text"]):
                counts = own.count(batch["text"][a:b].cast(pa.binary()).to_pylist())
                yield pa.record_batch({"digest": batch["digest"][a:b], "n_tokens": pa.array(counts, pa.int64())})

    return rows


def add_missing(texts: DataFrame, missing: DataFrame, tokenizer_file: str, cache: str) -> None:
    """Count each digest of ``missing`` once, on the row with the least ``doc_id``, and append the counts to the cache."""
    chosen = missing.select(F.col("digest").alias("of_digest"), F.col("doc_id").alias("of_id"))
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen
    same = (F.col("digest") == F.col("of_digest")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    found = texts.join(chosen, same, "left_semi").select("digest", "text").mapInArrow(_encode(tokenizer_file), "digest binary, n_tokens long")
    found.select(F.lit(version(tokenizer_file)).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row; texts not in the ``cache`` folder are added to it."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    texts = texts.select("doc_id", "text", content_digest(F.col("text")).alias("digest"))
    rows = checkpointed(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "digests")
    distinct = checkpointed(rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "distinct")
    missing = checkpointed(distinct.join(read_cache(docs, cache, version(tokenizer_file)), "digest", "left_anti"), "missing")
    if not missing.isEmpty():
        add_missing(texts, missing, tokenizer_file, cache)
    counts = distinct.join(read_cache(docs, cache, version(tokenizer_file)), "digest").select("digest", "copies", "n_tokens")
    counts = checkpointed(counts, "counts")
    if counts.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(counts), "digest").select("doc_id", "n_bytes", "n_tokens")
    hot = F.broadcast(counts.where(F.col("copies") > HOT_COPIES))
    found = rows.join(hot, "digest").unionByName(rows.join(hot, "digest", "left_anti").join(counts, "digest"))
    return found.select("doc_id", "n_bytes", "n_tokens")
