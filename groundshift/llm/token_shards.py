"""Token sequences in training order, as shards of a fixed stride.

Documents are tokenised and packed end to end into sequences of ``LENGTH`` tokens; the last one of a task is filled up
with end tokens. A keyed Feistel permutation of the sequence numbers gives each sequence a global slot. It works on the
next power of four; a number that lands outside is permuted again until it lies inside (cycle walking). Shard ``s``
holds the slots from ``s * PER_SHARD`` on, and slot ``i`` of a shard starts at byte ``i * stride``, so a reader can go on
from any slot without an index.

Null and empty texts add one end token. Rows with null or repeated ids are packed like others. An empty table gives no
shard. The order depends on the key and on how the input is split into tasks.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundshift.llm.files import Reader, new_file
from groundshift.llm.words import mix, slices
from groundshift.session import checkpointed

LENGTH = 1024
PER_SHARD = 4096
KEPT_PARTS = 500_000
#: Whether a finished query's shuffle files are removed at once.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens:
    """Encoder for a rank file of at most 65,535 entries. The number after the last rank ends a document."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([len(ranks)], "<u2").tobytes()
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.library.encode_ordinary(text), "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """Tokens of a text as unsigned 16-bit integers. The split pattern always cuts before a single space."""
        if "  " in text:
            return self._encode(text)
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        first, *rest = text.split(" ")
        out = [self._encode(first)]
        known = self.known
        for part in rest:
            tokens = known.get(part)
            if tokens is None:
                tokens = known[part] = self._encode(" " + part)
            out.append(tokens)
        return b"".join(out)


@lru_cache(maxsize=2)
def tokens(rank_file: str) -> Tokens:
    return Tokens(rank_file)


def feistel(numbers: np.ndarray, count: int, key: int, rounds: int = 4) -> np.ndarray:
    """Permute numbers below ``count`` among themselves."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walk = np.arange(len(out))
    while len(walk):
        left, right = out[walk] >> half, out[walk] & low
        for k in range(rounds):
            salt = mix(np.array([key * rounds + k + 1], np.uint64))[0]
            left, right = right, left ^ (mix(right ^ salt) & low)
        out[walk] = left << half | right
        walk = walk[out[walk] >= count]
    return out.astype(np.int64)


def sequences(docs: DataFrame, rank_file: str, length: int = LENGTH) -> DataFrame:
    """``tokens``: packed sequences of ``length`` tokens over all documents."""
    size = 2 * length

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rest = tokens(rank_file), b""
        for batch in batches:
            for a, b in slices(batch["text"]):
                rest += b"".join(own.encode(text or "") + own.end for text in batch["text"][a:b].to_pylist())
                whole = len(rest) // size * size
                yield pa.record_batch({"tokens": pa.array([rest[i : i + size] for i in range(0, whole, size)], pa.binary())})
                rest = rest[whole:]
        if rest:
            yield pa.record_batch({"tokens": [rest + own.end * ((size - len(rest)) // 2)]})

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(rows, "tokens binary")


def placed(docs: DataFrame, rank_file: str, key: int, length: int = LENGTH) -> DataFrame:
    """``slot`` and ``tokens`` of every packed sequence. The sequences are written once, so slots never change."""
    packed = sequences(docs, rank_file, length).withColumn("place", F.monotonically_increasing_id())
    packed = checkpointed(packed.withColumn("task", F.spark_partition_id()), "sequences")
    # One row for each task that packed sequences.
    tasks = packed.groupBy("task").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbers = packed.join(F.broadcast(tasks.select("task", "first", before.alias("before"))), "task")
    count = packed.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(feistel(numbers.to_numpy(), count, key))

    return numbers.select(slot(F.col("place") - F.col("first") + F.col("before")).alias("slot"), "tokens")


def payloads(rows: DataFrame, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """``shard``, ``first_slot``, ``sequences``, ``stride`` (bytes), ``sha256`` and ``payload`` for each shard of ``rows``."""

    def write(table: pa.Table) -> pa.Table:
        order = np.argsort(table["slot"].to_numpy())
        payload = b"".join(table["tokens"].take(pa.array(order)).to_pylist())
        shard = table["shard"][0].as_py()
        row = {"shard": shard, "first_slot": shard * per_shard, "sequences": len(order), "stride": 2 * length}
        return pa.Table.from_pylist([row | {"sha256": hashlib.sha256(payload).hexdigest(), "payload": payload}])

    kinds = "shard long, first_slot long, sequences long, stride long, sha256 string, payload binary"
    shard = F.floor(F.col("slot") / per_shard)
    return rows.select(shard.alias("shard"), "slot", "tokens").groupBy("shard").applyInArrow(write, kinds)


def shards(docs: DataFrame, rank_file: str, key: int, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """All shards with their payloads, see :func:`payloads`."""
    return payloads(placed(docs, rank_file, key, length), length, per_shard)


def write_in_parts(docs: DataFrame, rank_file: str, key: int, folder: str, parts: int = 4, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """Write all shards as files in ``folder``, a share of them at a time; returns the rows of :func:`write_files`.

    Only one share is ever shuffled, and its shuffle files go before the next one starts. That keeps the disk space needed
    beside the sequences and the files to a ``parts``-th.
    """
    rows, conf = placed(docs, rank_file, key, length), docs.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    conf.set(_CLEAN_UP, "true")
    try:
        made = [write_files(payloads(rows.where(F.floor(F.col("slot") / per_shard) % parts == part), length, per_shard), folder) for part in range(parts)]
    finally:
        conf.set(_CLEAN_UP, before)
    return reduce(DataFrame.union, made)


def write_files(made: DataFrame, folder: str) -> DataFrame:
    """Write each shard's payload as a file in ``folder``; returns the other columns and the ``file`` name."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for shard, payload in zip(batch["shard"].to_pylist(), batch["payload"].to_pylist(), strict=True):
                system, path = new_file(folder, f"shard_{shard:08d}.bin")
                with system.open_output_stream(path) as file:
                    file.write(payload)
                names.append(os.path.basename(path))
            yield batch.drop_columns(["payload"]).append_column("file", pa.array(names, pa.string()))

    return checkpointed(made.mapInArrow(rows, "shard long, first_slot long, sequences long, stride long, sha256 string, file string"), "shards")


def read_back(files: DataFrame, folder: str) -> DataFrame:
    """The rows of :func:`write_files`, once tasks have read every slot of their files and found what was written."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(folder)
        for batch in batches:
            for row in batch.to_pylist():
                digest = hashlib.sha256()
                for slot in range(row["sequences"]):
                    digest.update(reader.read(row["file"], slot * row["stride"], row["stride"]))
                if digest.hexdigest() != row["sha256"]:
                    raise OSError(f"{row['file']} does not hold what was written")
            yield batch
        reader.close()

    # A row stands for a whole file, so rows are dealt out rather than read in large splits.
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(rows, files.schema)


def read_slots(folder: str, files: list[dict], first: int, count: int) -> np.ndarray:
    """Sequences ``first`` to ``first + count`` in training order; ``files`` are rows of :func:`write_files`."""
    reader, out = Reader(folder), []
    for row in sorted(files, key=lambda row: row["first_slot"]):
        a, b = max(first - row["first_slot"], 0), min(first + count - row["first_slot"], row["sequences"])
        if a < b:
            out.append(reader.read(row["file"], a * row["stride"], (b - a) * row["stride"]))
    reader.close()
    return np.frombuffer(b"".join(out), "<u2").reshape(-1, files[0]["stride"] // 2)
