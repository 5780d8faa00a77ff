"""Removal of passages that repeat across documents, by relative Lempel-Ziv parsing.

Documents are dealt into reference blocks by a hash of their id. A window is ``WINDOW`` consecutive words of one
document. Every block is indexed in two steps, and both indexes meet in a shuffle on their hashes:

1. Each window has an anchor, the least hash among its short word runs. Equal windows have equal anchors, so a window
   whose anchor lies in one document only has no match in any block. Only about one anchor in five words travels.
2. The other windows are looked up by their own hash, which gives the earliest document that holds each of them.

Each document is then parsed greedily: a factor goes on for as long as one reference document supplies it. The windows
that reach over the end of a factor are looked up like all others, so a repeat that is cut by a factor boundary is
found as well. Words in factors copied from a document with a smaller id are removed.

Null texts have no words. Documents without an id are returned whole and are no reference. Rows with the same id are
no reference for each other. Blocks hold about ``BLOCK`` documents at any input size.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundshift.llm.words import read_words, runs, slices

WINDOW = 13
ANCHOR = 5
BLOCK = 500
_FREE = np.iinfo(np.int64).max


class _Block:
    """Windows of some documents of one block: their hashes, anchors and documents."""

    def __init__(self, docs: pa.Table | pa.RecordBatch, window: int):
        self.ids = docs["doc_id"].to_numpy(zero_copy_only=False) if docs["doc_id"].null_count == 0 else None
        text = docs["text"].combine_chunks() if isinstance(docs["text"], pa.ChunkedArray) else docs["text"]
        self.words = read_words(text)
        hashes, inside = runs(self.words, window)
        self.at = np.flatnonzero(inside)
        self.hashes = hashes[self.at]
        self.of = self.words.text_of_word()[self.at]
        least = runs(self.words, ANCHOR)[0]
        span, reach = window - ANCHOR + 1, 1
        while reach < span:  # the least of ``span`` hashes from here on, by doubling
            step = min(reach, span - reach)
            rest = max(len(least) - step, 0)  # none in a part of very few words
            least[:rest] = np.minimum(least[:rest], least[step:])
            reach += step
        self.anchors = least[self.at]


def _earliest(keys: np.ndarray, ids: np.ndarray) -> pa.Table:
    """For each key its least id, and whether the block has the key in a later document too."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(keys)] - 1 if len(keys) else first
    more = ids[last] != ids[first]
    return pa.table({"key": keys[first].view(np.int64), "least": ids[first], "more": more})


def _parts(docs: pa.Table):
    """A block's rows with an id, in pieces of a few megabytes of text."""
    docs = docs.filter(docs["doc_id"].is_valid()).combine_chunks()
    if docs.num_rows:
        batch = docs.to_batches()[0]
        for a, b in slices(batch["text"], 8 << 20):
            yield batch[a:b]


def _known(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    if not replies.num_rows:
        return np.zeros(1, np.uint64), np.full(1, _FREE)
    keys, least = replies["key"].to_numpy().view(np.uint64), replies["least"].to_numpy()
    order = np.argsort(keys)
    return keys[order], least[order]


def _find(known: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The earliest document of each key, or the largest number for a key without reply."""
    at = np.minimum(np.searchsorted(known[0], keys), len(known[0]) - 1)
    return np.where(known[0][at] == keys, known[1][at], _FREE)


def _merged(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables) if tables else _earliest(np.zeros(0, np.uint64), np.zeros(0, np.int64))


def factors(source: np.ndarray, of: np.ndarray, at: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedy factors over windows: first and last window of each stretch that one earlier document supplies."""
    copied = source < ids[of]
    go_on = np.zeros(len(at), bool)
    go_on[1:] = copied[1:] & copied[:-1] & (source[1:] == source[:-1]) & (at[1:] == at[:-1] + 1)
    starts = np.flatnonzero(copied & ~go_on)
    ends = np.flatnonzero(copied & ~np.r_[go_on[1:], False])
    return starts, ends


def _replies(keys: DataFrame, blocks: int, repeats: bool) -> DataFrame:
    """Tell each block the earliest document of its keys.

    With ``repeats``, only blocks where a later document has the key are told; else all blocks with a key that more
    than one document has.
    """
    by_key = Window.partitionBy("key")
    found = keys.withColumn("first", F.min("least").over(by_key))
    if repeats:
        found = found.where((F.col("first") < F.col("least")) | F.col("more"))
    else:
        found = found.withColumn("last", F.max("least").over(by_key)).withColumn("any", F.max("more").over(by_key))
        found = found.where((F.col("first") < F.col("last")) | F.col("any"))
    return found.select(_block("least", blocks), "key", F.col("first").alias("least"))


def _block(column: str, blocks: int):
    return F.coalesce(F.pmod(F.xxhash64(column), F.lit(blocks)), F.lit(0)).alias("block")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept`` (kept words with one space between) and ``factors`` per row.

    A factor holds its first word, the word after its last one, and the document it was copied from.
    """
    blocks = max(1, docs.count() // BLOCK)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The same exchange serves all three passes over the text.
    dealt = docs.select("doc_id", "text", _block("doc_id", blocks)).repartition(parts, "block")

    def anchors(table: pa.Table) -> pa.Table:
        out = []
        for part in _parts(table):
            block = _Block(part, window)
            new = np.r_[True, (block.anchors[1:] != block.anchors[:-1]) | (block.of[1:] != block.of[:-1])][: len(block.at)]
            out.append((block.anchors[new], block.ids[block.of[new]]))
        return _earliest(*(np.concatenate(x) for x in zip(*out, strict=True))) if out else _merged([])

    def windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        known, out = _known(replies), []
        for part in _parts(table):
            block = _Block(part, window)
            shared = _find(known, block.anchors) < _FREE
            out.append((block.hashes[shared], block.ids[block.of[shared]]))
        return _earliest(*(np.concatenate(x) for x in zip(*out, strict=True))) if out else _merged([])

    def parse(table: pa.Table, replies: pa.Table) -> pa.Table:
        known, out = _known(replies), []
        whole = table.filter(table["doc_id"].is_null()).combine_chunks()
        for part in [*whole.to_batches(), *_parts(table)]:
            block = _Block(part, window)
            words, of = block.words, block.of
            gone = np.zeros(len(words.hashes) + 1, np.int64)
            if block.ids is not None:
                source = _find(known, block.hashes)
                first, last = factors(source, of, block.at, block.ids)
                np.add.at(gone, block.at[first], 1)
                np.add.at(gone, block.at[last] + window, -1)
            else:
                source, first, last = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            stay = np.cumsum(gone)[:-1] == 0
            cuts = words.first.tolist()
            kept = []
            for k, text in enumerate(part["text"].cast(pa.binary()).to_pylist()):
                mine = stay[cuts[k] : cuts[k + 1]]
                cut = (text or b"").split()
                kept.append(b" ".join(cut if mine.all() else compress(cut, mine.tolist())))
            removed = np.zeros(len(gone), np.int64)
            np.cumsum(~stay, out=removed[1:])
            doc = of[first]
            begin = words.first[doc]
            spans = pa.StructArray.from_arrays(
                [block.at[first] - begin, block.at[last] + window - begin, source[first]], ["first", "end", "source"]
            )
            places = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)), pa.int32())
            columns = {
                "doc_id": part["doc_id"],
                "n_words": words.counts(),
                "n_removed": np.diff(removed[words.first]),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                "factors": pa.ListArray.from_arrays(places, spans),
            }
            out.append(pa.table(columns))
        return pa.concat_tables(out)

    index = "key long, least long, more boolean"
    found = _replies(dealt.groupBy("block").applyInArrow(anchors, index), blocks, repeats=False)
    found = _replies(dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(windows, index), blocks, repeats=True)
    kinds = "doc_id long, n_words long, n_removed long, kept string, factors array<struct<first: long, end: long, source: long>>"
    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(parse, kinds)
