"""Quality classifier: boosted trees over statistics of each whole document.

The trees learn from at most ``sample`` labelled documents, chosen by a hash of the id. Every document is scored
in one pass over its text, without a shuffle.

Null and empty texts have all statistics at zero and are scored like any other. Documents with a null or repeated
id are scored row by row. Labels other than 0 and 1, and labels without a document, are not learned from. Without
any label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.llm import boosting
from groundshift.llm.words import read_words, slices, utf8

SAMPLE = 20_000
_CLASSES = {
    "upper": range(ord("A"), ord("Z") + 1),
    "lower": range(ord("a"), ord("z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "stop": map(ord, ".,;:?"),
    "shout": map(ord, "!"),
    "bar": map(ord, "|"),
    "symbol": map(ord, "#$%&*+/<=>@\\^_~{}[]"),
    "line": [10],
    "other": range(128, 256),
}
_TABLES = []
for _codes in _CLASSES.values():
    _TABLES.append(np.zeros(256, bool))
    _TABLES[-1][list(_codes)] = True


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of document statistics for each text: character classes, word shapes and repetition."""
    data, at = utf8(texts)
    words = read_words(texts)
    n_bytes, n_words = np.diff(at), words.counts()
    of = words.text_of_word()
    some_bytes, some_words = np.maximum(n_bytes, 1), np.maximum(n_words, 1)

    def per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[cuts])

    columns = [np.log1p(n_bytes), np.log1p(n_words)]
    columns += [per_text(table[data], at) / some_bytes for table in _TABLES]
    length = (words.ends - words.starts).astype(np.int64)
    columns += [per_text(length, words.first) / some_words, np.sqrt(per_text(length**2, words.first) / some_words)]
    repeated = np.zeros(len(of), bool)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    columns.append(per_text(repeated, words.first) / some_words)
    upper, letter = _TABLES[0], _TABLES[0] | _TABLES[1] | _TABLES[8]
    columns.append(per_text(upper[data[words.starts]], words.first) / some_words)
    columns.append(per_text(~letter[data[words.ends - 1]], words.first) / some_words)
    distinct = np.ones(len(of), bool)
    # Sorted by document, then hash; a document's words stay in its own stretch.
    in_order = words.hashes[np.lexsort((words.hashes, of))]
    distinct[1:] = (in_order[1:] != in_order[:-1]) | (of[1:] != of[:-1])
    columns.append(per_text(distinct, words.first) / some_words)
    return np.stack(columns, 1) if len(texts) else np.zeros((0, len(columns)))


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch["text"]):
            x = statistics(batch["text"][a:b])
            yield pa.record_batch({"label": batch["label"][a:b], "x": pa.array(list(x), pa.list_(pa.float64()))})


def train(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample: int = SAMPLE) -> boosting.Trees:
    """Fit the trees on documents with a 0/1 label.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``. ``learn`` filters the labels,
    and at most ``sample`` of them are used.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    if learn is not None:
        known = known.where(learn)
    known = known.select("doc_id", F.col("label").cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    # At most ``sample`` rows of two numbers, so the broadcast has a fixed bound.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
    got = rows.mapInArrow(_statistics_rows, "label int, x array<double>").toArrow()
    if not got.num_rows:
        return boosting.fit(np.zeros((0, 1)), np.zeros(0))
    x = np.array(got["x"].combine_chunks().flatten()).reshape(got.num_rows, -1)
    y = np.array(got["label"], float)
    order = np.lexsort((*x.T, y))
    return boosting.fit(x[order], y[order])


def scorer(model: boosting.Trees) -> Callable[[pa.Array], np.ndarray]:
    """A function from a text column to scores, for use inside tasks."""

    def score(texts: pa.Array) -> np.ndarray:
        parts = [model.score(statistics(texts[a:b])) for a, b in slices(texts)]
        return np.concatenate(parts) if parts else np.zeros(0)

    return score


def score_documents(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``."""
    score = scorer(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": score(batch["text"])})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(rows, "doc_id long, score double")


def keep_good(docs: DataFrame, model: boosting.Trees, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    score = scorer(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(batch["text"]) >= least))

    return docs.mapInArrow(rows, docs.schema)
