"""Language identification with one interpolated Kneser-Ney character model per language.

Texts are read as lower-case letters with every run of other characters as one space. Spark counts the character
4-grams of all learned documents, and the models hold every one of them. Their number follows the languages' spelling,
and soon grows much more slowly than the documents. The models of all languages share sorted arrays of gram hashes with a column of log probabilities per language. The language with the lowest
cross-entropy per character wins. An answer is marked as not accepted when its cross-entropy lies above nearly all
learned documents of that language.

A text that is null or has no letter gets the language ``und``, score 0 and no cross-entropy. Without anything to
learn from, every text gets ``und``. Rows with null or repeated ids are answered row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.llm.words import mix, slices, utf8

ORDER = 4
UNKNOWN = "und"
_DISCOUNT = 0.75
_BITS = np.uint64(16)


def _letter_codes() -> np.ndarray:
    """A 16-bit code for each character: its lower-case letter, or 0 for anything else."""
    codes = np.zeros(0x110000, np.uint64)
    for c in range(0x33480):
        char = chr(c)
        if char.isalpha():
            codes[c] = (ord(char.lower()[0]) % 65521) or 1
    return codes


_CODES: list[np.ndarray] = []


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts end to end, each text closed by a space, and where each text starts."""
    if not _CODES:
        _CODES.append(_letter_codes())
    data, at = utf8(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    heads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
    at = heads[at]
    codes = _CODES[0][points]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0  # the first character after a letter stays, as the space
    starts = at[(at > 0) & (at < len(codes))]
    keep[starts] = codes[starts] > 0
    kept = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return codes[keep], kept[at]


def grams(codes: np.ndarray, at: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at each character, packed into 64 bits, and the text it belongs to.

    The characters before a text's first one count as spaces.
    """
    of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.arange(len(codes)) - at[:-1][of] if len(codes) else np.zeros(0, np.int64)
    packed = codes.copy()
    for j in range(1, order):
        before = np.zeros(len(codes), np.uint64)
        before[j:] = codes[:-j] if len(codes) > j else before[j:]
        before[place < j] = 0
        packed |= before << np.uint64(16 * j)
    return packed, of


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def rows() -> pa.RecordBatch:
        langs = np.repeat(list(held), [len(k) for k, _ in held.values()])
        keys, counts = (np.concatenate(x) for x in zip(*held.values(), strict=True))
        return pa.record_batch({"lang": pa.array(langs, pa.string()), "gram": keys.view(np.int64), "n": counts})

    for batch in batches:
        for a, b in slices(batch["text"], 4 << 20):
            codes, at = letters(batch["text"][a:b])
            packed, of = grams(codes, at)
            names = batch["lang"][a:b].dictionary_encode()
            lang_of = names.indices.to_numpy(zero_copy_only=False)[of]
            for k, lang in enumerate(names.dictionary.to_pylist()):
                keys, counts = np.unique(packed[lang_of == k], return_counts=True)
                if lang in held:
                    keys, where = np.unique(np.concatenate((held[lang][0], keys)), return_inverse=True)
                    counts = np.bincount(where, np.concatenate((held[lang][1], counts))).astype(np.int64)
                held[lang] = keys, counts
            if sum(len(k) for k, _ in held.values()) > 2_000_000:
                yield rows()
                held.clear()
    if held:
        yield rows()


@dataclass
class Models:
    """``tables[n]`` and ``backoff[n]`` hold sorted hashes of n-grams and of their contexts, with a column of log
    probabilities or log weights for each language."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    backoff: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    @staticmethod
    def find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
        return at, table[0][at] == keys

    def log_probability(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of the last character of each gram given the ones before, for each language."""
        at, found = self.find(self.tables[order], mix(packed))
        out = self.tables[order][1][at]
        missing = np.flatnonzero(~found)
        if len(missing):
            rest = packed[missing]
            if order == 1:
                out[missing] = -np.log(65536)
            else:
                at, found = self.find(self.backoff[order], mix(rest >> _BITS))
                weight = np.where(found[:, None], self.backoff[order][1][at], 0)
                out[missing] = weight + self.log_probability(rest & _low(order - 1), order - 1)
        return out

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text in each language, and which texts have a letter."""
        codes, at = letters(texts)
        packed, _ = grams(codes, at)
        some = np.diff(at) > 0
        out = np.full((len(at) - 1, len(self.languages)), np.inf)
        if len(codes):
            sums = np.add.reduceat(self.log_probability(packed), at[:-1][some], dtype=np.float64)
            out[some] = -sums / np.diff(at)[some, None]
        return out, some


def _low(order: int) -> np.uint64:
    return np.uint64((1 << 16 * order) - 1)


def build(languages: list[str], lang: np.ndarray, gram: np.ndarray, count: np.ndarray) -> Models:
    """Interpolated Kneser-Ney models from gram counts; lower orders count the distinct grams that end in theirs."""
    model = Models(languages)
    counts = {ORDER: (lang, gram, count.astype(float))}
    for order in range(ORDER - 1, 0, -1):
        of, key, _ = counts[order + 1]
        pairs, n = np.unique(np.stack((of.astype(np.uint64), key & _low(order))), axis=1, return_counts=True)
        counts[order] = pairs[0].astype(int), pairs[1], n.astype(float)
    for order in range(1, ORDER + 1):
        of, key, n = counts[order]
        keys, contexts = np.unique(key), np.unique(key >> _BITS) if order > 1 else np.zeros(1, np.uint64)
        context_of = np.searchsorted(contexts, key >> _BITS) if order > 1 else np.zeros(len(key), int)
        shape = (len(contexts), len(languages))
        cell = context_of * shape[1] + of
        total = np.bincount(cell, n, shape[0] * shape[1]).reshape(shape)
        kinds = np.bincount(cell, minlength=shape[0] * shape[1]).reshape(shape)
        weight = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1)
        seen = np.zeros((len(keys), shape[1]))
        seen[np.searchsorted(keys, key), of] = n - _DISCOUNT
        where = np.searchsorted(contexts, keys >> _BITS) if order > 1 else np.zeros(len(keys), int)
        lower = np.exp(model.log_probability(keys & _low(order - 1), order - 1)) if order > 1 else 1 / 65536
        p = seen / np.maximum(total[where], 1) + weight[where] * lower
        by_hash, by_context = np.argsort(mix(keys)), np.argsort(mix(contexts))
        model.tables[order] = mix(keys)[by_hash], np.log(p)[by_hash].astype(np.float32)
        model.backoff[order] = mix(contexts)[by_context], np.log(weight)[by_context].astype(np.float32)
    return model


def train(docs: DataFrame, learn: Column | None = None) -> Models:
    """Models of every non-null ``lang`` from the whole ``text`` of all rows that ``learn`` keeps."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if learn is not None:
        known = known.where(learn)
    counted = (
        known.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    got = counted.toArrow()  # three numbers for each distinct gram of a language
    if not got.num_rows:
        return Models([])
    names = got["lang"].combine_chunks().dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    of = np.array([languages.index(lang) for lang in names.dictionary.to_pylist()])[names.indices.to_numpy()]
    gram, n = got["gram"].to_numpy().view(np.uint64), got["n"].to_numpy()
    order = np.lexsort((gram, of))
    return build(languages, of[order], gram[order], n[order])


def identify(docs: DataFrame, model: Models) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``cross_entropy`` for every row.

    The score is the share of the best language after ten characters of the text's mean likelihood.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the distinct grams of the learned documents

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for a, b in slices(batch["text"]):
                if model.languages:
                    entropy, some = model.cross_entropy(batch["text"][a:b])
                    best = np.where(some, entropy.argmin(1), len(names) - 1)
                    least = entropy.min(1)
                    gap = np.where(some[:, None], np.exp(-10 * (entropy - np.where(some, least, 0)[:, None])), 0)
                    score = np.where(some, 1 / np.maximum(gap.sum(1), 1), 0)
                else:
                    best, score, least = np.zeros(b - a, int), np.zeros(b - a), np.full(b - a, np.inf)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][a:b],
                        "lang_pred": pa.array(names[best], pa.string()),
                        "score": score,
                        "cross_entropy": pa.array(least, mask=np.isinf(least)),
                    }
                )

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return text.mapInArrow(rows, "doc_id long, lang_pred string, score double, cross_entropy double")


def accept(found: DataFrame, learned: Column, share: float = 0.995) -> DataFrame:
    """Add ``accepted``: the cross-entropy is within that of ``share`` of the learned documents of the language."""
    limits = found.where(learned).groupBy("lang_pred").agg(F.percentile_approx("cross_entropy", share, 10_000).alias("limit"))
    # One row for each language of the model.
    limits = limits.withColumnRenamed("lang_pred", "of_lang")
    return (
        found.join(F.broadcast(limits), F.col("lang_pred") == F.col("of_lang"), "left")
        .withColumn("accepted", F.coalesce(F.col("cross_entropy") <= F.col("limit"), F.lit(False)))
        .drop("of_lang", "limit")
    )
