"""Groups of spelling variants: words of a corpus that differ by one code point.

Two words differ by one edit at one place, so they share what comes before that place and what comes after it. Words are
dealt into lists by such shared ends: each half of a word is kept in turn while the edit is looked for in the other half.
Lists that are still long are halved again, down to a single place, where the alphabet bounds them. Every pair meets in
exactly one list, and no pairs are emitted.

A list is sorted by what lies between the shared ends. Neighbours in the sorted list share prefixes, and a prefix stands
for a range of the list. One banded row of the edit matrix (the diagonals -1, 0 and 1) is computed for each word searched
and each prefix, and reused by all words of the range. A range is skipped as soon as every cell of its row exceeds one edit.

Words are maximal runs of Latin letters, with A-Z in lower case. Null texts have no words. Repeated rows count as often as
they occur, and ids play no part. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.llm.words import slices
from groundshift.session import checkpointed

LEAST_LENGTH = 5
LEAST_COUNT = 3
WORD = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it hands the counts on.
KEPT_WORDS = 300_000
#: Longest list that one task sorts and searches; a longer one is halved.
LONGEST_LIST = 20_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for a, b in slices(batch["text"]):
            for text in pc.fill_null(batch["text"][a:b], "").cast(pa.binary()).to_pylist():
                counts.update(WORD.findall(text.lower().decode()))  # bytes: only A-Z change
            if len(counts) > KEPT_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all words of at least ``LEAST_LENGTH`` letters and ``LEAST_COUNT`` occurrences."""
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_words, "word string, n long")
    counted = counted.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= LEAST_COUNT)


def _halved(rows: DataFrame) -> DataFrame:
    """Each word in two lists: one for an edit in the first half of the places ``lo`` to ``hi``, one for the second half.

    ``list`` stands for the shared ends, ``middle`` is what lies between them. Places count in the shorter word of a pair.
    """
    half = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
    halves = F.array(F.struct(F.col("lo").alias("lo"), half.alias("hi")), F.struct(half.alias("lo"), F.col("hi").alias("hi")))
    rows = rows.select("word", "n", "short", F.explode(halves).alias("half")).select("word", "n", "short", "half.lo", "half.hi")
    size = F.length("word") - F.col("short") + F.col("hi") - F.col("lo")
    before, middle = F.substring("word", F.lit(1), F.col("lo")), F.substring("word", F.col("lo") + 1, size)
    after = F.substring("word", F.col("lo") + size + 1, F.length("word"))
    return rows.withColumn("middle", middle).withColumn("list", F.xxhash64("short", "lo", "hi", before, after))


def lists(words: DataFrame, longest: int = LONGEST_LIST) -> DataFrame:
    """Every word in all lists where it can meet a variant. ``short`` is the length of the shorter word of a pair."""
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1))
    rows = words.select("word", "n", lengths.alias("short")).where("short > 0")
    rows, found = rows.select("*", F.lit(0).alias("lo"), F.col("short").alias("hi")), None
    while True:
        rows = _halved(rows)
        sizes = rows.groupBy("list").agg(F.count("*").alias("members"), F.min(F.length("word") - F.col("short")).alias("longer"))
        shared = checkpointed(rows.join(sizes.where("members > 1 and longer = 0").drop("longer"), "list"), "spelling_lists")
        done = (F.col("members") <= longest) | (F.col("hi") - F.col("lo") <= 1)
        some = shared.where(done).drop("members")
        found = some if found is None else found.unionByName(some)
        rows = shared.where(~done).select("word", "n", "short", "lo", "hi")
        if rows.isEmpty():
            return found


def _whole_lists(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Rows that come sorted by list, in larger batches that never cut a list."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            whole = pa.concat_batches(held)
            lists = whole["list"].to_numpy()
            cut = int(np.searchsorted(lists, lists[-1]))
            if cut:
                yield whole[:cut]
            held = [whole[cut:]]
    if held:
        yield pa.concat_batches(held)


class SortedLists:
    """Sorted lists end to end. ``lcp[i]`` is how many code points middle ``i`` shares with the one before in its list."""

    def __init__(self, rows: pa.RecordBatch):
        self.list, self.width = rows["list"].to_numpy(), (rows["hi"].to_numpy() - rows["lo"].to_numpy()).astype(np.int64)
        self.last = rows["hi"].to_numpy() == rows["short"].to_numpy()
        self.length = pc.utf8_length(rows["middle"]).to_numpy().astype(np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.codes = np.frombuffer("".join([*rows["middle"].to_pylist(), "\0"]).encode("utf-32-le"), "<u4")
        self.lcp = np.zeros(len(self.list), np.int64)
        alive, depth = np.flatnonzero(self.list[1:] == self.list[:-1]) + 1, 0
        while len(alive):
            alive = alive[(self.length[alive] > depth) & (self.length[alive - 1] > depth)]
            alive = alive[self.codes[self.begin[alive] + depth] == self.codes[self.begin[alive - 1] + depth]]
            depth += 1
            self.lcp[alive] = depth


def next_rows(above: np.ndarray, same: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """The three middle cells of the next row of edit matrices; 2 stands for anything beyond one edit.

    ``same`` tells whether the code points that each cell compares are equal, ``inside`` whether the cell exists.
    """
    row = above + ~same
    row[:, :2] = np.minimum(row[:, :2], above[:, 1:] + 1)
    row[:, 1] = np.minimum(row[:, 1], row[:, 0] + 1)
    row[:, 2] = np.minimum(row[:, 2], row[:, 1] + 1)
    return np.where(inside, np.minimum(row, 2), 2).astype(np.int8)


def variants(words: SortedLists, searched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the searched words and of their variants, for every pair that meets in this list and in no other."""
    firsts = np.flatnonzero(np.r_[True, words.list[1:] != words.list[:-1]])
    of_list = np.searchsorted(firsts, searched, "right") - 1
    query, start, stop = searched, firsts[of_list], np.append(firsts[1:], len(words.list))[of_list]
    row = np.tile(np.array([2, 0, 1], np.int8), (len(query), 1))
    found, depth = [np.zeros((2, 0), np.int64)], 0
    while len(query):
        # A word that is equal up to the end of the searched places meets its variant in the list of the places after them.
        alive = (row[:, 1] > 0) | (depth < words.width[query]) | words.last[query]
        query, start, stop, row = query[alive], start[alive], stop[alive], row[alive]
        # The first word of a range may end here. It is a variant if the whole searched word is one edit away.
        ends = words.length[start] == depth
        rest = words.length[query] - depth
        hits = np.flatnonzero(ends & (np.abs(rest) <= 1))
        hits = hits[row[hits, rest[hits] + 1] == 1]
        found.append(np.stack((query[hits], start[hits])))
        start = start + ends
        alive = start < stop
        query, start, stop, row = query[alive], start[alive], stop[alive], row[alive]
        # Cut each range where the next code point changes: there, neighbours share no more than ``depth``.
        cuts = np.append(np.flatnonzero(words.lcp <= depth), len(words.lcp))
        first = np.searchsorted(cuts, start, "right")
        parts = np.searchsorted(cuts, stop) - first + 1
        of = np.repeat(np.arange(len(query)), parts)
        nth = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        start, stop = np.where(nth == first[of], start[of], cuts[nth - 1]), np.minimum(cuts[np.minimum(nth, len(cuts) - 1)], stop[of])
        query, compared = query[of], depth + np.arange(-1, 2)
        inside = compared < words.length[query][:, None]
        other = words.codes[np.where(inside & (compared >= 0), words.begin[query][:, None] + compared, -1)]
        row = next_rows(row[of], other == words.codes[words.begin[start] + depth][:, None], inside)
        depth += 1
        alive = row.min(1) <= 1
        query, start, stop, row = query[alive], start[alive], stop[alive], row[alive]
    a, b = np.concatenate(found, 1)
    longer = words.length > words.width
    pairs = ~(longer[a] & longer[b])  # two longer words meet in the lists of their own length
    return a[pairs], b[pairs]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _whole_lists(batches):
        words, n = SortedLists(batch), batch["n"].to_numpy()
        rank = pc.rank(batch["word"], tiebreaker="dense").to_numpy()
        for searched in np.array_split(np.arange(len(n)), len(n) // 5_000 + 1):
            a, b = variants(words, searched)
            order = np.lexsort((rank[b], -n[b], a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]][: len(a)])
            near = np.diff(np.append(first, len(a)))
            yield pa.record_batch({"word": batch["word"].take(pa.array(a[first])), "n_near": near, "best_n": n[b[first]], "best": batch["word"].take(pa.array(b[first]))})


def nearest_variants(words: DataFrame, longest: int = LONGEST_LIST) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (the most frequent variant and its ``n``) for each word that has a variant."""
    rows = lists(words, longest).select("list", "word", "middle", "n", "short", "lo", "hi")
    rows = rows.repartition("list").sortWithinPartitions("list", "middle")
    found = rows.mapInArrow(_search, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.word").alias("best"), (-F.col("best.less")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that its forms lead to. Every pass doubles how far a word has gone."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = checkpointed(roots.join(further, "root", "left"), "roots")
        roots = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if ahead.where("next is not null").isEmpty():
            return roots


def group_variants(words: DataFrame, longest: int = LONGEST_LIST) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each row of ``words`` (distinct ``word`` and its ``n``).

    A word's form is its most frequent variant (ties: the first in code-point order), if that is at least twice as frequent.
    Forms get ever more frequent, so they lead to a root after few steps.
    """
    words = checkpointed(words.select("word", "n"), "vocabulary")
    found = words.join(nearest_variants(words, longest), "word", "left")
    is_form = F.col("best_n") >= 2 * F.col("n")
    columns = [F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n")]
    found = checkpointed(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *columns), "forms")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
