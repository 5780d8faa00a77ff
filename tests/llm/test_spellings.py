"""Spelling variants against a comparison of every two words."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from groundshift.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def grouped(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, some in near.items():
        best = min(some, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


#: Made-up words: repeated letters, where one edit fits several places, and a long chain of forms.
WORDS = ["".join(x) for k in (1, 2, 3, 4) for x in itertools.product("abé", repeat=k)] + ["aaaaaaa", "aaaaaa", "aaaaab", "baaaaa", "a" * 3000, "a" * 2999 + "b", "𝔘nder", "under"]


@pytest.mark.parametrize("longest", [spellings.LONGEST_LIST, 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, longest):
    counts = {w: 2 ** (i % 9) + i % 3 for i, w in enumerate(WORDS)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spellings.group_variants(words, longest).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == grouped(counts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=7), min_size=2, max_size=40, unique=True))
def test_a_sorted_list_gives_every_pair_once(words):
    words = sorted(words)
    for short in {len(w) for w in words}:
        some = [w for w in words if len(w) in (short, short + 1)]
        n = len(some)
        rows = {"list": [1] * n, "middle": some, "lo": [0] * n, "hi": [short] * n, "short": [short] * n}
        held = spellings.SortedLists(pa.record_batch(rows))
        a, b = spellings.variants(held, held.list.cumsum() - 1)
        want = [(x, y) for x in some for y in some if one_edit(x, y) and min(len(x), len(y)) == short]
        assert sorted((some[i], some[j]) for i, j in zip(a, b, strict=True)) == sorted(want)


def test_vocabulary_counts_whole_runs_of_letters(spark):
    rows = [(1, "Étude étude ÉTUDE letters LETTERS'letters x1letters"), (1, None), (None, "letters four"), (2, "")]
    rows += [(3, "étude " * 3 + "short " * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as word")
    # Only A-Z change case: capital É starts a word of its own, in "Étude" and "ÉTUDE".
    assert {tuple(r) for r in spellings.vocabulary(docs).collect()} == {("letters", 5), ("étude", 4)}
    assert spellings.group_variants(spellings.vocabulary(docs.limit(0))).count() == 0
