"""The trie of openings against a plain walk over all conversations, and list ranking on shuffled lists."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from groundshift.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string, position string"
NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def walked(conversations: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    out = set()
    for top, convs in members.items():
        below = [k for k in members if k[: len(top)] == top]
        children = [k for k in below if len(k) == len(top) + 1]
        leaves = [k for k in below if not any(o[: len(k)] == k and len(o) > len(k) for o in below)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == top)
        parent = min(members[top[:-1]]) if top else None
        out.add((min(convs), len(top), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [prefixes.BLOCK, 3])
def test_nodes_equal_a_plain_walk(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK", block)
    monkeypatch.setattr(prefixes, "ID_BLOCK", block)
    random = np.random.default_rng(5)
    said = [("user", "é"), ("user", ""), ("", "user"), ("assistant", "two words")]  # made-up turns
    made = {int(c): tuple(said[k] for k in random.integers(0, 4, random.integers(0, 5))) for c in random.choice(5000, 150, False)}
    made |= {9001: (said[0],) * 40, 9002: (said[0],) * 41, 9003: (said[0],) * 40}
    rows = [(c, t, role or None, text or None, "x", "y") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    # An unnumbered turn comes first, and a row without a conversation is left out.
    rows = [(c, None if t == 0 else t, *rest) for c, t, *rest in rows] + [(None, 1, "user", "é", "x", "y")]
    found = prefixes.shared_openings(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in made], "conv_id long"))
    assert found.columns == NAMES
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == walked(made)


def test_ranks_of_a_shuffled_list(spark):
    order = np.random.default_rng(6).permutation(3000).tolist()
    arcs = spark.createDataFrame(list(zip(order, [*order[1:], None], strict=True)), "arc long, next long").repartition(5)
    got = {r["arc"]: r["position"] for r in prefixes.rank(arcs, few=50).collect()}
    assert got == {arc: i for i, arc in enumerate(order)}


def test_no_conversations(spark):
    assert prefixes.shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0
