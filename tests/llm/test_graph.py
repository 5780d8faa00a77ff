"""Connected components against a plain-Python reading."""

import numpy as np

from groundshift.llm.graph import components


def _expected(links):
    component = {x: x for link in links for x in link}
    for _ in component:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return component


def _found(spark, links):
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_smaller_nodes_meet_in_a_larger_one(spark):
    assert _found(spark, [(1, 3), (2, 3)]) == {1: 1, 2: 1, 3: 1}


def test_graphs_with_shuffled_ids(spark):
    random = np.random.default_rng(3)
    ids = random.permutation(400)
    path = [(int(ids[k]), int(ids[k + 1])) for k in range(60)]
    pairs = [(int(ids[100 + a]), int(ids[100 + b])) for a, b in random.integers(0, 300, (170, 2)) if a != b]
    links = [*path, *pairs]
    assert _found(spark, links) == _expected(links)
    assert _found(spark, [(2, 1), (1, 2), (1, 1)]) == {1: 1, 2: 1} and _found(spark, []) == {}
