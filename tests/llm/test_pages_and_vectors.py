"""Archives read back byte for byte, and neighbour search against brute force."""

import hashlib
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from groundshift.llm import neighbours, warc


def test_archives_hold_every_page(spark, tmp_path):
    # Made-up pages: equal payloads above and below the size limit, odd addresses, nulls and a repeated row.
    long = "<p>é</p>" * 40
    rows = [(5, "http://b.example/x?a=1", long), (3, "http://www.b.example/y", long), (9, None, long), (1, "http://a.example/", "short"), (2, "http://a.example/", "short")]
    rows += [(4, "not a url\r\nWARC-Type: x", None), (6, "http://[bad", ""), (3, "http://www.b.example/y", long), (None, "http://b.example/", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    directory = warc.index(warc.write(pages, folder), folder, lines=2)
    got = sorted(map(str, (tuple(r) for r in warc.read_all(directory, folder).collect())))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        refers = 3 if html == long and page_id is not None and page_id > 3 else None
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if refers else "response", refers))
    assert got == sorted(map(str, expected))
    entries = sorted((r.asDict() for r in directory.collect()), key=lambda e: e["url_key"])
    found = warc.look_up(folder, entries, "http://a.example/")
    assert len(found) == 2 and all(body == b"short" for _, _, body in found)
    assert warc.look_up(folder, entries, "http://missing.example/") == []
    assert warc.archive(pages.limit(0)).count() == 0


def test_captures_are_told_apart_by_port_and_case(spark, tmp_path):
    urls = ["http://a.example/x", "http://a.example:8080/x", "http://a.example/X", "https://www.a.example:443/x", "http://a.example:port/x", None]
    pages = spark.createDataFrame([(i, url, f"page {i}") for i, url in enumerate(urls)], "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    entries = sorted((r.asDict() for r in warc.index(warc.write(pages, folder), folder).collect()), key=lambda e: e["url_key"])
    bodies = {url: sorted(body for _, _, body in warc.look_up(folder, entries, url)) for url in urls[:5]}
    assert bodies == {urls[0]: [b"page 0", b"page 3"], urls[1]: [b"page 1"], urls[2]: [b"page 2"], urls[3]: [b"page 0", b"page 3"], urls[4]: [b"page 4"]}


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(5)
    x = random.normal(size=(1500, 16)) * random.uniform(0.5, 2, (1500, 1))
    x[1000:1100] = x[7]  # one vector many times over
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0] * 3), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    x = x.astype(np.float32).astype(float)
    got = {}
    whole = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    in_blocks = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, block=60).orderBy("query_id", "rank").collect()
    assert [r[:3] for r in whole] == [r[:3] for r in in_blocks]
    for r in whole:
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20)) and all(len(v) == 20 for v in got.values())
    hits = 0
    for i, found in got.items():
        score = np.array([float(np.dot(x[i], y)) for y in x])
        score[i] = -np.inf
        best = np.lexsort((np.arange(len(x)), -score.round(9)))[:20]
        hits += len(set(best.tolist()) & {v for v, _ in found})
        assert np.allclose([s for _, s in found], [score[v] for v, _ in found])
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert len(neighbours.nearest(vectors.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).collect()) == 2


def test_neighbours_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST", 5)  # 1,201 lists
    x = np.random.default_rng(6).normal(size=(6000, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).collect()}
    score = x[::20] @ x.T
    score[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = {(20 * i, int(v)) for i, line in enumerate(score) for v in np.argsort(-line)[:20]}
    assert len(got & best) >= 0.98 * len(best), len(got & best) / len(best)


def test_memory_of_a_list_search_is_bounded():
    random = np.random.default_rng(7)
    centres = np.column_stack((random.normal(size=(8000, 64)), np.zeros(8000)))
    model = neighbours.Centroids(centres, random.integers(0, 8000, (8000, 20)), np.arange(16), 12.0)
    tracemalloc.start()
    row, lists = model.read(centres[:1000, :64], 12)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(row)) == 1000 and len(set(zip(row.tolist(), lists.tolist(), strict=True))) == len(row)
    assert peak < 300e6, peak


def test_a_long_list_is_spread_over_shards():
    first, last = neighbours.shards(np.array([30, 40, 950, 20, 70]), 100)
    assert (first[:2] == last[:2]).all() and last[2] - first[2] >= 9 and (first[3:] == last[3:]).all()
