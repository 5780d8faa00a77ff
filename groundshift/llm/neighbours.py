"""Nearest neighbours by inner product, over balanced posting lists.

The largest inner product becomes the smallest distance once every vector gets one more coordinate that brings it to
the largest norm. A bounded ``sample`` is clustered into centroids, with a penalty on full clusters. Every vector goes
to its nearest list, and near a boundary to further ones. A query reads the lists whose centroid is not much further
than the nearest. How many that may be is measured: some queries are compared with all vectors, and the number grows
until the lists read hold ``RECALL`` of their true neighbours. Lists are found by a search over a graph of the
centroids, held in memory.

Neighbouring lists are packed into shards of bounded size by their counted lengths, and a list that outgrows a shard is
spread over several. A vector or query goes to each shard once, with the lists that it has there.

Equal vectors are stored once with their smallest ids; a query needs no more than ``k + 1`` of them. Vectors that are
null, zero, of another length than most, or hold a null or non-finite component take no part, nor do null ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundshift.llm.words import mix
from groundshift.session import checkpointed

SAMPLE = 20_000
LIST = 100
MOST_LISTS = 16_384
#: Vectors in a shard, and queries that are compared with it at a time.
BLOCK = 50_000
#: Numbers in the largest array of one step, which bounds a task's memory.
WORK = 4_000_000
#: Most lists that a vector is stored in and a query reads, and how much further than the nearest they may be. The
#: nearest lists up to the last number are used whatever their distance. For queries, both numbers are the least ones.
COPIES, COPY_RATIO, COPY_LEAST = 4, 1.1, 1
PROBES, PROBE_RATIO, PROBE_LEAST = 64, 1.6, 24
#: Share of the true neighbours that the lists read must hold, and the number of queries it is measured on.
RECALL, MEASURED = 0.99, 256


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(-1)[:, None] - 2 * x @ y.T + (y**2).sum(-1), 0)


@dataclass
class Centroids:
    """Cluster centres, the nearest neighbours of each, and where searches begin."""

    centres: np.ndarray
    edges: np.ndarray
    entries: np.ndarray
    norm: float

    def lifted(self, x: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.norm**2 - (x**2).sum(1), 0))
        return np.column_stack((x, rest))

    def _reads_all(self, most: int) -> bool:
        """Whether a walk to ``most`` centroids would cost more than comparing with all."""
        return 32 * most >= len(self.centres)

    @staticmethod
    def _step(beam: int) -> int:
        return max(4, beam // 32)

    def search(self, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` nearest centroids that a walk over the graph finds for each row, nearest first, with distances."""
        if self._reads_all(most):
            far = _squares(x, self.centres)
            found = np.argsort(far, 1, kind="stable")[:, :most]
            return found, np.take_along_axis(far, found, 1)
        beam = max(2 * most, 16)
        rows = np.arange(len(x))[:, None]
        found = np.tile(self.entries, (len(x), 1))
        far = _squares(x, self.centres[self.entries])
        seen = np.zeros((len(x), len(self.centres)), bool)
        seen[rows, found] = True
        done = np.zeros_like(seen)
        while True:
            order = np.argsort(far, 1, kind="stable")[:, :beam]
            found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
            waiting = np.isfinite(far) & ~done[rows, found]
            if not waiting.any():
                break
            step = np.argsort(~waiting, 1, kind="stable")[:, : self._step(beam)]  # go on from the nearest not yet visited
            at = np.take_along_axis(found, step, 1)
            go = np.take_along_axis(waiting, step, 1)
            done[rows, at] |= go
            new = self.edges[at].reshape(len(x), -1)
            fresh = ~seen[rows, new] & np.repeat(go, self.edges.shape[1], 1)
            # A centroid reached from two sides at once counts once.
            order = np.argsort(new, 1, kind="stable")
            new, fresh = np.take_along_axis(new, order, 1), np.take_along_axis(fresh, order, 1)
            fresh[:, 1:] &= ~((new[:, 1:] == new[:, :-1]) & fresh[:, :-1])
            where = np.nonzero(fresh)
            seen[where[0], new[where]] = True
            distance = np.full(new.shape, np.inf)
            distance[where] = ((x[where[0]] - self.centres[new[where]]) ** 2).sum(1)
            found, far = np.concatenate((found, new), 1), np.concatenate((far, distance), 1)
        return found[:, :most], far[:, :most]

    def stored(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``x`` and the lists that these vectors are stored in."""
        return self._near(self.lifted(x, False), COPIES, COPY_RATIO, COPY_LEAST)

    def read(self, x: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``x`` and the lists that these queries read, with ``times`` the least numbers of lists."""
        return self._near(self.lifted(x, True), times * PROBES, PROBE_RATIO, times * PROBE_LEAST)

    def _near(self, x: np.ndarray, most: int, ratio: float, least: int) -> tuple[np.ndarray, np.ndarray]:
        wide = len(self.centres)
        if not self._reads_all(most):
            wide = max(wide, self._step(2 * most) * self.edges.shape[1] * x.shape[1])
        rows, out = max(1, WORK // wide), [np.zeros((2, 0), np.int64)]
        for a in range(0, len(x), rows):
            lists, far = self.search(x[a : a + rows], most)
            row, place = np.nonzero(np.isfinite(far) & ((far <= ratio**2 * far[:, :1]) | (np.arange(far.shape[1]) < least)))
            out.append(np.stack((a + row, lists[row, place])))
        row, lists = np.concatenate(out, 1)
        return row, lists


def cluster(x: np.ndarray, lists: int, norm: float, rounds: int = 8, links: int = 16) -> Centroids:
    """Centroids of the sample ``x``; full clusters push vectors away, so lists come out of similar size."""
    model = Centroids(np.zeros((0, 0)), np.zeros((0, 0), int), np.zeros(0, int), norm)
    x = model.lifted(x, False)
    random = np.random.default_rng(0)
    centres = x[random.choice(len(x), min(lists, len(x)), replace=False)]
    push = np.zeros(len(centres))
    for _ in range(rounds):
        of = np.concatenate([(_squares(part, centres) + push).argmin(1) for part in np.array_split(x, len(x) * len(centres) // WORK + 1)])
        sizes = np.bincount(of, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, of, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        push += 0.05 * x.var(0).sum() * (sizes / sizes.mean() - 1).clip(-1, 2)
    near = np.concatenate([np.argsort(_squares(part, centres), 1)[:, : links + 1] for part in np.array_split(centres, len(centres) ** 2 // WORK + 1)])
    far = random.integers(0, len(centres), (len(centres), 4))  # a few long links keep the graph in one piece
    entries = random.choice(len(centres), min(16, len(centres)), replace=False)
    return Centroids(centres, np.concatenate((near, far), 1), entries, norm)


def _usable(vector: Column, size: int) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & whole & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _true_lists(rows: DataFrame, ids: np.ndarray, asked: np.ndarray, k: int, model) -> list:
    """``asked`` (row number) and ``lists`` of the ``k`` true neighbours of each measured query, from all ``rows``."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, near = np.full((len(asked), k), -np.inf), np.zeros((len(asked), k, asked.shape[1]))
        for batch in batches:
            for a in range(0, batch.num_rows, 5000):
                part = batch[a : a + 5000]
                x = _matrix(part["embedding"], part.num_rows)
                new = np.where(ids[:, None] == part["vec_id"].to_numpy(), -np.inf, asked @ x.T)
                every = np.concatenate((score, new), 1)
                top = np.argpartition(-every, k - 1, 1)[:, :k]
                score = np.take_along_axis(every, top, 1)
                kept = np.take_along_axis(near, np.minimum(top, k - 1)[:, :, None], 1)
                near = np.where((top < k)[:, :, None], kept, x[np.maximum(top - k, 0)])
        row, place = np.nonzero(score > -np.inf)
        if len(row):
            of, lists = model.value.stored(near[row, place])
            lists = np.split(lists, np.flatnonzero(np.diff(of)) + 1)
            yield pa.record_batch({"asked": row, "score": score[row, place], "lists": pa.array(lists, pa.list_(pa.int64()))})

    found = rows.select("vec_id", "embedding").mapInArrow(best, "asked long, score double, lists array<long>")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("asked", "lists").collect()  # at most ``MEASURED * k`` rows


def _times(rows: DataFrame, k: int, model) -> int:
    """How many times the least numbers of lists queries must read to find ``RECALL`` of their true neighbours."""
    lists = len(model.value.centres)
    if lists <= PROBE_LEAST:
        return 1
    some = rows.where("asks").select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED).toArrow()
    if not some.num_rows:
        return 1
    asked, times = _matrix(some["embedding"], some.num_rows), 1
    true = _true_lists(rows, some["vec_id"].to_numpy(), asked, k, model)
    while times * PROBE_LEAST < lists:
        read = np.zeros((len(asked), lists), bool)
        read[model.value.read(asked, times)] = True
        if sum(read[r.asked, r.lists].any() for r in true) >= RECALL * len(true):
            break
        times *= 2
    return times


def shards(sizes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last shard of each list: short ones share a shard, and longer ones than ``block`` get several."""
    ends = np.cumsum(sizes)
    first = (ends - sizes) // block
    return first, np.where(sizes > block, (ends - 1) // block, first)


def _by_shard(batch: pa.RecordBatch, key: str, row: np.ndarray, lists: np.ndarray, shard: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each row of ``batch`` and shard that it goes to, with its lists there."""
    order = np.lexsort((lists, shard, row))
    row, lists, shard = row[order], lists[order], shard[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (shard[1:] != shard[:-1])][: len(row)])
    ends = np.append(new, len(row)).astype(np.int32)
    for a in range(0, len(new), 10_000):
        some = new[a : a + 10_000]
        take = pa.array(row[some])
        there = pa.ListArray.from_arrays(ends[a : a + len(some) + 1], lists)
        yield pa.record_batch({"shard": shard[some], key: batch[key].take(take), "embedding": batch["embedding"].take(take), "lists": there})


def _members(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """List numbers in order, and the row that each stands in."""
    column = column.combine_chunks()
    lists, row = column.flatten().to_numpy(), np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    order = np.argsort(lists, kind="stable")
    return lists[order], row[order]


def _compare(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` best ids of a shard for each query, from the lists that it reads there."""
    if not (left.num_rows and right.num_rows):
        return pa.table({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
    asks, x, y = left["vec_id"].to_numpy(), _matrix(left["embedding"], left.num_rows), _matrix(right["embedding"], right.num_rows)
    ids = right["ids"].combine_chunks()
    flat, starts = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
    (of_query, query), (of_vector, vector) = _members(left["lists"]), _members(right["lists"])
    keep = k + 1  # one of the vectors may be the query's own
    least = np.full(len(x), -np.inf)
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def best() -> None:
        """Cut what is held to the ``keep`` best vectors of each query."""
        q, v, score = (np.concatenate(c) for c in zip(*held, strict=True))
        once = np.unique(q * len(y) + v, return_index=True)[1]  # a vector may be in several of the lists
        q, v, score = q[once], v[once], score[once]
        order = np.lexsort((flat[starts[v]], -score, q))
        q, v, score = q[order], v[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        full = place == keep - 1
        least[q[full]] = score[full]
        held[:] = [(q[place < keep], v[place < keep], score[place < keep])]

    waiting = 0
    for number in np.unique(of_vector):
        v = vector[slice(*np.searchsorted(of_vector, (number, number + 1)))]
        asking = query[slice(*np.searchsorted(of_query, (number, number + 1)))]
        there = y[v].T
        for a in range(0, len(asking), rows := max(1, WORK // len(v))):
            q = asking[a : a + rows]
            score = x[q] @ there
            limit = least[q]
            new = np.isinf(limit)
            if len(v) > keep and new.any():
                limit[new] = np.partition(score[new], -keep, 1)[:, -keep]
            i, j = np.nonzero(score >= limit[:, None])
            held.append((q[i], v[j], score[i, j]))
            waiting += len(i)
            if waiting > WORK // 4:
                best()
                waiting = 0
    if not held:
        held.append((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)))
    best()
    q, v, score = held[0]
    n = np.diff(starts)[v]
    near = flat[np.repeat(starts[v] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    q, score = np.repeat(q, n), np.repeat(score, n)
    other = near != asks[q]
    q, near, score = q[other], near[other], score[other]
    order = np.lexsort((near, -score, q))
    order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
    return pa.table({"query_id": asks[q[order]], "vec_id": near[order], "score": score[order]})


def nearest(vectors: DataFrame, queries: Column, k: int = 20, sample: int = SAMPLE, block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` rows with the largest inner product found per query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` tells which of its rows are queries.
    """
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"), queries.alias("asks"))
    rows = rows.where("vec_id is not null and embedding is not null")
    schema = "query_id long, rank int, vec_id long, score double"
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(_usable(F.col("embedding"), size["size"]))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, norm = rows.agg(F.count("*"), F.max(F.sqrt(square))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)

    first = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))  # rows may come twice
    stored = rows.select("embedding", "vec_id").withColumn("n", first).where(F.col("n") <= k + 1)
    stored = stored.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    learned = rows.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    model = cluster(np.unique(_matrix(learned["embedding"], learned.num_rows), axis=0), min(MOST_LISTS, count // LIST + 1), norm)
    shared = vectors.sparkSession.sparkContext.broadcast(model)  # bounded by ``MOST_LISTS`` centroids

    times = _times(rows, k, shared)

    def with_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, lists = shared.value.stored(_matrix(batch["embedding"], batch.num_rows))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({**{c: batch[c] for c in ("ids", "embedding")}, "lists": pa.ListArray.from_arrays(ends, lists)})

    postings = checkpointed(stored.mapInArrow(with_lists, f"ids array<long>, embedding {kind}, lists array<long>"), "postings")
    sizes = np.zeros(len(model.centres), np.int64)
    for r in postings.select(F.explode("lists").alias("list")).groupBy("list").count().collect():  # one row for each list
        sizes[r["list"]] = r["count"]
    first, last = shards(sizes, block)

    def deal_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(batch["lists"]).to_numpy())
            lists = batch["lists"].flatten().to_numpy()
            chance = mix(pa.compute.list_element(batch["ids"], 0).to_numpy().view(np.uint64)) >> np.uint64(1)
            shard = first[lists] + chance.view(np.int64)[row] % (last - first + 1)[lists]
            yield from _by_shard(batch, "ids", row, lists, shard)

    def deal_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 250):
                part = batch[a : a + 250]
                row, lists = shared.value.read(_matrix(part["embedding"], part.num_rows), times)
                n = (last - first + 1)[lists]
                shard = np.repeat(first[lists] - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield from _by_shard(part, "vec_id", np.repeat(row, n), np.repeat(lists, n), shard)

    asked = rows.where("asks").select("vec_id", "embedding")
    blocks = asked.count() // block + 1
    asked = asked.mapInArrow(deal_queries, f"shard long, vec_id long, embedding {kind}, lists array<long>")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    dealt = postings.mapInArrow(deal_postings, f"shard long, ids array<long>, embedding {kind}, lists array<long>")
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = asked.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block"))
    found = found.applyInArrow(lambda left, right: _compare(left, right, k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
