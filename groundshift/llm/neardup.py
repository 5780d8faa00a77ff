"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its distinct ``size``-word shingles. Documents with equal sets form a class, and one stands
for it. Each of several independent trees deals the classes into nodes by chosen minwise tokens: a node picks one or
two positions of the signature, and its members go on by their tokens there. Nodes of at most ``SMALL`` members are
compared exhaustively on signatures. Nodes that are still large at the last level are compared in blocks, so no member
is left out. Candidates are confirmed on the full sets.

Nodes first propose the most similar links that hold their members together. Where some of those fail, all documents
of that cluster of candidates are compared with each other on full sets, block by block, and only links come out.

Null and blank texts have empty sets and link with nothing. Repeated ids are answered row by row. A null id takes the
component of its copies, or null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.llm.columns import unused
from groundshift.llm.graph import components
from groundshift.llm.words import mix, read_words, runs, slices
from groundshift.session import checkpointed

SHINGLE = 5
PERCENT = 75
TREES = 12
LEVELS = 3
#: Largest node compared on signatures, and largest one compared on full sets.
SMALL = 1024
SMALL_TEXTS = 256
#: Positions of the signature. The similarity estimate uses one byte of each, the paths 32 bits of the first ones.
TOKENS = 128
PATH_TOKENS = 48
#: Signatures this far below the similarity (four standard errors) still make a candidate.
MARGIN = 0.16
BROADCAST_IDS = 1_000_000
_SALTS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text number, hash), sorted. Fewer words than ``size`` make one shingle."""
    words = read_words(texts, lower=True)
    hashes, inside = runs(words, size)
    of = words.text_of_word()
    counts = words.counts()
    few = np.flatnonzero((counts > 0) & (counts < size))
    if len(few):
        whole = []
        for text in few:
            total = np.uint64(0)
            for h in words.hashes[words.first[text] : words.first[text + 1]]:
                total = mix(np.array([total ^ h]))[0]
            whole.append(total)
        hashes, of = np.concatenate((hashes[inside], np.array(whole, np.uint64))), np.concatenate((of[inside], few))
    else:
        hashes, of = hashes[inside], of[inside]
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    first = np.ones(len(of), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return of[first], hashes[first]


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch["text"]):
            of, hashes = shingle_sets(batch["text"][a:b])
            n = np.bincount(of, minlength=b - a)
            some = n > 0
            tokens = np.zeros((b - a, TOKENS), np.uint8)
            paths = np.zeros((b - a, PATH_TOKENS), np.uint32)
            sums = np.zeros((2, b - a), np.uint64)
            if len(of):
                starts = np.searchsorted(of, np.flatnonzero(some))
                for k, salt in enumerate(_SALTS):
                    least = mix(np.minimum.reduceat((hashes ^ salt) * salt, starts))
                    tokens[some, k] = least & np.uint64(255)
                    if k < PATH_TOKENS:
                        paths[some, k] = least >> np.uint64(32)
                sums[0, some] = np.add.reduceat(hashes, starts)
                sums[1, some] = np.add.reduceat(mix(hashes ^ _SALTS[0]), starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][a:b],
                    "doc_key": batch["doc_key"][a:b],
                    "n_shingles": n.astype(np.int64),
                    "set_a": sums[0].view(np.int64),
                    "set_b": sums[1].view(np.int64),
                    "tokens": pa.array([row.tobytes() for row in tokens], pa.binary()),
                    "paths": pa.array([row.tobytes() for row in paths], pa.binary()),
                }
            )


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _next_nodes(node: np.ndarray, paths: np.ndarray, rep: pa.Array) -> Iterator[pa.RecordBatch]:
    """Deal members of nodes by their token at one position that the node picks, or at two in every third node."""
    for pick in (1, 2):
        go = np.arange(len(node)) if pick == 1 else np.flatnonzero(mix(node) % np.uint64(3) == 0)
        choice = mix(node[go] ^ _SALTS[pick])
        token = paths[go, (choice % np.uint64(PATH_TOKENS)).astype(np.int64)]
        yield pa.record_batch({"node": mix(choice + mix(token.astype(np.uint64))).view(np.int64), "rep": rep.take(pa.array(go))})


def _root_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = _matrix(batch["paths"], np.uint32, PATH_TOKENS)
        for tree in range(TREES):
            yield from _next_nodes(np.full(len(paths), mix(np.array([tree + 1], np.uint64))[0]), paths, batch["rep"])


def _split_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _next_nodes(batch["node"].to_numpy().view(np.uint64), _matrix(batch["paths"], np.uint32, PATH_TOKENS), batch["rep"])


def _nodes(classes: DataFrame) -> DataFrame:
    """``node`` and ``rep`` for all members of nodes with company, in nodes small enough to compare."""
    rows, found = classes.select("rep", "paths").mapInArrow(_root_rows, "node long, rep long"), None
    for level in range(LEVELS):
        rows = rows.distinct()
        sizes = rows.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
        shared = checkpointed(rows.join(sizes, "node"), "nodes")
        small = shared.where(F.col("members") <= SMALL).select("node", "rep")
        found = small if found is None else found.union(small)
        large = shared.where(F.col("members") > SMALL)
        if large.isEmpty():
            return found
        if level < LEVELS - 1:
            rows = large.join(classes.select("rep", "paths"), "rep").select("node", "rep", "paths").mapInArrow(_split_rows, "node long, rep long")
    return found.union(_in_blocks(large, SMALL).select("node", "rep"))


def _in_blocks(rows: DataFrame, most: int) -> DataFrame:
    """Cut nodes with more than ``most`` ``members`` into blocks; every two blocks meet in a node of their own."""
    blocks = F.when(F.col("members") > most, F.ceil(F.col("members") / (most / 2))).otherwise(1).cast("int")
    dealt = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumn("node", pair).drop("blocks", "other")


def _hold_together(a: np.ndarray, b: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Of candidate pairs, most similar first, those that join what the earlier ones have not."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    keep = []
    order = np.argsort(-same, kind="stable")
    for k, x, y in zip(order.tolist(), a[order].tolist(), b[order].tolist(), strict=True):
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            keep.append(k)
    return np.array(keep, np.int64)


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that come sorted by node, cut so that no node is spread over two tables."""
    held = None
    for batch in batches:
        held = pa.concat_batches([held, batch]) if held is not None else batch
        node = held["node"].to_numpy()
        cut = int(np.searchsorted(node, node[-1])) if len(node) else 0
        if cut:
            yield held[:cut]
            held = held[cut:]
    if held is not None and held.num_rows:
        yield held


def _propose(percent: int):
    """A task that compares the members of each node on signatures."""
    least = (percent / 100 - MARGIN) * TOKENS

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_nodes(batches):
            node, rep, tokens = batch["node"].to_numpy(), batch["rep"].to_numpy(), _matrix(batch["tokens"], np.uint8, TOKENS)
            found = [np.zeros((3, 0), np.int64)]
            alive = np.arange(len(node) - 1)
            step = 1
            while len(alive):  # each row against the one ``step`` further on, while that is in the same node
                alive = alive[alive + step < len(node)]
                alive = alive[node[alive] == node[alive + step]]
                for some in np.array_split(alive, len(alive) // 20_000 + 1):
                    same = (tokens[some] == tokens[some + step]).sum(1)
                    close = same >= least
                    found.append(np.stack((some[close], some[close] + step, same[close])))
                step += 1
            i, j, same = np.concatenate(found, 1)
            keep = _hold_together(rep[i], rep[j], same)
            i, j = rep[i[keep]], rep[j[keep]]
            yield pa.record_batch({"a": np.minimum(i, j), "b": np.maximum(i, j)})

    return rows


def _exhaust(percent: int, size: int):
    """A task that compares all members of each node on full sets, where they belong to different parts."""

    def links(part: np.ndarray, block: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        of, hashes = shingle_sets(texts, size)
        n = np.bincount(of, minlength=len(part))
        _, column, uses = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = uses[column] > 1
        of, column = of[shared], np.unique(column[shared], return_inverse=True)[1]
        both = np.zeros((len(part), len(part)), np.float32)
        order = np.argsort(column, kind="stable")
        of, column = of[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 16_384):
            some = slice(*np.searchsorted(column, (first, first + 16_384)))
            has = np.zeros((len(part), 16_384), np.float32)
            has[of[some], column[some] - first] = 1
            both += has @ has.T
        union = n[:, None] + n - both
        open_ = (part[:, None] < part) & ((block[:, None] != block) | (block.min() == block.max()))
        return np.nonzero(open_ & (100 * both >= percent * union) & (both > 0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_nodes(batches):
            node, rep, part, block = (batch[c].to_numpy() for c in ("node", "rep", "part", "block"))
            starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]).tolist()
            for x, y in zip(starts, [*starts[1:], len(node)], strict=True):
                i, j = links(part[x:y], block[x:y], batch["text"][x:y])
                i, j = rep[x + i], rep[x + j]
                yield pa.record_batch({"a": np.minimum(i, j), "b": np.maximum(i, j)})

    return rows


def _confirm(percent: int, size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in slices(batch["text_a"]):
                n = y - x
                (of_a, set_a), (of_b, set_b) = (shingle_sets(batch[c][x:y], size) for c in ("text_a", "text_b"))
                of, both = np.concatenate((of_a, of_b)), np.concatenate((set_a, set_b))
                order = np.lexsort((both, of))
                of, both = of[order], both[order]
                shared = np.bincount(of[1:][(of[1:] == of[:-1]) & (both[1:] == both[:-1])], minlength=n)
                union = np.bincount(of, minlength=n) - shared
                linked = pa.array((100 * shared >= percent * union) & (union > 0))
                yield pa.record_batch({"a": batch["a"][x:y].filter(linked), "b": batch["b"][x:y].filter(linked)})

    return rows


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of some documents. The ids are broadcast only when they were counted to be few."""
    ids = checkpointed(ids.distinct(), "ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return checkpointed(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "texts")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    rows = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    rows = rows.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return rows.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(percent, size), "a long, b long").distinct()


def _joined(nodes: DataFrame, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Components (``node``, ``component``) of the classes that have a link."""
    rows = nodes.repartition("node").sortWithinPartitions("node")
    pairs = checkpointed(rows.mapInArrow(_propose(percent), "a long, b long").distinct(), "pairs")
    texts = _texts_of(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), docs)
    links = checkpointed(_confirmed(pairs, texts, percent, size), "links")
    joined = checkpointed(components(links), "components")
    clusters = components(pairs).select(F.col("node").alias("rep"), F.col("component").alias("node"))
    parts = clusters.join(joined.select(F.col("node").alias("rep"), "component"), "rep", "left")
    parts = checkpointed(parts.select("node", "rep", F.coalesce("component", "rep").alias("part")), "parts")
    sizes = parts.groupBy("node").agg(F.count("*").alias("members"), F.min("part").alias("x"), F.max("part").alias("y"))
    rows = _in_blocks(parts.join(sizes.where("x < y").select("node", "members"), "node"), SMALL_TEXTS)
    rows = rows.join(texts.withColumnRenamed("doc_id", "rep"), "rep").select("node", "rep", "part", "block", "text")
    rows = rows.repartition("node").sortWithinPartitions("node")
    more = checkpointed(rows.mapInArrow(_exhaust(percent, size), "a long, b long").distinct(), "links")
    return joined if more.isEmpty() else checkpointed(components(links.union(more)), "components")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the row's ``doc_key`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of ``percent`` similarity or more reach; that document is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), row_key())
    kinds = "doc_id long, doc_key long, n_shingles long, set_a long, set_b long, tokens binary, paths binary"
    sets = checkpointed(docs.mapInArrow(_signature_rows, kinds), "signatures")
    key = ["n_shingles", "set_a", "set_b"]
    classes = sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("rep"))
    members = classes.where("rep is not null").select("rep", *[F.col(c).alias(f"of_{c}") for c in key])
    same = (F.col("doc_id") == F.col("rep")) & (F.col("n_shingles") == F.col("of_n_shingles")) & (F.col("set_a") == F.col("of_set_a"))
    signatures = checkpointed(sets.join(members, same).select("rep", "tokens", "paths").dropDuplicates(["rep"]), "classes")

    nodes = _nodes(signatures)
    nodes = checkpointed(nodes.join(signatures.select("rep", "tokens"), "rep"), "members")
    joined = _joined(nodes, docs, percent, size)
    part = signatures.join(joined, F.col("rep") == F.col("node"), "left").select("rep", F.coalesce("component", "rep").alias("part"))
    of_class = classes.join(part.withColumnRenamed("rep", "of_rep"), F.col("rep") == F.col("of_rep"), "left").select(*key, "part")
    out = sets.select("doc_id", "doc_key", *key).join(of_class, key, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("part"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"), "doc_key")
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "n_shingles", "component_id", "kept", "doc_key")


def row_key() -> Column:
    """``doc_key`` tells rows apart by id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("doc_key")


def keep_one(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """``docs`` without all but one document of each group, with all columns. Of equal rows one stays."""
    of_key = unused(docs, "of_key")
    found = checkpointed(near_duplicates(docs, percent, size).select(F.col("doc_key").alias(of_key), "kept"), "decisions")
    few = F.broadcast if found.count() <= BROADCAST_IDS else lambda rows: rows
    same = row_key() == F.col(of_key)
    out = docs.join(few(found.where("not kept").select(of_key)), same, "left_anti")
    repeated = checkpointed(found.where("kept").groupBy(of_key).count().where("count > 1").select(of_key), "repeated")
    if repeated.isEmpty():
        return out
    once = out.join(few(repeated), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return out.join(few(repeated), same, "left_anti").unionByName(once)
