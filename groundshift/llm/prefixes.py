"""Shared openings of conversations: a prefix trie with subtree sums from an Euler tour.

A node of the trie stands for every conversation that starts with the same turns. It is named by its depth and its
smallest member, which no other node of that depth has. Every node has an entry and an exit arc, and the tour of all arcs
is a linked list. The list is ranked by contraction: tasks join neighbouring arcs that they hold into pieces, and rounds of
joins merge pieces until few are left. Those are walked, and the positions are handed back level by level. Running sums over
the positions then give each subtree's leaves and savings as the difference between its exit and its entry.

Turns are ordered by ``turn`` (null first), ties by a digest of role and text. Null roles and texts are empty. Rows without
a conversation id are left out. Repeated rows are repeated turns. An empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundshift.operators.ordering import with_position
from groundshift.session import checkpointed

#: Pieces of the tour that are walked in one task once contraction has left no more than these.
FEW_PIECES = 10_000
#: Rows of a running sum or of an id list that are kept together.
BLOCK = 10_000
ID_BLOCK = 1_000
_PARTS = 3


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``n_chars`` and a digest of role and text, ``said``, for every turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("n_chars"), F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("said")
    )
    ordered = with_position(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("said")], position_type="long")
    rows = checkpointed(ordered.drop("turn"), "turns")
    first = rows.groupBy("conv_id").agg(F.min("position").alias("first"))
    return rows.join(first, "conv_id").select("conv_id", (F.col("position") - F.col("first") + 1).alias("place"), "n_chars", "said")


def running_sums(rows: DataFrame, keys: list[str], place: str, sums: list[str]) -> DataFrame:
    """Replace ``sums`` by their running sums in the order of ``place`` (whole numbers) for each key.

    Blocks of ``BLOCK`` places are summed apart, so a long key is not held by one task.
    """
    blocks = rows.withColumn("block", F.floor(F.col(place) / BLOCK))
    totals = blocks.groupBy(*keys, "block").agg(*[F.sum(c).alias(f"before_{c}") for c in sums])
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "block", *[F.coalesce(F.sum(f"before_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in sums])
    inside = Window.partitionBy(*keys, "block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    summed = blocks.select(*[F.sum(c).over(inside).alias(c) if c in sums else F.col(c) for c in blocks.columns])
    found = summed.join(totals, [*keys, "block"])
    return found.select(*[(F.col(c) + F.col(f"before_{c}")).alias(c) if c in sums else F.col(c) for c in rows.columns])


def trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of all openings, and for each conversation the ``node`` where it ends.

    Nodes have a number ``node``, the ``parent``'s number, ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` and the
    ``n_chars`` of their last turn. ``turns`` are those of :func:`numbered_turns`.
    """
    # The sum of one digest for each place tells openings apart; 40 bits of each part leave room for 8 million turns.
    parts = [F.shiftrightunsigned(F.xxhash64(F.lit(k), "place", "said"), 24).alias(f"own{k}") for k in range(_PARTS)]
    own, key, above = ([f"{name}{k}" for k in range(_PARTS)] for name in ("own", "key", "above"))
    rows = turns.select("conv_id", "place", "n_chars", *parts)
    rows = running_sums(rows.select("*", *[F.col(a).alias(b) for a, b in zip(own, key, strict=True)]), ["conv_id"], "place", key)
    rows = checkpointed(rows.select("conv_id", F.col("place").alias("depth"), "n_chars", *key, *[(F.col(k) - F.col(o)).alias(a) for k, o, a in zip(key, own, above, strict=True)]), "openings")

    nodes = rows.groupBy("depth", *key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars"), *[F.max(c).alias(c) for c in above]
    )
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in key], "conv_id", "n_convs", F.lit(0).cast("long").alias("n_chars"), *[F.lit(None).cast("long").alias(c) for c in above])
    # Numbered along the conversations, so that neighbours in the tour mostly have close numbers.
    nodes = nodes.select(root.columns).union(root).orderBy("conv_id", "depth").withColumn("node", F.monotonically_increasing_id())
    nodes = checkpointed(nodes, "nodes")
    up = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(k).alias(a) for k, a in zip(key, above, strict=True)], F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    last = rows.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by(F.struct(*key), "depth").alias("at"))
    last = conversations.join(last, "conv_id", "left").select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth"), *[F.coalesce(f"at.{k}", F.lit(0)).alias(k) for k in key])
    ends = last.join(nodes.select("node", "depth", *key), ["depth", *key]).select("node", "conv_id")
    return nodes.join(up, ["depth", *above], "left").select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_chars"), ends


def _arc(node: str, leave: bool) -> Column:
    return F.col(node) * 2 + int(leave)


def tour(nodes: DataFrame) -> DataFrame:
    """``arc`` and the ``next`` one of the tour; the arcs of a node are twice its number (entry) and one more (exit)."""
    children = with_position(nodes.where("parent is not null").select("parent", "node"), [F.col("parent"), F.col("node")], position_type="long")
    children = checkpointed(children, "children")
    following = children.select((F.col("position") - 1).alias("position"), F.col("parent").alias("of"), F.col("node").alias("sibling"))
    leaving = children.join(following, "position", "left").select(
        _arc("node", True).alias("arc"), F.when(F.col("of") == F.col("parent"), _arc("sibling", False)).otherwise(_arc("parent", True)).alias("next")
    )
    eldest = children.groupBy("parent").agg(F.min("node").alias("eldest")).withColumnRenamed("parent", "node")
    entering = nodes.select("node").join(eldest, "node", "left").select(_arc("node", False).alias("arc"), F.coalesce(_arc("eldest", False), _arc("node", True)).alias("next"))
    root = nodes.where("parent is null").select(_arc("node", True).alias("arc"), F.lit(None).cast("long").alias("next"))
    return entering.union(leaving).union(root)


def _join_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the arcs of a batch that follow each other into pieces. Every arc learns its piece's first arc and its place in it."""
    for batch in batches:
        arc, following = batch["arc"].to_numpy(), batch["next"].fill_null(-1).to_numpy()
        n = len(arc)
        order = np.argsort(arc)
        at = order[np.minimum(np.searchsorted(arc, following, sorter=order), n - 1)]
        held = arc[at] == following
        head, place = np.arange(n), np.zeros(n, np.int64)
        head[at[held]] = np.flatnonzero(held)
        place[at[held]] = 1
        while (head[head] != head).any():  # every pass doubles how far back an arc has looked
            place, head = place + place[head], head[head]
        end = np.flatnonzero(~held)
        length, beyond = np.zeros(n, np.int64), np.full(n, -1)
        length[head[end]], beyond[head[end]] = place[end] + 1, following[end]
        yield pa.record_batch({"arc": arc, "piece": arc[head], "offset": place, "next": pa.array(beyond, mask=beyond < 0), "length": length})


def _merge(pieces: DataFrame, round_: int) -> DataFrame:
    """Merge about a quarter of the pieces into the one before. ``merged`` is the piece taken in at ``offset``."""
    takes = F.pmod(F.xxhash64(F.lit(round_), "piece"), F.lit(2)) == 0
    left = pieces.where(takes).select("piece", "next", "length")
    right = pieces.where(~takes).select(F.col("piece").alias("merged"), F.col("next").alias("beyond"), F.col("length").alias("more"))
    met = left.join(right, F.col("next") == F.col("merged"), "full")
    both = F.col("piece").isNotNull() & F.col("merged").isNotNull()
    return met.select(
        F.coalesce("piece", "merged").alias("piece"),
        F.when(F.col("merged").isNotNull(), F.col("beyond")).otherwise(F.col("next")).alias("next"),
        (F.coalesce("length", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("length"),
        F.when(both, F.col("merged")).alias("merged"),
        F.when(both, F.col("length")).alias("offset"),
    )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions of the last few pieces, from the one that no other leads to."""
    rows = {row["piece"]: row for batch in batches for row in batch.to_pylist()}
    piece = next(iter(rows.keys() - {row["next"] for row in rows.values()}), None)
    position, pieces, positions = 0, [], []
    while piece is not None:
        pieces.append(piece)
        positions.append(position)
        position += rows[piece]["length"]
        piece = rows[piece]["next"]
    yield pa.record_batch({"piece": pa.array(pieces, pa.int64()), "position": pa.array(positions, pa.int64())})


def rank(arcs: DataFrame, few: int = FEW_PIECES) -> DataFrame:
    """``arc`` and its ``position`` (from 0) in a linked list given as ``arc`` and ``next``."""
    # Where neighbours in the list have close numbers, a task holds long stretches of it.
    near = arcs.repartitionByRange("arc").sortWithinPartitions("arc")
    held = checkpointed(near.mapInArrow(_join_held, "arc long, piece long, offset long, next long, length long"), "arcs")
    pieces, levels = held.where("length > 0").select("piece", "next", "length"), []
    while pieces.count() > few:
        levels.append(checkpointed(_merge(pieces, len(levels)), "pieces"))
        pieces = levels[-1].select("piece", "next", "length")
    ranked = pieces.coalesce(1).mapInArrow(_walk, "piece long, position long")  # at most ``few`` rows
    for level in reversed(levels):
        taken = level.where("merged is not null").select("piece", "merged", "offset")
        taken = taken.join(ranked, "piece").select(F.col("merged").alias("piece"), (F.col("position") + F.col("offset")).alias("position"))
        ranked = checkpointed(ranked.union(taken), "positions")
    return held.join(ranked, "piece").select("arc", (F.col("position") + F.col("offset")).alias("position"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's ids, from lists that come in order. A node's ids are never held together."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for new, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if new == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = new, hashlib.sha256(ids.encode())
        yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "ends_sha256": pa.array(digests, pa.string())})
    if node is not None:
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the comma-joined ``conv_id`` of all conversations that end there, in ascending order."""
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")  # at most ``ID_BLOCK`` ids
    ids = ends.groupBy("node", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ids.repartition("node").sortWithinPartitions("node", "block").mapInArrow(_digest_ids, "node long, ends_sha256 string")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie: members, children, and the leaves and saved characters of its subtree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may name further ``conv_id`` that have no
    turn; they belong to the root alone. A node saves the characters of its last turn for every member but one.
    """
    ids = turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    nodes, ends = trie(numbered_turns(turns), ids)
    nodes = checkpointed(nodes, "trie")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).where("parent is not null").withColumnRenamed("parent", "node")
    nodes = checkpointed(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "trie")
    weights = nodes.select(_arc("node", False).alias("arc"), (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"))
    arcs = rank(tour(nodes)).join(weights, "arc", "left").select(
        "position", "arc", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_leaves", "saved_tokens")], *[F.coalesce(c, F.lit(0)).alias(f"own_{c}") for c in ("n_leaves", "saved_tokens")]
    )
    sums = running_sums(arcs.withColumn("tour", F.lit(0)), ["tour"], "position", ["n_leaves", "saved_tokens"])
    leave = F.col("arc") % 2 == 1
    # Up to the exit less what came before the entry.
    inside = [F.sum(F.when(leave, F.col(c)).otherwise(F.col(f"own_{c}") - F.col(c))).alias(c) for c in ("n_leaves", "saved_tokens")]
    subtrees = sums.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(*inside)
    found = nodes.join(subtrees, "node").join(end_digests(ends), "node", "left")
    nothing = hashlib.sha256(b"").hexdigest()
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
