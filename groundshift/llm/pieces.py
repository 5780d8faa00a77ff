"""SentencePiece encoding and decoding for merge-type vocabularies, exact to the sentencepiece library.

A text is cut into units, each a run of word marks and the characters after it. No piece of the vocabulary reaches
from one unit into the next, so a unit always has the same ids. An agenda of adjacent symbol pairs, highest score
first and leftmost on ties, merges each new unit. The agendas of a batch's short units are held in arrays and take
their best pair together; a long unit has a heap of its own. The library encodes the same new units as a check, and
its ids count where the two differ.

Null texts are encoded as empty ones. Texts of any length are encoded whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.llm.words import slices

MARK = "▁"
_UNIT = re.compile(f"{MARK}+[^{MARK}]*")
KEPT_UNITS = 250_000
LONG_UNIT = 48
_NONE = np.int64(1) << 62


class PieceCodec:
    """Encoder and decoder for one model file with byte fallback and identity normalisation."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.library.get_piece_size())
        self.pieces = {}
        self.bytes = [0] * 256
        self.surface = []
        for i in ids:
            piece = self.library.id_to_piece(i)
            if self.library.is_control(i):
                self.surface.append(b"")
            elif self.library.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            elif self.library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            else:
                self.pieces[piece] = (-self.library.get_score(i), i)
                self.surface.append(piece.replace(MARK, " ").encode())
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.pieces) or not any(self.bytes):
            raise ValueError("the vocabulary needs byte fallback, and pieces that do not cross a word mark")
        self._tables()
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self._known: dict[str, bytes] = {}
        self.differences = 0

    def merge(self, unit: str) -> list[int]:
        """Ids of one unit, by the agenda alone."""
        pieces = self.pieces
        symbols: list[str | None] = list(unit)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            found = pieces.get(unit[i : i + 2])
            if found:
                agenda.append((found[0], i, i + 1, 2))
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            a, b = symbols[left], symbols[right]
            if a is None or b is None or len(a) + len(b) != size:
                continue
            a = symbols[left] = a + b
            symbols[right] = None
            right = after[left] = after[right]
            if right < n:
                before[right] = left
                found = pieces.get(a + symbols[right])
                if found:
                    heappush(agenda, (found[0], left, right, size + len(symbols[right])))
            b = before[left]
            if b >= 0:
                found = pieces.get(symbols[b] + a)
                if found:
                    heappush(agenda, (found[0], b, left, size + len(symbols[b])))
        out = []
        for symbol in symbols:
            if symbol is not None:
                found = pieces.get(symbol)
                out += [found[1]] if found else [self.bytes[x] for x in symbol.encode()]
        return out

    def _tables(self) -> None:
        """Arrays of every pair of symbols that makes a piece: sorted pair keys, agenda rank and merged symbol."""
        symbols = dict.fromkeys(self.pieces)
        symbols |= dict.fromkeys(char for piece in self.pieces for char in piece)
        number = {symbol: i + 1 for i, symbol in enumerate(symbols)}  # 0 stands for characters outside all pieces
        self.id_of = np.array([-1] + [self.pieces[x][1] if x in self.pieces else -1 for x in symbols])
        self.symbol_of = np.zeros(0x110000, np.int64)
        for symbol, i in number.items():
            if len(symbol) == 1:
                self.symbol_of[ord(symbol)] = i
        rank = {score: i for i, score in enumerate(sorted({score for score, _ in self.pieces.values()}))}
        pairs = [
            (number[piece[:k]] << 32 | number[piece[k:]], rank[score], number[piece])
            for piece, (score, _) in self.pieces.items()
            for k in range(1, len(piece))
            if piece[:k] in number and piece[k:] in number
        ]
        self.pair, self.rank, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 3).T.copy()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        found = self.pair[at] == key
        return np.where(found, self.rank[at] << 32, _NONE), self.merged[at]

    def merge_all(self, units: list[str]) -> list[list[int]]:
        """Ids of many units. In each step every unit takes the first pair of its agenda."""
        out: list[list[int]] = [[] for _ in units]
        points = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").astype(np.int64)
        unit = np.repeat(np.arange(len(units)), np.fromiter(map(len, units), np.int64, len(units)))
        symbol, at = self.symbol_of[points], np.arange(len(points))
        rank, merged = np.full(len(points), _NONE), np.zeros(len(points), np.int64)
        if len(points) > 1:
            rank[:-1], merged[:-1] = self._look_up(symbol[:-1], symbol[1:])
            rank[:-1][unit[1:] != unit[:-1]] = _NONE
        done = []
        while len(unit):
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            best = np.minimum.reduceat(rank + np.arange(len(rank)), starts)
            open_ = best < _NONE
            sizes = np.diff(np.r_[starts, len(unit)])
            keep = np.repeat(open_, sizes)
            if not open_.all():
                done.append((unit[~keep], symbol[~keep], at[~keep]))
            left = best[open_] & np.int64(0xFFFFFFFF)
            symbol[left] = merged[left]
            after = left + 1
            rank[left], merged[left] = rank[after], merged[after]
            keep[after] = False
            place = np.cumsum(keep)[left] - 1
            unit, symbol, at, rank, merged = unit[keep], symbol[keep], at[keep], rank[keep], merged[keep]
            for first in (place, place - 1):
                first = first[(first >= 0) & (first + 1 < len(unit))]
                first = first[unit[first] == unit[first + 1]]
                rank[first], merged[first] = self._look_up(symbol[first], symbol[first + 1])
        if not done:
            return out
        unit, symbol, at = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(at, kind="stable")
        unit, ids, at = unit[order], self.id_of[symbol[order]], at[order]
        cuts = np.searchsorted(unit, np.arange(len(units) + 1)).tolist()
        values = ids.tolist()
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            out[k] = values[a:b]
        for k in np.unique(unit[ids < 0]).tolist():
            a, b = cuts[k], cuts[k + 1]
            out[k] = [
                x
                for i in range(a, b)
                for x in ([values[i]] if values[i] >= 0 else [self.bytes[c] for c in chr(points[at[i]]).encode()])
            ]
        return out

    @staticmethod
    def units(text: str) -> list[str]:
        """The units of a text, each without its first mark."""
        if MARK not in text and "  " not in text and text[-1:] != " ":
            return text.split(" ") if text[:1] != " " else [unit[1:] for unit in _UNIT.findall(MARK + text.replace(" ", MARK))]
        return [unit[1:] for unit in _UNIT.findall(MARK + text.replace(" ", MARK))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text between the begin and end ids, as little-endian unsigned 32-bit integers."""
        known = self._known
        cut = [self.units(text) if text else [] for text in texts]
        new = [unit for unit in set().union(*cut) if unit not in known]
        if len(known) + len(new) > KEPT_UNITS:
            known.clear()
            new = list(set().union(*cut))
        marked = [MARK + unit.replace(" ", MARK) for unit in new]
        short = iter(self.merge_all([unit for unit in marked if len(unit) <= LONG_UNIT]))
        for unit, full, checked in zip(new, marked, self.library.encode(new, num_threads=1), strict=True):
            own = next(short) if len(full) <= LONG_UNIT else self.merge(full)
            if unit and own != checked:  # the library gives an empty text no mark, so a lone mark has no check
                self.differences += 1
                own = checked
            known[unit] = np.array(own, "<u4").tobytes()
        begin, end = (np.array([x], "<u4").tobytes() for x in (self.begin, self.end))
        return [b"".join((begin, *map(known.__getitem__, units), end)) for units in cut]

    def decode(self, ids: bytes) -> bytes:
        """The text of encoded ids, in UTF-8."""
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text[1:] if text[:1] == b" " else text


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once for each Python worker."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (begin and end ids included) and the UTF-8 text decoded from them, for every row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for a, b in slices(batch["text"]):
                ids = own.encode(batch["text"][a:b].to_pylist())
                yield pa.record_batch({"doc_id": batch["doc_id"][a:b], "ids": ids, "decoded": [own.decode(x) for x in ids]})

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return text.mapInArrow(rows, "doc_id long, ids binary, decoded binary")


def digest_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Like :func:`encode_documents`, with the number of ids and SHA-256 digests in place of ids and text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = codec(model_file), lambda x: hashlib.sha256(x).hexdigest()
        for batch in batches:
            for a, b in slices(batch["text"]):
                ids = own.encode(batch["text"][a:b].to_pylist())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][a:b],
                        "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "ids_sha256": [digest(x) for x in ids],
                        "decoded_sha256": [digest(own.decode(x)) for x in ids],
                    }
                )

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return text.mapInArrow(rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
