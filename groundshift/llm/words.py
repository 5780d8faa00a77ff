"""Words and word hashes of whole Arrow text columns, computed with numpy and without a per-word Python loop.

A word is a maximal run of bytes other than space and the controls 9 to 13. Those are single bytes in UTF-8, so
words can be cut on the encoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (9, 10, 11, 12, 13, 32)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


_POWERS = [np.ones((2, 1), np.uint64)]


def _powers(n: int) -> np.ndarray:
    """Powers of the multiplier and of its inverse, ``n`` or more. One table is kept and grown when a text needs it."""
    if _POWERS[0].shape[1] < n:
        powers = np.ones((2, 1 << max(16, int(n - 1).bit_length())), np.uint64)
        powers[:, 1:] = [[_MULTIPLIER], [_INVERSE]]
        _POWERS[0] = np.multiply.accumulate(powers, axis=1, out=powers)
    return _POWERS[0]


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and where each text starts (one more entry closes the last)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of rows of about ``most_bytes`` of text; a longer text is a run of its own."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield start, stop
        start = stop


@dataclass
class Words:
    """The words of some texts. ``first[d]`` to ``first[d + 1]`` are the words of text ``d``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def read_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text (null: none) with 64-bit hashes; ``lower`` hashes A-Z as a-z."""
    data, at = utf8(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(at), np.int64), np.zeros(0, np.uint64))
    inside = IS_WORD[data]
    edges = at[(at > 0) & (at < n)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, starts, ends, np.searchsorted(starts, at), hashes)


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and a mask of those that lie inside one text.

    Entry ``i`` starts at word ``i``; the last ``size - 1`` entries of each text are masked out.
    """
    h = words.hashes
    out = np.zeros(len(h), np.uint64)
    inside = np.zeros(len(h), bool)
    if len(h) >= size:
        total = h[: len(h) - size + 1].copy()
        for j in range(1, size):
            total = total * _MULTIPLIER + h[j : len(h) - size + 1 + j]
        out[: len(total)] = mix(total)
        last = np.repeat(words.first[1:], words.counts())
        inside = np.arange(len(h)) + size <= last
    return out, inside
