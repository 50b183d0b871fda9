"""Words, shingles and stable hashes of whole Arrow batches of texts.

Every function works on the UTF-8 bytes of many texts at once, so a task spends
its time in a few array operations and not in one call per word.  Non-ASCII
bytes are word bytes in all the word definitions used here, so splitting bytes
and splitting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_KEYS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_byte = np.arange(256)
_upper = (_byte >= 0x41) & (_byte <= 0x5A)
LOWER = np.where(_upper, _byte + 32, _byte).astype(np.uint8)
# Words between white space: anything but space and tab to carriage return.
SPACED = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))
# Words of ASCII digits, lower-case letters and everything beyond ASCII.
LETTERED = ((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x61) & (_byte <= 0x7A)) | (_byte >= 0x80)


class Words(NamedTuple):
    """The words of a batch in reading order.

    ``start`` and ``end`` are byte positions in ``data``, ``key`` is a 64-bit hash
    of the word, and the words of text ``i`` are ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    def row(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def pieces(texts: pa.Array, size: int = 1 << 20, rows: int = 4096) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts of about ``size`` bytes and at most ``rows``
    texts, which bounds the arrays made for one run.  A longer text is a run of its own."""
    _, offsets = utf8(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        to = min(max(to, at + 1), at + rows, len(texts))
        yield texts.slice(at, to - at)
        at = to


def words(texts: pa.Array, kept: np.ndarray = SPACED) -> Words:
    """Lower-case A-Z and find the maximal runs of ``kept`` bytes in every text."""
    raw, offsets = utf8(texts)
    data = LOWER[raw]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kept[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    size = 1 << max(16, int(len(data) + 1).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _powers(size, _STEP)[: len(data)], out=sums[1:])
    key = (sums[end] - sums[start]) * _powers(size, _STEP_INVERSE)[start]
    return Words(data, start, end, mix(key), np.searchsorted(start, offsets))


def shingle_sets(found: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-word shingles of every text, as sorted 52-bit keys, and the
    offsets between texts.  A text of fewer words has its whole sequence as the only
    shingle; one without words has none.  Takes up to 4096 texts."""
    key, first = found.key, found.first
    count = np.diff(first)
    whole = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    at = np.arange(whole.sum()) + np.repeat(first[:-1] - np.r_[0, np.cumsum(whole)[:-1]], whole)
    last = np.repeat(first[1:], whole)
    value = np.zeros(len(at), dtype=np.uint64)
    for j in range(n):
        there = at + j < last
        value = value * _U(_STEP) + np.where(there, key[np.minimum(at + j, len(key) - 1)], _U(j + 1))
    row = np.repeat(np.arange(len(count), dtype=np.uint64), whole)
    tagged = np.sort((row << _U(52)) | (mix(value) >> _U(12)))
    tagged = tagged[np.r_[True, tagged[1:] != tagged[:-1]]] if len(tagged) else tagged
    edges = np.searchsorted(tagged, np.arange(len(count) + 1, dtype=np.uint64) << _U(52))
    if len(count) == 4096:
        edges[-1] = len(tagged)
    return tagged & _U((1 << 52) - 1), edges
