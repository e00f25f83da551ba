"""Words of whole Arrow text columns as numpy arrays of 64-bit hashes.

Texts are handled as one flat byte array, so the cost per word is a few
vector operations. A word's hash is a polynomial over its bytes, read off two
prefix sums; sequences of words are hashed the same way over word hashes.
Memory is about forty bytes per byte of text in a chunk; a chunk holds about
a quarter of a megabyte, or one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
SPACE_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
_SEQUENCE_STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the polynomial's base and of its inverse, kept as far as they were needed.

    They travel with each task, so the driver, which hashes only short texts, keeps few.
    """

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
"""A 64-bit value for each byte."""

LOWER_VALUES = BYTE_VALUES.copy()
"""The same, with A-Z valued as a-z."""
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

NOT_SPACE = np.ones(256, bool)
"""Bytes of words that white space ends."""
NOT_SPACE[list(SPACE_BYTES)] = False

LETTER_OR_DIGIT = np.zeros(256, bool)
"""Bytes of words that white space and ASCII punctuation end."""
LETTER_OR_DIGIT[48:58] = LETTER_OR_DIGIT[65:91] = LETTER_OR_DIGIT[97:123] = LETTER_OR_DIGIT[128:] = True


class Chunk(NamedTuple):
    """Rows ``first`` to ``last`` of a column: their bytes, and where each row's text begins and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hashes of a chunk's words, their byte ranges, and each row's range of words (``bounds``)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of whole texts; a null is an empty text."""
    if not len(column):
        return
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        own = offsets[first:last + 1]
        yield Chunk(first, last, data[own[0]:own[-1]], own - own[0])
        first = last


def span_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that hashes the spans ``[start, end)`` of an array of 64-bit values."""
    up, down = _Powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the spans ``[start, end)`` of an array of 64-bit values."""
    return span_hasher(values)(starts, ends)


def find_words(chunk: Chunk, inside: np.ndarray = NOT_SPACE, values: np.ndarray = BYTE_VALUES) -> Words:
    """The words of a chunk: longest runs of ``inside`` bytes within one text."""
    is_word = inside[chunk.data]
    n = len(is_word)
    begins, stops = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    begins[:n] = is_word
    begins[1:n] &= ~is_word[:-1]
    edges = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < n)]
    begins[edges] = is_word[edges]
    stops[1:] = is_word
    stops[1:n] &= ~is_word[1:]
    stops[edges] = is_word[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(span_hashes(values[chunk.data], starts, ends), starts, ends, np.searchsorted(starts, chunk.offsets))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive word hashes; run ``i`` begins at word ``i``."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total, have, width, block = None, 0, 1, hashes
    while True:
        if n & width:
            if total is None:
                total = block
            else:
                keep = len(hashes) - have - width + 1
                total = total[:keep] * np.uint64(pow(_SEQUENCE_STEP, width, 1 << 64)) + block[have:have + keep]
            have += width
        if have == n:
            return mix(total[:len(hashes) - n + 1] + np.uint64(n))
        block = block[:-width] * np.uint64(pow(_SEQUENCE_STEP, width, 1 << 64)) + block[width:]
        width *= 2


def sliding_extreme(values: np.ndarray, n: int, take: np.ufunc = np.minimum) -> np.ndarray:
    """The least (or, with ``np.maximum``, greatest) of every ``n`` consecutive values."""
    if len(values) < n:
        return values[:0]
    width = 1
    while width * 2 <= n:
        values = take(values[:-width], values[width:])
        width *= 2
    rest = n - width
    return take(values[:-rest], values[rest:]) if rest else values


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def as_signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed long."""
    return hashes.view(np.int64)


class HashTable:
    """A read-only map from 64-bit keys to numbers, looked up for whole arrays; keys it lacks give -1.

    Keys that fall on a taken place go to a further, smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        while len(keys):
            table = np.full((1 << (2 * len(keys)).bit_length(), 2), -1, np.int64)
            at = self._place(keys, len(self.levels), len(table))
            _, own = np.unique(at, return_index=True)
            table[at[own], 0], table[at[own], 1] = keys[own], values[own]
            self.levels.append(table)
            rest = np.ones(len(keys), bool)
            rest[own] = False
            keys, values = keys[rest], values[rest]

    def _place(self, keys: np.ndarray, level: int, size: int) -> np.ndarray:
        spread = keys.view(np.uint64) * np.uint64(_STEP * (2 * level + 1) & _MASK)
        return (spread >> np.uint64(65 - size.bit_length())).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, np.int64), None
        for level, table in enumerate(self.levels):
            own = keys if left is None else keys[left]
            rows = table[self._place(own, level, len(table))]
            hit = (rows[:, 0] == own) & (rows[:, 1] >= 0)
            more = np.flatnonzero(~hit & (rows[:, 1] >= 0))
            hit = np.flatnonzero(hit)
            out[hit if left is None else left[hit]] = rows[hit, 1]
            left = more if left is None else left[more]
        return out
