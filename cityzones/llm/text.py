"""Words of many texts at once, as arrays of positions and 64-bit hashes.

The functions work on one slice of an Arrow column inside a Spark task.  A word
is a run of bytes other than ASCII white space, so a word's hash depends on
nothing but its bytes and is the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[65:91] = _BYTE_CODE[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, for positions up to ``n``."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, factor in enumerate((_FACTOR, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts of at most ``limit`` bytes of text, or of one row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        base = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, base + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after another, and where each text begins and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a slice: byte ranges and hashes, with the range of words of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # per text, and one more: index of its first word
    offsets: np.ndarray  # per text, and one more: its first byte

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def words(texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACE) -> Words:
    """Find and hash the words of all texts; ``lower`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(separators[data], out=inside[:n])
    begins, ends = inside.copy(), np.zeros(n + 1, bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < n)]
    begins[edge] |= inside[edge]
    ends[edge] |= inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODE if lower else _BYTE_CODE)[data] * power[:n], out=total[1:])
    code = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(data, start, end, code, np.searchsorted(start, offsets), offsets)


def runs_of(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, and the index of their first word."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.zeros(n, np.uint64)
    for k in range(size):
        code = code * np.uint64(_FACTOR) + w.hash[k : k + n]
    last = np.repeat(w.first[1:], w.count)[:n]  # where the text of a word ends
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(code[at]), at


def range_hashes(w: Words, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences from ``low`` up to ``high``, equal for equal sequences wherever they stand."""
    power, inverse = _power_tables(len(w.hash))
    total = np.zeros(len(w.hash) + 1, np.uint64)
    np.cumsum(w.hash * power[: len(w.hash)], out=total[1:])
    return mix((total[high] - total[low]) * inverse[low] + (high - low).astype(np.uint64))
