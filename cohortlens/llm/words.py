"""Vectorised word, line and shingle hashing over Arrow columns of text.

Functions here run inside Spark tasks.  A batch of texts is handled as one byte
array, so no Python object is made per word.  Memory is bounded by the chunk
size of :func:`text_chunks`, or by the longest single text where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space and the control characters tab to carriage return.
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1 modulo 2**64, kept for later batches up to 4M entries."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 1 << 22:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """A batch of texts as bytes: text ``i`` is ``data[starts[i]:starts[i + 1]]``; null counts as empty."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        filled = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = filled.buffers()
        starts = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[starts[0] : starts[-1]]
        return cls(_LOWER[data] if lower else data, starts - starts[0])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text holds."""
        return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(self.starts, self.starts[1:])], dtype=np.int64)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``inside`` bytes; a run ends with its text."""
        before, after = np.zeros(len(inside), dtype=bool), np.zeros(len(inside), dtype=bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.starts[(self.starts > 0) & (self.starts < len(inside))]
        before[edges], after[edges - 1] = False, False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(_IS_WORD[self.data])

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, the same wherever the bytes stand."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers_of(_BASE, n), out=sums[1:])
        # a range may start at the end of the data when it is empty
        return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, n + 1)[start] + (end - start).astype(np.uint64))


def range_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range of words from the words' own hashes."""
    n = len(hashes)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers_of(_BASE, n), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, n + 1)[start] + (end - start).astype(np.uint64))


def windows(hashes: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of a text, with the index of their first word."""
    if len(hashes) < k:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    n = len(hashes) - k + 1
    joined = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        joined = mix(joined + hashes[i : i + n])
    first = np.flatnonzero(rows[:n] == rows[k - 1 :])
    return joined[first], first


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
