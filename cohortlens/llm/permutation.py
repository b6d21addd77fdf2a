"""Keyed pseudorandom permutations of 0 .. n-1 that need no table."""

from __future__ import annotations

import numpy as np

from cohortlens.llm.words import mix

ROUNDS = 4


def permute(x: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a permutation of range(n) chosen by ``key`` puts each of ``x``.

    A Feistel network permutes the smallest even number of bits that holds n;
    values that land outside range(n) go through it again until they land inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key % (1 << 64)], dtype=np.uint64)))
    out = np.asarray(x).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)
