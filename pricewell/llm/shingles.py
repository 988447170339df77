"""Word-shingle sets and their min-hashes, computed with numpy for one text at a time.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Only the letters A to Z are lower-cased.
"""

from __future__ import annotations

import numpy as np
import xxhash

_SHIFT = np.uint64(32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _odd_numbers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every `width` words in a row.

    A shorter text gives one hash of its whole word sequence; a text without
    words, or none at all, gives an empty set.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    factors = _odd_numbers(width, 1000 + width)
    n = len(words) - width + 1
    mixed = hashed[:n] * factors[0]
    for k in range(1, width):
        mixed += hashed[k : k + n] * factors[k]
    mixed ^= mixed >> _SHIFT
    mixed *= _MIX
    return np.unique(mixed)


class MinHasher:
    """`count` independent 32-bit min-hashes of a shingle set."""

    def __init__(self, count: int, seed: int = 7):
        self.first = _odd_numbers(count, seed)[:, None]
        self.second = _odd_numbers(count, seed + 1)[:, None]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.first), np.iinfo(np.uint64).max, np.uint64)
        # In blocks, so that a very long text needs little memory.
        for at in range(0, len(shingles), 8192):
            mixed = shingles[None, at : at + 8192] * self.first
            mixed ^= mixed >> _SHIFT
            mixed *= self.second
            np.minimum(least, mixed.min(axis=1), out=least)
        return (least >> _SHIFT).astype(np.uint32).view(np.int32)
