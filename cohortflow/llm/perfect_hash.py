"""Minimal perfect hash functions: n keys to the numbers 0 to n - 1 in a few bits a key.

Keys are pairs of 64-bit hashes.  A first bit array has one and a half bits for each key; a
key that is alone at its place sets the bit, and the others go on to a next, smaller array.
The number of set bits before a key's own is its index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits a key in each array.
ROOM = 1.5
MIX = np.uint64(0x9E3779B97F4A7C15)


def _places(a: np.ndarray, b: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Where the keys belong in the array of a level; unequal keys part at some level."""
    x = (a + b * np.uint64(2 * level + 1)) * MIX
    return ((x ^ (x >> np.uint64(32))) * MIX >> np.uint64(8)) % np.uint64(bits)


@dataclass
class PerfectHash:
    """Bit arrays, one after the other as 64-bit words, and the number of words of each."""

    words: np.ndarray
    sizes: np.ndarray

    def __post_init__(self):
        held = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(held) - held

    def index(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for keys that it wasn't built from."""
        found, left, first = np.full(len(a), -1, np.int64), np.arange(len(a)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = _places(a[left], b[left], level, 64 * size)
            word, bit = first + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (self.words[word] >> bit & np.uint64(1)).astype(bool)
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            left, first = left[~hit], first + size
        return found


def build(a: np.ndarray, b: np.ndarray) -> PerfectHash:
    """The function for keys (a, b), which must differ from each other."""
    parts, level = [], 0
    while len(a):
        size = int(ROOM * len(a)) // 64 + 1
        at = _places(a, b, level, 64 * size).astype(np.int64)
        alone = np.bincount(at, minlength=64 * size) == 1
        parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
        a, b, level = a[~alone[at]], b[~alone[at]], level + 1
    return PerfectHash(np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.array([len(p) for p in parts], np.int64))
