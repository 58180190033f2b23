"""A minimal perfect hash over distinct 64-bit keys.

Keys are hashed into a bit array per level; keys that meet another one there go on to the next level. A key's
number is the count of set bits before its own, so n keys get the numbers 0 to n - 1. The counts before every 64th bit
are kept, so a look-up reads one word of bits and one count per level, however many keys there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bits per key and level.
ROOM = 2


class PerfectHash(NamedTuple):
    """Bits in each level, the bits of all levels in 64-bit words, and the number of set bits before each word."""

    sizes: np.ndarray
    words: np.ndarray
    ranks: np.ndarray


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """What the index keeps of each key to tell strangers apart."""
    return mixed(keys, 1_000_003).astype(np.uint32)


def build(keys: np.ndarray) -> PerfectHash:
    """The hash of distinct ``keys``."""
    levels = []
    while len(keys):
        size = ROOM * len(keys) + 1
        slot = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(slot, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[slot]]
    bits = np.concatenate([*levels, np.zeros(-sum(map(len, levels)) % 64, bool)])
    words = np.packbits(bits, bitorder="little").view("<u8")
    ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
    return PerfectHash(np.array([len(x) for x in levels], "<u4"), words, ranks.astype("<u4"))


def numbers(index: PerfectHash, keys: np.ndarray) -> np.ndarray:
    """The number of each key; a key that was not built in gets -1 or the number of another."""
    found = np.full(len(keys), -1, np.int64)
    rows, begin = np.arange(len(keys)), 0
    for seed, size in enumerate(index.sizes.tolist()):
        at = begin + (mixed(keys[rows], seed) % np.uint64(size)).astype(np.int64)
        word, bit = index.words[at // 64], np.uint64(1) << (at % 64).astype(np.uint64)
        here = (word & bit) > 0
        found[rows[here]] = (index.ranks[at // 64] + np.bitwise_count(word & (bit - np.uint64(1))))[here]
        rows, begin = rows[~here], begin + size
    return found
