"""A minimal perfect hash: n known keys get the numbers 0 to n - 1.

Keys that fall alone into a cell of a bit array keep it; the others go on to
the next, smaller array. A key's number is the count of taken cells before its
own, so the hash takes about three bits a key besides the running counts.
"""

from __future__ import annotations

import numpy as np

from hoptime.llm.rolling import mix

WORD = np.uint64(63)


class PerfectHash:
    """Numbers for distinct unsigned 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # cells, taken cells as bits, those before each word
        left, before = keys.astype(np.uint64), 0
        while len(left):
            words = -(-2 * len(left) // 64)
            at = (mix(left, len(self.levels)) % np.uint64(words * 64)).astype(np.int64)
            alone = np.bincount(at, minlength=words * 64) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            taken = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((words, bits, before + np.cumsum(taken) - taken))
            before += int(taken.sum())
            left = left[~alone[at]]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. An unknown key gets -1 or the number of another key."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (words, bits, before) in enumerate(self.levels):
            at = mix(keys[left], level) % np.uint64(words * 64)
            word = (at >> np.uint64(6)).astype(np.int64)
            below = bits[word] & ((np.uint64(1) << (at & WORD)) - np.uint64(1))
            found = (bits[word] >> (at & WORD)) & np.uint64(1) == 1
            out[left[found]] = (before[word] + np.bitwise_count(below))[found]
            left = left[~found]
        return out
