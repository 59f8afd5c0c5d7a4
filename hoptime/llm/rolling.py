"""Hashes of any part of a byte string, from one pass over it.

Every byte is worth a random number times a power of an odd multiplier, so
differences of running sums give the same hash for the same bytes wherever
they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
WORTH = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)


class Powers:
    """Powers of the multiplier and of its inverse, as many as were needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            inverse = pow(BASE, -1, 1 << 64)
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, np.uint64(x), dtype=np.uint64)]),
                           dtype=np.uint64) for x in (BASE, inverse))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Substrings:
    """Hashes of substrings of one byte buffer."""

    def __init__(self, data: np.ndarray):
        up, self.down = POWERS.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(WORTH[data] * up[:len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def unmixed(self, length: int) -> np.ndarray:
        """For the ``length`` bytes from every place on where they fit, a number whose upper bits serve as their hash."""
        n = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:n]) * self.down[:n]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; ASCII white space divides them."""
    edge = np.zeros(len(data) + 2, dtype=np.int8)
    edge[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = np.diff(edge)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[first], np.diff(np.append(first, len(values)))
