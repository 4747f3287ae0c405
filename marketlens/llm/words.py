"""Words of a text and their hashes.

A word is a run of bytes without space, tab, line feed, vertical tab, form
feed or carriage return, which is what ``bytes.split()`` gives.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd, so that it has an inverse among 64-bit integers.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class RollingHash:
    """Rabin-Karp hashes of every run of ``k`` consecutive word hashes.

    Sums wrap at 64 bits. Powers of the multiplier are kept up to the longest
    text seen.
    """

    def __init__(self, multiplier: int = MULTIPLIERS[0]):
        self.multiplier = multiplier
        self.inverse = pow(multiplier, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            size = max(n, 2 * len(self.powers))
            for name, base in (("powers", self.multiplier), ("inverses", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def __call__(self, values: np.ndarray, k: int) -> np.ndarray:
        n = len(values)
        if n < k:
            return np.empty(0, np.uint64)
        self._grow(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.inverses[:n], out=sums[1:])
        return (sums[k:] - sums[:-k]) * self.powers[:n - k + 1]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width and len(values) > span:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values
