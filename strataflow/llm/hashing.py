"""64-bit hashes of many substrings of one byte string at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base^0 up to base^n modulo 2^64, from a table that grows when needed."""
    if len(_powers[base]) <= n:
        size = 1 << max(16, int(n).bit_length())
        _powers[base] = np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)), dtype=np.uint64)
    return _powers[base][: n + 1]


class Substrings:
    """A running sum of byte * BASE^i, from which any substring's hash is one difference,
    shifted back to the start and mixed."""

    def __init__(self, data: np.ndarray):
        self.back = _powers_of(INVERSE, len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(data))[:-1], dtype=np.uint64, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hashes of all substrings of this length."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length])


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
