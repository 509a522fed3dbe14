"""Hashes of any stretch of a byte buffer, from one cumulative sum.

With ``P[i]`` the sum of ``code(byte j) * BASE**j`` over ``j < i``, modulo 2**64, the
stretch ``[a, b)`` has the hash ``(P[b] - P[a]) * BASE**-a``: equal bytes give equal
hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
#: A fixed odd 64-bit code for each byte value.
CODES = np.random.default_rng(20240304).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.empty(max(count, 1), np.uint64)
    out[0], filled = 1, 1
    while filled < count:
        step = min(filled, count - filled)
        out[filled : filled + step] = out[:step] * np.uint64(pow(base, filled, 1 << 64))
        filled += step
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class Stretches:
    """Hashes of stretches of one buffer."""

    _up = _powers(BASE, 1)
    _down = _powers(BASE, 1)

    def __init__(self, data: bytes):
        count = len(data) + 1
        if len(Stretches._up) < count:
            size = max(count, 1 << 19)
            Stretches._up = _powers(BASE, size)
            Stretches._down = _powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(count, np.uint64)
        np.cumsum(CODES[np.frombuffer(data, np.uint8)] * self._up[: count - 1], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length`` bytes, by its start."""
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * self._down[:count])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each stretch ``[start, end)``, its length included."""
        return mixed((self.sums[end] - self.sums[start]) * self._down[start] + (end - start).astype(np.uint64))
