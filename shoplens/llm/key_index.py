"""A minimal perfect hash from 64-bit keys to 0 .. n-1, in about three bits a key.

Each level has twice as many places as keys. A key that has its place to itself stays;
the others go on to the next level. A key's number is the count of taken places before
its own, so that looking it up takes constant time and needs no stored keys.
"""

from __future__ import annotations

import numpy as np

from shoplens.llm.rolling import mixed

LEVEL_SEED = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys.view(np.uint64) + np.uint64((level + 1) * LEVEL_SEED % (1 << 64))) % np.uint64(size)).astype(np.int64)


class KeyIndex:
    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        taken = [np.unpackbits(x) for x in levels]
        ends = np.cumsum([int(x.sum()) for x in taken])
        self.ranks = [np.cumsum(x) - 1 + before for x, before in zip(taken, np.r_[0, ends])]
        self.taken = taken

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyIndex:
        """An index of distinct keys."""
        levels = []
        while len(keys):
            size = (2 * len(keys) + 7) // 8 * 8
            places = _places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(np.packbits(alone))
            keys = keys[~alone[places]]
        return cls(levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        levels, at = [], 0
        while at < len(data):
            size = int.from_bytes(data[at : at + 8], "little")
            levels.append(np.frombuffer(data, np.uint8, size, at + 8))
            at += 8 + size
        return cls(levels)

    def to_bytes(self) -> bytes:
        return b"".join(len(x).to_bytes(8, "little") + x.tobytes() for x in self.levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for other keys any number, or -1."""
        found = np.full(len(keys), -1)
        rest = np.arange(len(keys))
        for level, (taken, ranks) in enumerate(zip(self.taken, self.ranks)):
            places = _places(keys[rest], level, len(taken))
            here = taken[places] == 1
            found[rest[here]] = ranks[places[here]]
            rest = rest[~here]
        return found
