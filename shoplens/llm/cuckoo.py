"""A cuckoo filter: a set of 64-bit hashes that supports deletion and may answer yes wrongly.

Each hash leaves a 32-bit tag in one of two buckets. The table doubles as it fills, so that
adding never fails. The bits that a bucket's number gains then come from the tag, so tags
move without their hashes, and equal tags in the same buckets stay interchangeable: taking
out either leaves the other to be found.
"""

from __future__ import annotations

import numpy as np

PLACES = 4
MOVES = 200
LEAST = 256


def _tag(hashes):
    return np.maximum(hashes >> np.uint64(32), np.uint64(1)).astype(np.uint32)


def _gained(tag):
    """The bits by which a tag's buckets are told apart in a table that has doubled."""
    return (tag.astype(np.uint64) * np.uint64(0x9E3779B1)) >> np.uint64(32)


class CuckooFilter:
    """A table of tags, 0 for a free place; ``base`` is how many buckets it began with."""

    def __init__(self, table: np.ndarray | None = None, base: int = 0):
        self.table, self.base = table, base

    @classmethod
    def from_bytes(cls, data: bytes | None) -> CuckooFilter:
        if not data:
            return cls()
        base, size = np.frombuffer(data, "<u8", 2).tolist()
        return cls(np.frombuffer(data, "<u4", offset=16).reshape(size, -1).copy(), base)

    def to_bytes(self) -> bytes:
        return b"" if self.table is None else np.array([self.base, len(self.table)], "<u8").tobytes() + self.table.astype("<u4").tobytes()

    def _first(self, hashes, tag):
        # The lowest bits may be the same in all hashes, where these are dealt out by them.
        low = (hashes >> np.uint64(16)) & np.uint64(self.base - 1)
        return low + np.uint64(self.base) * (_gained(tag) & np.uint64(len(self.table) // self.base - 1))

    def _other(self, bucket, tag):
        return bucket ^ (((tag.astype(np.uint64) * np.uint64(0x5BD1E995)) >> np.uint64(8) | np.uint64(1)) & np.uint64(self.base - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        if self.table is None:
            return np.zeros(len(hashes), bool)
        tag = _tag(hashes)
        first = self._first(hashes, tag)
        return (self.table[first] == tag[:, None]).any(axis=1) | (self.table[self._other(first, tag)] == tag[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Add each hash once more; a hash added twice must be removed twice."""
        if not len(hashes):
            return
        if self.table is None:
            self.base = 1 << (max(LEAST, 2 * len(hashes) // PLACES) - 1).bit_length()
            self.table = np.zeros((self.base, PLACES), np.uint32)
        random = np.random.default_rng(len(hashes))
        for tag, value in zip(_tag(hashes), hashes):
            self._place(tag, self._first(value, tag), random)

    def _place(self, tag, bucket, random) -> None:
        """Put a tag into one of its buckets, moving others; without a free place the table grows."""
        while True:
            for _ in range(MOVES):
                for choice in (bucket, self._other(bucket, tag)):
                    free = np.flatnonzero(self.table[choice] == 0)
                    if len(free):
                        self.table[choice, free[0]] = tag
                        return
                if (self.table[[bucket, choice]] == tag).all():
                    # More room for equal tags, which doubling would not part.
                    self.table = np.pad(self.table, ((0, 0), (0, PLACES)))
                    continue
                place = random.integers(self.table.shape[1])
                tag, self.table[choice, place] = self.table[choice, place], tag
                bucket = self._other(choice, tag)
            bucket += np.uint64(len(self.table)) * self._moves_up(tag)
            self._double()

    def _moves_up(self, tags):
        """1 for tags that go to the new half when the table doubles."""
        return (_gained(tags) // np.uint64(len(self.table) // self.base)) & np.uint64(1)

    def _double(self) -> None:
        up = self._moves_up(self.table) == 1
        self.table = np.concatenate([np.where(up, 0, self.table), np.where(up, self.table, 0)]).astype(np.uint32)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one tag for each hash; hashes must have been added."""
        if self.table is None:
            return
        for tag, value in zip(_tag(hashes), hashes):
            first = self._first(value, tag)
            for bucket in (first, self._other(first, tag)):
                held = np.flatnonzero(self.table[bucket] == tag)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
