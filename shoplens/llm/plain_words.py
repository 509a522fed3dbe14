"""Words of a text as bytes: runs of digits, letters and characters beyond ASCII, A-Z in lower case."""

from __future__ import annotations

import numpy as np

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Letters in lower case and a space for every byte that belongs to no word.
_TABLE = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; NULL has none."""
    return text.translate(_TABLE).split() if text else []


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each of a text's words starts and ends, in bytes."""
    inside = np.frombuffer(b" " + text.translate(_TABLE) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]
