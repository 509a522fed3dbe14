"""Joins against small derived tables, broadcast only behind a size check.

A derived table (hot keys, end markers per topic partition) is usually tiny,
but its size is only known once it has been computed. ``measured`` computes it
once, keeps it (memory, spilling to disk; lost blocks are recomputed from
lineage) and counts its rows. ``join_small`` then broadcasts it only when the
count is within the limit and otherwise falls back to a shuffle join, which
adaptive execution can still split when a key is skewed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor by default (a few tens of MB at most
# for the narrow tables joined here).
DEFAULT_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Measured:
    """A small derived table, computed once, with its exact row count."""

    frame: DataFrame
    rows: int


def measured(df: DataFrame) -> Measured:
    """Compute ``df`` once, keep it, and count its rows."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return Measured(kept, kept.count())


def join_small(
    big: DataFrame,
    small: Measured,
    on: Column | list[Column] | list[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with a measured table: broadcast if it has at most ``max_rows`` rows,
    else a shuffle join."""
    side = F.broadcast(small.frame) if small.rows <= max_rows else small.frame
    return big.join(side, on, how)


def null_safe_keys(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Equality on every (left, right) column pair where NULL equals NULL."""
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol].eqNullSafe(right[rcol])
        cond = term if cond is None else cond & term
    return cond
