"""Micro-batch scoping for tables.

A streaming job evaluates each micro-batch alone. To reproduce that on a stored
table, lines are tagged with the start of the fixed interval (counted from the
Unix epoch) in which they arrived; the interval start then joins the grouping
keys of every window and distinct, so one table query computes all batches at
once and shuffles by (batch, key) instead of looping over batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import BATCH_SECONDS


def interval_start(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the ``seconds``-long epoch interval holding timestamp ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))
