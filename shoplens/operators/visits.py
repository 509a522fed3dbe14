"""Visits: stretches of a user's activity on both feeds without a long pause.

Visits found in separate parts of the log, such as micro-batches, can be merged in any
order: rows that arrive late lengthen a visit or join two into one. Times in the same slot
of one pause's length always belong to one visit, so rows are summed by slot first, and a
window over a user holds at most 48 rows for each day, however active the user is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.gaps import SESSION_PAUSE
from shoplens.schemas import CART_ADD_PATH, DETAIL_PATH, ORDER_PATH, SEARCH_FEED

VISIT_SCHEMA = "user_id string, visit_start long, session_time long, searches long, views long, carted long, orders long"
COUNTS = ["searches", "views", "carted", "orders"]


def visits(events: DataFrame) -> DataFrame:
    """``user_id, visit_start, session_time`` of each visit, and what the user did in it.

    ``events`` has ``feed, user_id, access_time, request_path``, a row for each line. Rows
    without a user or a time are left out; every level and message counts.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("access_time").isNotNull())
    shop, page = F.col("feed") != SEARCH_FEED, F.substring_index("request_path", "?", 1)
    did = {
        "searches": ~shop,
        "views": shop & (page == DETAIL_PATH),
        "carted": shop & (F.col("request_path") == CART_ADD_PATH),
        "orders": shop & (page == ORDER_PATH),
    }
    single = known.select(
        "user_id",
        F.col("access_time").alias("visit_start"),
        F.lit(0).cast("long").alias("session_time"),
        *(F.when(did[c], 1).otherwise(0).cast("long").alias(c) for c in COUNTS),
    )
    return merged_visits(single)


def merged_visits(parts: DataFrame, pause: int = SESSION_PAUSE) -> DataFrame:
    """One row per visit from visits found in separate parts of the log."""
    sums = [F.sum(c).alias(c) for c in COUNTS]
    slots = parts.groupBy("user_id", F.floor(F.col("visit_start") / pause).alias("_slot")).agg(
        F.min("visit_start").alias("_from"), F.max(F.col("visit_start") + F.col("session_time")).alias("_to"), *sums
    )
    by_time = Window.partitionBy("user_id").orderBy("_from")
    before = F.max("_to").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("_before").isNull() | (F.col("_from") - F.col("_before") >= pause)
    start = F.max(F.when(begins, F.col("_from"))).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    placed = slots.withColumn("_before", before).withColumn("visit_start", start)
    return placed.groupBy("user_id", "visit_start").agg((F.max("_to") - F.col("visit_start")).alias("session_time"), *sums)
