"""Who was behind an anonymous line: the user seen nearest in time at the same address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.gaps import SESSION_PAUSE

# Seconds of one address that a window task orders.
SPAN = 6 * 3600


def identify_anonymous(events: DataFrame, within: int = SESSION_PAUSE, span: int = SPAN) -> DataFrame:
    """``line_id, user_id, seconds_apart`` of each line without a user, or with an empty one.

    ``events`` has ``line_id, user_id, remote_ip, access_time``; lines without an address or
    a time are left out. The user is that of the nearest line less than ``within`` seconds
    away at the same address: of two equally near the earlier, within a second the one with
    the largest line. Without such a line both columns are NULL.

    Lines meet by address and second first. Those seconds are then ordered within spans of
    time, so a busy address is spread over many tasks; users near the edge of a span are
    also seen in the next one.
    """
    named = F.coalesce(F.col("user_id") != "", F.lit(False))
    seconds = events.where(F.col("remote_ip").isNotNull() & F.col("access_time").isNotNull()).groupBy("remote_ip", "access_time").agg(
        F.max(F.when(named, F.struct("line_id", "user_id")))["user_id"].alias("_user"),
        F.collect_list(F.when(~named, F.col("line_id"))).alias("_lines"),
    )
    at, known = F.col("access_time"), F.col("_user").isNotNull()
    own = F.floor(at / span)
    seen_in = F.array_distinct(F.array(own, F.floor((at - within + 1) / span), F.floor((at + within - 1) / span)))
    spans = seconds.withColumn("_span", F.explode(F.when(known, seen_in).otherwise(F.array(own))))
    seen = F.when(known, F.struct("access_time", "_user"))
    so_far = Window.partitionBy("remote_ip", "_span").rowsBetween(Window.unboundedPreceding, 0)
    nearest = spans.select(
        "*",
        F.last(seen, ignorenulls=True).over(so_far.orderBy("access_time")).alias("_before"),
        F.last(seen, ignorenulls=True).over(so_far.orderBy(F.desc("access_time"))).alias("_after"),
    ).where(F.col("_span") == own)
    # Structs compare by distance first, then the earlier side.
    sides = F.array(
        F.when(F.col("_before").isNotNull(), F.struct((at - F.col("_before.access_time")).alias("apart"), F.lit(0).alias("side"), F.col("_before._user").alias("user"))),
        F.when(F.col("_after").isNotNull(), F.struct((F.col("_after.access_time") - at).alias("apart"), F.lit(1).alias("side"), F.col("_after._user").alias("user"))),
    )
    best = F.array_min(F.filter(sides, lambda side: side["apart"] < within))
    found = nearest.select(F.explode("_lines").alias("line_id"), best.alias("_best"))
    return found.select("line_id", F.col("_best.user").alias("user_id"), F.col("_best.apart").alias("seconds_apart"))
