"""Item-detail views: which products did each user view successfully?

The view operators are narrow (filter and generate): they never shuffle and run
in the same stage as the scan and the parse. Only the rankings and the per-batch
preview shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.gaps import DEFAULT_ROWS_PER_SLICE, SESSION_PAUSE, previous_in_order
from shoplens.schemas import DETAIL_PATH


def is_successful(level: str = "log_level", message: str = "message") -> Column:
    """Level exactly 'INFO' and message exactly 'OK' (case-sensitive, untrimmed)."""
    return (F.col(level) == F.lit("INFO")) & (F.col(message) == F.lit("OK"))


def successful_lines(events: DataFrame) -> DataFrame:
    """Lines logged as successful; status, path and payload are not looked at."""
    return events.where(is_successful())


def item_explode(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``items`` with its zero-based ``pos``; NULL or empty arrays give none."""
    return events.select(*carry, F.posexplode("items").alias("pos", "product_id"), "user_id").select(
        *carry, "pos", "user_id", "product_id"
    )


def complete_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs with a NULL user or product; empty strings stay."""
    return pairs.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


def detail_views(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``(*carry, user_id, product_id)`` per listed item of each successful line; duplicates kept."""
    ok = successful_lines(events)
    pairs = ok.select(*carry, "user_id", F.explode("items").alias("product_id"))
    return complete_pairs(pairs)


def top_products(views: DataFrame, n: int = 10) -> DataFrame:
    """``day, product_id, views, rank``: each day's ``n`` most viewed products, ties sharing a rank.

    Views are counted before they are ranked, so a day's window holds a row for each product.
    """
    counts = views.groupBy("day", "product_id").agg(F.count("*").alias("views"))
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("views"))))
    return ranked.where(F.col("rank") <= F.lit(n))


def is_product_page(path: str = "request_path") -> Column:
    """The path of a product's own page, with or without a query string."""
    return F.substring_index(path, "?", 1) == DETAIL_PATH


def opened_next(
    views: DataFrame, n: int = 10, pause: int = SESSION_PAUSE, rows_per_slice: int | None = DEFAULT_ROWS_PER_SLICE
) -> DataFrame:
    """``product_id, rank, next_product_id, users, moves``: the ``n`` products that most users
    open right after each product, less than ``pause`` seconds later.

    ``views`` has ``user_id, product_id, access_time, line_id, pos``, with no NULL. Of equal
    numbers of users more moves win, then the smaller id. Moves are counted per user before
    they are ranked, so a product's window holds a row for each product opened after it.
    """
    order = ["access_time", "line_id", "pos"]
    seen = views.withColumn("_seen", F.struct("product_id", "access_time"))
    steps = previous_in_order(seen, ["user_id"], order, "_seen", "_from", rows_per_slice)
    moved = (F.col("_from.product_id") != F.col("product_id")) & (F.col("access_time") - F.col("_from.access_time") < pause)
    pair = ["product_id", "next_product_id"]
    moves = steps.where(moved).select("user_id", F.col("_from.product_id").alias(pair[0]), F.col("product_id").alias(pair[1]))
    by_user = moves.groupBy(*pair, "user_id").agg(F.count("*").alias("moves"))
    counts = by_user.groupBy(*pair).agg(F.count("*").alias("users"), F.sum("moves").alias("moves"))
    best = Window.partitionBy("product_id").orderBy(F.desc("users"), F.desc("moves"), "next_product_id")
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(n))
    return ranked.select("product_id", "rank", "next_product_id", "users", "moves")


def preview_per_batch(views_by_batch: DataFrame, n: int = 100) -> DataFrame:
    """At most ``n`` rows of each ``batch_start`` (a bounded per-batch sample for inspection).

    ``row_number() <= n`` plans as a window group limit, so each task keeps at most
    ``n`` rows per batch before the shuffle.
    """
    w = Window.partitionBy("batch_start").orderBy("user_id", "product_id")
    return views_by_batch.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= F.lit(n)).drop("_n")
