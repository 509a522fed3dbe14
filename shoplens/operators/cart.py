"""Cart interest: which distinct products did each user add to or check in the cart?

Check actions (exact path ``CART_CHECK_PATH``) contribute every listed item; add
actions (exact path ``CART_ADD_PATH``) contribute their scalar ``product_id``.
Level, message, status, ``checked`` and ``quantity`` are ignored, so unticking
and failed requests count.

``cart_interest`` reads the events once: one ``explode`` over a per-row array
(the items of a check line, the product of an add line, nothing otherwise)
replaces a filtered union of two scans. The distinct is a partial hash
aggregate on the map side followed by one shuffle on (scope, user, product);
a hot user or product only contributes one row per distinct pair per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.views import complete_pairs, successful_lines
from shoplens.schemas import CART_ADD_PATH, CART_CHECK_PATH, CART_REMOVE_PATH


def check_actions(events: DataFrame) -> DataFrame:
    """Cart lines that check or uncheck items, by exact path."""
    return events.where(F.col("request_path") == F.lit(CART_CHECK_PATH))


def add_actions(events: DataFrame) -> DataFrame:
    """Cart lines that add a product, by exact path; a query string does not match."""
    return events.where(F.col("request_path") == F.lit(CART_ADD_PATH))


def check_pairs(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``(user_id, product_id)`` per listed item of each check action; duplicates kept."""
    pairs = check_actions(events).select(*carry, "user_id", F.explode("items").alias("product_id"))
    return complete_pairs(pairs)


def add_pairs(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``(user_id, product_id)`` per add action from the scalar product id; duplicates kept."""
    return complete_pairs(add_actions(events).select(*carry, "user_id", "product_id"))


def cart_products() -> Column:
    """The products of a check or add action, NULL for other lines."""
    path = F.col("request_path")
    return F.when(path == F.lit(CART_CHECK_PATH), F.col("items")).when(path == F.lit(CART_ADD_PATH), F.array("product_id"))


def all_pairs(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Check pairs and add pairs together, duplicates kept, from a single pass."""
    relevant = events.where(F.col("request_path").isin(CART_CHECK_PATH, CART_ADD_PATH))
    pairs = relevant.select(*carry, "user_id", F.explode(cart_products()).alias("product_id"))
    return complete_pairs(pairs)


def cart_interest(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(*scope, user_id, product_id)`` pairs from check and add actions."""
    return all_pairs(events, scope).distinct()


def cart_contents(events: DataFrame) -> DataFrame:
    """``user_id, product_id, quantity, checked, last_added`` of each product left in a cart.

    ``events`` are cart events with ``line_id`` and the whole ``line``: of equal lines, which
    are one action delivered again, only the first counts. Successful actions of known users
    apply in order of time and line. An add without a product or a quantity of 1 to 9 digits
    above zero is ignored, and so is a tick of a product that isn't in the cart.

    Actions on different products don't touch each other, so they are ordered per user and
    product, latest first: what lies before a product's last removal no longer counts.
    """
    path = F.col("request_path")
    add, check, remove = (path == p for p in (CART_ADD_PATH, CART_CHECK_PATH, CART_REMOVE_PATH))
    known = successful_lines(events).where((add | check | remove) & F.col("user_id").isNotNull() & F.col("access_time").isNotNull())
    action = ["user_id", "access_time", "request_path", "product_id", "items", "checked", "quantity"]
    once = known.groupBy(F.unhex(F.sha2("line", 256)).alias("_line"), *action).agg(F.min("line_id").alias("line_id"))
    pieces = F.when(add & F.col("quantity").rlike(r"\A[0-9]{1,9}\z"), F.col("quantity").try_cast("long"))
    ticked = F.when(check & F.col("checked").isin("true", "false"), F.col("checked") == "true")
    actions = once.select(
        "user_id",
        F.explode(F.when(add, F.array("product_id")).otherwise(F.array_distinct("items"))).alias("product_id"),
        F.struct("access_time", "line_id").alias("at"),
        remove.alias("removed"),
        F.when(pieces > 0, pieces).alias("added"),
        ticked.alias("ticked"),
    ).where(F.col("product_id").isNotNull() & (F.col("removed") | F.col("added").isNotNull() | F.col("ticked").isNotNull()))
    from_last = Window.partitionBy("user_id", "product_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    left = actions.withColumn("_gone", F.max("removed").over(from_last)).where(~F.col("_gone"))
    added, tick = F.when(F.col("added").isNotNull(), F.col("at")), F.when(F.col("ticked").isNotNull(), F.struct("at", "ticked"))
    carts = left.groupBy("user_id", "product_id").agg(
        F.sum("added").alias("quantity"), F.min(added).alias("_first"), F.max(added).alias("_last"), F.max(tick).alias("_tick")
    )
    return carts.where(F.col("quantity").isNotNull()).select(
        "user_id",
        "product_id",
        "quantity",
        F.when(F.col("_tick.at") > F.col("_first"), F.col("_tick.ticked")).alias("checked"),
        F.col("_last.access_time").alias("last_added"),
    )
