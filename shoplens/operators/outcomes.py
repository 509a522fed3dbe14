"""What came of each search: listed products that the user then viewed or put in the cart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _known(items: str) -> Column:
    """The distinct elements of a list that aren't NULL; none for NULL."""
    return F.array_distinct(F.filter(F.coalesce(items, F.array().cast("array<string>")), lambda x: x.isNotNull()))


def search_outcomes(searches: DataFrame, views: DataFrame, cart: DataFrame) -> DataFrame:
    """``line_id, user_id, listed, viewed, carted`` of each search with a user and a time.

    ``searches`` has ``line_id, user_id, access_time, items``; ``views`` and ``cart`` have
    ``user_id, product_id, access_time``. An action counts for the user's latest search, not
    later than itself, that lists the product; of searches in the same second for the one
    with the largest line. Searches and actions meet per user and product, one row for each
    second, so a busy user's rows are spread over their products.
    """
    known = searches.where(F.col("user_id").isNotNull() & F.col("access_time").isNotNull())
    listed = known.select("line_id", "user_id", "access_time", _known("items").alias("products"))

    def side(rows: DataFrame, line: str | None = None, viewed: bool = False, carted: bool = False) -> DataFrame:
        search = F.col(line) if line else F.lit(None).cast("long")
        return rows.select("user_id", "product_id", "access_time", search.alias("search"), F.lit(viewed).alias("viewed"), F.lit(carted).alias("carted"))

    offers = side(listed.withColumn("product_id", F.explode("products")), "line_id")
    actions = side(views, viewed=True).unionByName(side(cart, carted=True)).where(F.col("access_time").isNotNull())
    seconds = offers.unionByName(actions).groupBy("user_id", "product_id", "access_time").agg(
        F.max("search").alias("search"), F.max("viewed").alias("viewed"), F.max("carted").alias("carted")
    )
    latest = F.last("search", ignorenulls=True).over(Window.partitionBy("user_id", "product_id").orderBy("access_time"))
    credited = seconds.withColumn("line_id", latest).where(F.col("line_id").isNotNull() & (F.col("viewed") | F.col("carted")))
    found = credited.groupBy("line_id", "product_id").agg(F.max("viewed").alias("viewed"), F.max("carted").alias("carted"))
    counts = found.groupBy("line_id").agg(F.count_if("viewed").alias("viewed"), F.count_if("carted").alias("carted"))
    return listed.join(counts, "line_id", "left").select(
        "line_id", "user_id", F.size("products").cast("long").alias("listed"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("viewed", "carted"))
    )


def search_word_products(searches: DataFrame, views: DataFrame) -> DataFrame:
    """``word, product_id, shown, opened``: how many searches with a word listed a product, and
    after how many of them the user opened it, for products opened at least once.

    ``searches`` has ``line_id, user_id, access_time, keyword_tokenizer, items``. A view counts
    for the same search as in ``search_outcomes``. That is the one right before it among the
    user's views and listings of the product, so a search led to a view if a view comes next.
    """
    known = searches.where(F.col("user_id").isNotNull() & F.col("access_time").isNotNull())
    offers = known.select("user_id", "access_time", "line_id", _known("keyword_tokenizer").alias("words"), F.explode(_known("items")).alias("product_id"))
    opened = views.where(F.col("access_time").isNotNull()).select("user_id", "access_time", "product_id")
    # Views have no search line, and come after the searches of the same second.
    in_order = Window.partitionBy("user_id", "product_id").orderBy("access_time", F.col("line_id").asc_nulls_last())
    rows = offers.unionByName(opened, allowMissingColumns=True).withColumn("_opened", F.lead(F.col("line_id").isNull(), 1, False).over(in_order))
    shown = rows.where(F.col("line_id").isNotNull()).select(F.explode("words").alias("word"), "product_id", "_opened")
    counts = shown.groupBy("word", "product_id").agg(F.count("*").alias("shown"), F.count_if("_opened").alias("opened"))
    return counts.where(F.col("opened") > 0)
