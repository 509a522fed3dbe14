"""Which new products should each user be shown, learned from what all users viewed?

Users and products get factors by implicit matrix factorization (Spark's ALS) over the
distinct pairs of users and viewed products; a product's score for a user is the product of
their factors.

The best products are found without scoring every product for every user. Products are
sorted by the length of their factors, and no score exceeds the product of both lengths. So
a user's search ends at the first product too short to enter the user's list. The result is
the same as if all had been scored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructType

from shoplens.operators.joins import join_small, measured

#: Products scored at a time, and products whose factors are sent to every executor at once (about 60 MB).
STEP, BLOCK = 2048, 500_000
FOUND = StructType().add("products", ArrayType(IntegerType())).add("scores", ArrayType(FloatType()))


def split_last_view(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs to learn from, and each user's last viewed product, held out.

    ``views`` has ``user_id, product_id, access_time, line_id, pos``, by the last three of
    which views are ordered, NULL first. Users with one product keep it to learn from.
    """
    pairs = views.groupBy("user_id", "product_id").agg(F.max(F.struct("access_time", "line_id", "pos")).alias("seen"))
    users = pairs.groupBy("user_id").agg(F.max_by("product_id", "seen").alias("held"), F.count("*").alias("n"))
    marked = pairs.join(users, "user_id").select("user_id", "product_id", ((F.col("n") > 1) & (F.col("held") == F.col("product_id"))).alias("out"))
    return marked.where("not out").drop("out"), users.where("n > 1").select("user_id", F.col("held").alias("product_id"))


def _numbered(pairs: DataFrame, column: str, number: str) -> DataFrame:
    """Each value of a column with a number of its own from 0, given out by every task for itself."""
    parts = measured(pairs.select(column).distinct().withColumn("_part", F.spark_partition_id()))
    sizes = parts.frame.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row for each task.
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    offsets = measured(sizes.select("_part", before.alias("_before")))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    numbered = join_small(parts.frame.withColumn("_own", own), offsets, ["_part"])
    return numbered.select(column, (F.col("_before") + F.col("_own")).cast("int").alias(number))


def best_products(users: np.ndarray, own: list[np.ndarray], numbers: np.ndarray, products: np.ndarray, lengths: np.ndarray, found: list, k: int) -> list:
    """Each user's ``k`` best ``(scores, numbers)`` among those ``found`` and the given products.

    ``products`` holds factors in rows, longest first, with their ``lengths``. ``own`` has the
    numbers of products that a user isn't to be shown.
    """
    reach = np.linalg.norm(users, axis=1)
    left = np.arange(len(users))
    for at in range(0, len(products), STEP):
        least = np.array([found[i][0][-1] if len(found[i][0]) == k else -np.inf for i in left])
        left = left[reach[left] * lengths[at] >= least]
        if not len(left):
            break
        some = numbers[at : at + STEP]
        for i, scores in zip(left, users[left] @ products[at : at + STEP].T):
            scores[np.isin(some, own[i])] = -np.inf
            best = np.argpartition(-scores, k - 1)[:k] if len(scores) > k else np.arange(len(scores))
            # Equal scores at the edge all take part, so that the numbers decide.
            best = np.flatnonzero(scores >= scores[best].min())
            best = best[scores[best] > -np.inf]
            scores, which = np.r_[found[i][0], scores[best]], np.r_[found[i][1], some[best]]
            order = np.lexsort((which, -scores))[:k]
            found[i] = scores[order], which[order]
    return found


def suggest(pairs: DataFrame, k: int = 10, rank: int = 8, iterations: int = 5, regularization: float = 0.1, weight: float = 1.0, seed: int = 7) -> DataFrame:
    """``user_id, rank, product_id, score``: the ``k`` best products for each user of ``pairs``.

    Only products of ``pairs`` are suggested, and none that the user has a pair with.
    """
    spark = pairs.sparkSession
    users, products = (measured(_numbered(pairs, c, n)) for c, n in (("user_id", "user"), ("product_id", "product")))
    coded = measured(join_small(join_small(pairs, products, ["product_id"]), users, ["user_id"]).select("user", "product")).frame
    if coded.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, product_id string, score double")
    model = ALS(
        rank=rank, maxIter=iterations, regParam=regularization, implicitPrefs=True, alpha=weight, seed=seed, userCol="user", itemCol="product", ratingCol="rating"
    ).fit(coded.withColumn("rating", F.lit(1.0)))
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    factors = measured(model.itemFactors.select("id", "features", length.alias("length")).orderBy(F.desc("length"), "id"))

    owned = coded.groupBy("user").agg(F.collect_set("product").alias("own"))
    found = model.userFactors.withColumnRenamed("id", "user").join(owned, "user").withColumn("found", F.lit(None).cast(FOUND))
    for block in _blocks(factors.frame.toLocalIterator(prefetchPartitions=True)):
        found = found.withColumn("found", _searching(spark.sparkContext.broadcast(block), k)("features", "own", "found"))
    listed = found.select("user", F.posexplode(F.arrays_zip("found.products", "found.scores")).alias("place", "one"))
    named = join_small(join_small(listed.withColumn("product", F.col("one.products")), products, ["product"]), users, ["user"])
    return named.select("user_id", (F.col("place") + 1).alias("rank"), "product_id", F.col("one.scores").cast("double").alias("score"))


def _blocks(rows: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers, factors and lengths of products, in blocks of ``BLOCK``."""
    some: list = []
    for row in rows:
        some.append((row.id, np.array(row.features, np.float32), row.length))
        if len(some) == BLOCK:
            yield tuple(map(np.array, zip(*some)))
            some = []
    if some:
        yield tuple(map(np.array, zip(*some)))


def _searching(block, k: int):
    # Sent by value, so that executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.pandas_udf(FOUND)
    def search(features: pd.Series, own: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        none = np.empty(0, np.float32), np.empty(0, np.int64)
        found = [none if p is None else (np.array(s, np.float32), np.array(p, np.int64)) for p, s in zip(before["products"], before["scores"])]
        numbers, factors, lengths = block.value
        users = np.array(features.tolist(), np.float32)
        # Rounding may lift a score a little over its bound.
        best = best_products(users, own.tolist(), numbers, factors, lengths * 1.00001, found, k)
        return pd.DataFrame({"products": [p.astype(np.int32) for _, p in best], "scores": [s for s, _ in best]})

    return search


def held_out_hits(suggested: DataFrame, held_out: DataFrame, pairs: DataFrame, k: int = 10) -> DataFrame:
    """One row: the products ``held_out``, those among their users' suggestions (``hits``), and
    those among the ``k`` products with most users that the user has no pair with (``popular``)."""
    # A user's own products may hold places in the list, so each list starts as long as the user's own plus k.
    order = Window.orderBy(F.desc("users"), "product_id")
    counts = pairs.groupBy("product_id").agg(F.count("*").alias("users"))
    places = measured(counts.withColumn("place", F.row_number().over(order)))
    own = join_small(pairs, places, ["product_id"]).select("user_id", F.col("place").alias("own_place"))
    asked = join_small(held_out, places, ["product_id"])
    ahead = asked.join(own, "user_id").groupBy("user_id", "place").agg(F.count_if(F.col("own_place") < F.col("place")).alias("own_ahead"))
    popular = ahead.agg(F.count_if(F.col("place") - F.col("own_ahead") <= k).alias("popular"))
    hits = held_out.join(suggested, ["user_id", "product_id"]).agg(F.count("*").alias("hits"))
    return held_out.agg(F.count("*").alias("held_out")).crossJoin(hits).crossJoin(popular)
