"""Connected components of links between 64-bit ids, by alternating star contractions.

Each round replaces links by links to smaller ids, first from a node's larger
neighbours, then from its smaller ones, until nothing changes: every node then links to
its component's smallest id. Rounds grow with the logarithm of a component's size, not
with the length of its chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored


def _star(neighbours: DataFrame, larger: bool) -> DataFrame:
    least = neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    moved = neighbours.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root``: each id that has a link and the smallest id it can reach.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of an id to
    itself don't matter. Ids that are their own root aren't listed.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = stored(_star(_star(both, larger=True), larger=False), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
