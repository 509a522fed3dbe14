"""Keyword lists: comma-separated tokens per category.

Tokens are kept exactly as written: no trimming, no case folding, and empty
pieces count ('a,,b' gives 'a', '' and 'b'; '' gives one ''). A NULL list gives
no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def token_explode(lists: DataFrame) -> DataFrame:
    """``(type, u)`` per comma-separated piece of ``value``; repeats kept."""
    return lists.select("type", F.explode(F.split(F.col("value"), ",", -1)).alias("u"))


def token_union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Tokens of both tables stacked, duplicates kept."""
    return token_explode(a).unionByName(token_explode(b))


def token_union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct ``(type, u)`` pairs found in either table; case and blanks matter."""
    return token_union_all(a, b).distinct()
