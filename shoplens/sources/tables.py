"""Readers for the stored tables the analyses start from.

Every reader takes the folder that holds the tables and returns a lazy DataFrame
over one Parquet table, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import SEARCH_FEED, SHOP_FEED

FEED_TABLES = {SEARCH_FEED: "search_lines", SHOP_FEED: "shop_lines"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Raw lines of one feed: ``feed, line_id, arrived_at, value``."""
    lines = read_table(spark, root, FEED_TABLES[feed])
    return lines.select(F.lit(feed).alias("feed"), "line_id", "arrived_at", "value")


def read_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Both raw feeds stacked, tagged ``search`` and ``shop``; line ids never coincide."""
    return read_feed(spark, root, SEARCH_FEED).unionByName(read_feed(spark, root, SHOP_FEED))


def read_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Keyed records as a topic delivers them: topic, partition, offset, key, value, timestamp."""
    return read_table(spark, root, "topic_records")


def read_visit_log(spark: SparkSession, root: str) -> DataFrame:
    """Visits with text times: access_time, user_name, items."""
    return read_table(spark, root, "visit_log")


def read_token_lists(spark: SparkSession, root: str, which: str) -> DataFrame:
    """A keyword-list table (``a`` or ``b``): type, value."""
    return read_table(spark, root, f"token_lists_{which}")
