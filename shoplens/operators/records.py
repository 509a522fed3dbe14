"""Keyed interest records: encode for a topic, decode, and read up to an end marker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.records import decode_value, json_object, utf8_text
from shoplens.operators.joins import DEFAULT_BROADCAST_ROWS, Measured, join_small, measured
from shoplens.schemas import INTEREST_TOPIC, SIGNAL_SEARCH


def search_value() -> Column:
    """Value of a search record: ``{"items": [...], "browsing_time": n}``."""
    return json_object(items=F.col("items"), browsing_time=F.col("browsing_time"))


def product_value() -> Column:
    """Value of a detail or cart record: ``{"product_id": p}``."""
    return json_object(product_id=F.col("product_id"))


def tagged_value() -> Column:
    """Value of a combined-feed record, tagged with its signal.

    Search rows: ``{"signal", "items", "browsing_time"}``; detail and cart rows:
    ``{"signal", "product_id"}``. NULL members are written as null.
    """
    search = json_object(signal=F.col("signal"), items=F.col("items"), browsing_time=F.col("browsing_time"))
    product = json_object(signal=F.col("signal"), product_id=F.col("product_id"))
    return F.when(F.col("signal") == F.lit(SIGNAL_SEARCH), search).otherwise(product)


def keyed_records(rows: DataFrame, value: Column, carry: list[str] | None = None, topic: str = INTEREST_TOPIC) -> DataFrame:
    """``(*carry, topic, key, value)``: one record per row, keyed by ``user_id`` as text."""
    return rows.select(
        *(carry or []),
        F.lit(topic).alias("topic"),
        F.col("user_id").cast("string").alias("key"),
        value.alias("value"),
    )


def encode_records(feed: DataFrame, carry: list[str] | None = None, topic: str = INTEREST_TOPIC) -> DataFrame:
    """Records of the combined interest feed (rows with ``signal``), one per row."""
    return keyed_records(feed, tagged_value(), carry, topic)


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records with text key and value and the typed interest fields of the value."""
    text = utf8_text("value")
    decoded = records.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        text.alias("value_text"),
    ).withColumn("_v", decode_value("value_text"))
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "key",
        "value_text",
        F.col("_v.items").alias("items"),
        F.col("_v.browsing_time").alias("browsing_time"),
        F.col("_v.product_id").alias("product_id"),
        F.col("_v.signal").alias("signal"),
    )


def is_end_marker(key: Column | str = "key") -> Column:
    """A key equal to 'end' in any letter case ('end ' and NULL are not markers)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.lower(key) == F.lit("end")


def first_markers(records: DataFrame) -> DataFrame:
    """Smallest end-marker offset per (topic, partition); one row per partition at most."""
    return (
        records.where(is_end_marker(utf8_text("key")))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_stop"))
    )


def measured_stops(markers: DataFrame) -> Measured:
    """Stop offsets per (topic, partition), computed once and counted for the join."""
    return measured(markers.select(F.col("topic").alias("_mt"), F.col("partition").alias("_mp"), "_stop"))


def cut_at_stops(records: DataFrame, stops: Measured, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Records before their partition's stop offset; partitions without one keep everything.

    The stop table has one row per topic partition, so it is broadcast (after a
    size check) and the record side is never shuffled.
    """
    cond = (records["topic"] == stops.frame["_mt"]) & (records["partition"] == stops.frame["_mp"])
    joined = join_small(records, stops, cond, "left", max_broadcast_rows)
    kept = joined.where(F.col("_stop").isNull() | (F.col("offset") < F.col("_stop")))
    return kept.drop("_mt", "_mp", "_stop")


def before_markers(records: DataFrame, markers: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Records before the first marker of their partition (see ``cut_at_stops``)."""
    return cut_at_stops(records, measured_stops(markers), max_broadcast_rows)


def until_end_marker(records: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each partition's records before its first end marker, key and value as text."""
    kept = before_markers(records, first_markers(records), max_broadcast_rows)
    return kept.select(
        "topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value")
    )
