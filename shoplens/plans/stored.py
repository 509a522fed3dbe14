"""Batch jobs that write stored outputs: the access-log table and keyed records.

Writers replace what an earlier run over the same input left (overwrite mode),
so a rerun never duplicates. The report functions at the bottom write into a
fresh folder under the session's work folder and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.batching import utc_day
from shoplens.functions.records import decode_value
from shoplens.operators.parse import access_log, is_malformed
from shoplens.plans import reports
from shoplens.schemas import ACCESS_LOG_COLUMNS
from shoplens.sources import records as rec
from shoplens.sources.tables import read_feeds
from shoplens.sources.workspace import fresh_dir

TABLE_COLUMNS = [*ACCESS_LOG_COLUMNS, "day"]
QUARANTINE_COLUMNS = ["feed", "line_id", "value"]


def split_parsed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines; return (good rows with ``day``, malformed rows with the raw ``value``)."""
    parsed = access_log(lines, keep_value=True)
    bad = is_malformed()
    good = parsed.where(~bad).withColumn("day", utc_day("access_time"))
    return good, parsed.where(bad)


def write_access_log_table(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Store parsed lines partitioned by UTC day and quarantine malformed ones.

    Every line lands in exactly one of the two; a rerun replaces both outputs.
    """
    good, bad = split_parsed(lines)
    good.select(*TABLE_COLUMNS).write.mode("overwrite").partitionBy("day").parquet(table_path)
    bad.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_path)


def read_access_log_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored access-log table in its column order (``day`` recovered from the folders)."""
    return spark.read.parquet(table_path).select(*TABLE_COLUMNS)


def publish_records(records: DataFrame, sink: str) -> None:
    """Write keyed records to a record folder, replacing an earlier run's output."""
    rec.write_record_folder(records.select(*rec.RECORD_COLUMNS), sink)


def decode_record_folder(spark: SparkSession, path: str) -> DataFrame:
    """Records of a folder decoded into ``signal, user_id, product_id, items, browsing_time``."""
    raw = rec.read_record_folder(spark, path)
    decoded = raw.select(
        F.col("key").cast("string").alias("user_id"), decode_value(F.col("value").cast("string")).alias("_v")
    )
    return decoded.select(
        F.col("_v.signal").alias("signal"),
        "user_id",
        F.col("_v.product_id").alias("product_id"),
        F.col("_v.items").alias("items"),
        F.col("_v.browsing_time").alias("browsing_time"),
    )


# ---- reports over stored outputs -------------------------------------------


def access_log_table(spark: SparkSession, root: str) -> DataFrame:
    """Store both feeds as a day-partitioned access-log table plus quarantine; return the table."""
    base = fresh_dir(spark, "access-log")
    write_access_log_table(read_feeds(spark, root), f"{base}/table", f"{base}/quarantine")
    return read_access_log_table(spark, f"{base}/table")


def publish_records_batch(spark: SparkSession, root: str) -> DataFrame:
    """Publish the interest records of both feeds to a record folder; return what it holds."""
    sink = fresh_dir(spark, "records")
    publish_records(reports.encode_records(spark, root), sink)
    return rec.record_text(rec.read_record_folder(spark, sink))


def records_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the interest records, read the folder back and decode every record."""
    sink = fresh_dir(spark, "records")
    publish_records(reports.encode_records(spark, root), sink)
    return decode_record_folder(spark, sink)
