"""Keyed record sinks and sources: a Kafka topic, or a record folder with the same columns.

A record is ``(topic, key, value)`` with UTF-8 bytes for key and value, the
layout Spark's Kafka connector reads and writes. A record folder stores the same
columns as Parquet, for offline runs and for consumers without a broker. Every
writer runs on the executors in parallel; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_COLUMNS = ["topic", "key", "value"]

RECORD_FOLDER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def as_record_bytes(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(topic, key, value, *keep)`` with key and value as UTF-8 bytes."""
    return records.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        *(keep or []),
    )


def write_record_folder(records: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write records to a folder, replacing what a previous run left there.

    ``partition_by`` adds partition columns (for instance a batch id) so one run
    can replace its own part of the folder only, with dynamic partition overwrite.
    """
    extra = partition_by or []
    writer = as_record_bytes(records, extra).write.mode("overwrite")
    if extra:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*extra)
    writer.parquet(path)


def read_record_folder(spark: SparkSession, path: str) -> DataFrame:
    """Records of a folder written by ``write_record_folder``: topic, key, value as bytes."""
    return spark.read.parquet(path)


def record_text(records: DataFrame) -> DataFrame:
    """``(topic, key, value)`` with key and value decoded as UTF-8 text."""
    return records.select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def kafka_options(servers: str, **extra: str) -> dict[str, str]:
    """Connector options for a broker list; ``extra`` adds ``kafka.*`` client settings
    (acks, security protocol, SASL) as given."""
    opts = {"kafka.bootstrap.servers": servers}
    opts.update(extra)
    return opts


def write_topic(records: DataFrame, servers: str, **options: str) -> None:
    """Publish records to Kafka with Spark's connector (each record carries its topic).

    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    as_record_bytes(records).write.format("kafka").options(**kafka_options(servers, **options)).save()


def read_topic(
    spark: SparkSession, servers: str, topic: str, starting: str = "earliest", **options: str
) -> DataFrame:
    """A bounded read of a Kafka topic: topic, partition, offset, key, value, timestamp."""
    return (
        spark.read.format("kafka")
        .options(**kafka_options(servers, **options))
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def read_topic_stream(
    spark: SparkSession, servers: str, topic: str, starting: str = "latest", **options: str
) -> DataFrame:
    """A Kafka topic as a stream; a live consumer starts at the latest offsets."""
    return (
        spark.readStream.format("kafka")
        .options(**kafka_options(servers, **options))
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
