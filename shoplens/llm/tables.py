"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.joins import Measured
from shoplens.sources.workspace import fresh_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read back.

    Later steps start from the files, so a lost executor costs a reread and not the
    steps before.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, name: str, entries: str | None = None) -> Measured:
    """``df`` stored and counted, for ``join_small``; executors keep none of it in memory.

    Rows with a list count as many as it has ``entries``, so that the limit on what is
    broadcast holds for these tables too.
    """
    table = stored(df, name)
    return Measured(table, table.count() if entries is None else table.agg(F.sum(F.size(entries) + 1)).first()[0] or 0)


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
