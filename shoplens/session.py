"""A session configured for the analyses, for scripts and local runs.

On a cluster the session comes from ``spark-submit``; only the SQL settings
below matter to the library and can be applied to any session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL settings the analyses rely on: UTC for every time shown, adaptive execution
# for runtime re-planning (coalescing small shuffles, splitting skewed joins).
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_SETTINGS`` to an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shoplens") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
