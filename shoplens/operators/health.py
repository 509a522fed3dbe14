"""Traffic, server errors and slow responses of each page, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def service_health(lines: DataFrame) -> DataFrame:
    """``hour, path, requests, server_errors, duration_p95`` of parsed access-log lines.

    The path ends before its first '?'. ``duration_p95`` is exact: the smallest duration
    that at least 95% of the group's durations don't exceed. Lines are first counted for
    each duration, so a busy page costs as many rows as it has distinct durations.
    """
    status, duration = F.col("response_info_status"), F.col("response_info_duration")
    counts = lines.groupBy(
        F.timestamp_seconds(F.floor(F.col("access_time") / 3600) * 3600).alias("hour"),
        F.substring_index("request_path", "?", 1).alias("path"),
        F.when(duration.rlike(r"\A[0-9]{1,18}\z"), duration).cast("long").alias("duration"),
    ).agg(F.count("*").alias("requests"), F.count_if(status.rlike(r"\A5[0-9]{2}\z")).alias("server_errors"))
    group = Window.partitionBy("hour", "path")
    measured = F.when(F.col("duration").isNotNull(), F.col("requests"))
    reached = counts.withColumn("upto", F.sum(measured).over(group.orderBy(F.col("duration").asc_nulls_last()))).withColumn("all", F.sum(measured).over(group))
    return reached.groupBy("hour", "path").agg(
        F.sum("requests").alias("requests"),
        F.sum("server_errors").alias("server_errors"),
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * 95, F.col("duration"))).alias("duration_p95"),
    )
