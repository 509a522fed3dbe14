"""Stored access-log table: every line lands once in the table or the quarantine; reruns replace."""

from __future__ import annotations

from shoplens.plans.stored import read_access_log_table, write_access_log_table
from shoplens.sources.workspace import fresh_dir

GOOD = "[2024-03-04 23:59:59,999] - INFO - 1.2.3.4 - `GET ~ /p ~ HTTP/1.1 ~ -` - OK - `200 ~ 1 ~ <{}>`"
NEXT_DAY = GOOD.replace("2024-03-04 23:59:59", "2024-03-05 00:00:00")


def test_table_and_quarantine_partition_the_lines(spark):
    # Made-up lines: two good ones on either side of midnight, a blank line, a bad date, a cut line.
    values = [GOOD, NEXT_DAY, "", GOOD.replace("03-04", "02-30"), GOOD[:40]]
    lines = spark.createDataFrame(
        [("shop", i, None, v) for i, v in enumerate(values)], "feed string, line_id long, arrived_at timestamp, value string"
    )
    base = fresh_dir(spark, "stored-test")
    for _ in range(2):  # the second run must replace the first
        write_access_log_table(lines, f"{base}/table", f"{base}/quarantine")
    table = read_access_log_table(spark, f"{base}/table")
    got = sorted((r.line_id, str(r.day)) for r in table.collect())
    assert got == [(0, "2024-03-04"), (1, "2024-03-05")]
    bad = sorted(r.line_id for r in spark.read.parquet(f"{base}/quarantine").collect())
    assert bad == [2, 3, 4]
