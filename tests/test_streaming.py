"""Streaming jobs over small replay folders built here: per-batch results equal the
table form, one interval per trigger equals many, restarts neither lose nor repeat,
and state carries a user's last search across batches."""

from __future__ import annotations

import json
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import gaps as gap_ops
from shoplens.sources.text import in_file_order, read_interval_files, read_interval_files_stream, read_interval_lines_stream, read_stamped_lines_stream, stamped_line
from shoplens.sources.workspace import fresh_dir
from shoplens.streaming import jobs

DRAIN = {"availableNow": True}


def search_line(sec: int, user, items, level="INFO"):
    payload = {"items": items} if user is None else {"user_id": user, "items": items}
    stamp = f"2024-03-04 00:{sec // 60:02d}:{sec % 60:02d},123"
    return f"[{stamp}] - {level} - 10.0.0.1 - `GET ~ /product/search.action ~ HTTP/1.1 ~ -` - OK - `200 ~ 5 ~ <{json.dumps(payload)}>`"


def build_replay(path: str, intervals: dict[int, list[str]]) -> None:
    """One folder per interval start, one file each; modification times follow the start."""
    for i, start in enumerate(sorted(intervals)):
        folder = os.path.join(path, f"start={start:012d}")
        os.makedirs(folder, exist_ok=True)
        name = os.path.join(folder, "part-0.txt")
        with open(name, "w", encoding="utf-8") as f:
            f.write("".join(v + "\n" for v in intervals[start]))
        os.utime(name, (1_600_000_000 + i, 1_600_000_000 + i))


# Made-up search lines: user a searches across three intervals, b once, one line has no
# user and one line is a stack-trace fragment.
INTERVALS = {
    1709510400: [search_line(0, "a", ["1"]), search_line(3, "a", ["2"]), search_line(4, "b", ["9"])],
    1709510405: [search_line(9, "a", ["3"]), "Traceback (most recent call last):", search_line(9, None, ["x"])],
    1709510410: [search_line(30, "a", ["4"]), search_line(31, "a", ["5"]), search_line(31, "a", ["6"])],
}


def sink_rows(spark, path, cols):
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in r)
        for r in spark.read.parquet(path).select(*cols).collect()
    )


@pytest.fixture()
def replay(spark):
    path = fresh_dir(spark, "replay-test")
    build_replay(path, INTERVALS)
    return path


def test_one_file_per_trigger_equals_many_and_the_table_form(spark, replay):
    base = fresh_dir(spark, "stream-test")
    cols = ["batch_start", "user_id", "items", "browsing_time"]
    for per_trigger in (1, 100):
        lines = read_interval_files_stream(spark, replay, per_trigger)
        q = jobs.start_search_replay(lines, f"{base}/{per_trigger}/sink", f"{base}/{per_trigger}/ck", DRAIN)
        q.awaitTermination()
    one = sink_rows(spark, f"{base}/1/sink", cols)
    many = sink_rows(spark, f"{base}/100/sink", cols)
    table = Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in r)
        for r in jobs.search_rows(read_interval_files(spark, replay)).select(*cols).collect()
    )
    assert one == many == table
    assert spark.read.parquet(f"{base}/1/sink").select("batch_id").distinct().count() == 3


def test_restart_neither_loses_nor_repeats(spark, replay):
    base = fresh_dir(spark, "restart-test")
    partial = f"{base}/source"
    first = sorted(os.listdir(replay))[:2]
    for d in first:
        shutil.copytree(os.path.join(replay, d), os.path.join(partial, d))
    sink, ck = f"{base}/sink", f"{base}/ck"
    jobs.start_search_job(read_interval_files_stream(spark, partial, 1), sink, ck, DRAIN).awaitTermination()
    # The last interval arrives after the stop; the restart takes only it.
    rest = sorted(os.listdir(replay))[2:]
    for d in rest:
        shutil.copytree(os.path.join(replay, d), os.path.join(partial, d))
        for f in os.listdir(os.path.join(partial, d)):
            os.utime(os.path.join(partial, d, f), (1_700_000_000, 1_700_000_000))
    jobs.start_search_job(read_interval_files_stream(spark, partial, 1), sink, ck, DRAIN).awaitTermination()
    once = fresh_dir(spark, "restart-once")
    jobs.start_search_job(read_interval_files_stream(spark, replay, 1), f"{once}/sink", f"{once}/ck", DRAIN).awaitTermination()
    cols = ["topic", "key", "value"]
    assert sink_rows(spark, sink, cols) == sink_rows(spark, f"{once}/sink", cols)


def test_rerun_of_a_batch_replaces_its_output(spark):
    sink = fresh_dir(spark, "rerun-test")
    df = spark.createDataFrame([("t", "k", "v")], "topic string, key string, value string")
    jobs.write_batch(df, sink, 3)
    jobs.write_batch(df, sink, 3)
    jobs.write_batch(df, sink, 4)
    assert spark.read.parquet(sink).count() == 2


def test_carried_gaps_reach_back_to_earlier_batches(spark, replay):
    base = fresh_dir(spark, "carry-test")
    q = jobs.start_search_carry_job(read_interval_files_stream(spark, replay, 1), f"{base}/sink", f"{base}/ck", DRAIN)
    q.awaitTermination()
    cols = ["batch_start", "user_id", "items", "browsing_time"]
    got = sink_rows(spark, f"{base}/sink", cols)
    # Table form: order each user's rows by (batch, time, line), rank per batch.
    lines = read_interval_files(spark, replay)
    from shoplens.operators.events import search_events

    ev = search_events(lines).withColumn("_b", F.unix_seconds("batch_start"))
    prev = gap_ops.previous_in_order(ev, ["user_id"], ["_b", "access_time", "seq"], "access_time", rows_per_slice=None)
    gaps = prev.withColumn("browsing_time", F.col("access_time") - F.col("before_time"))
    want = Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in r)
        for r in gap_ops.top_ranked(gaps, ["batch_start", "user_id"], "browsing_time").select(*cols).collect()
    )
    assert got == want
    first_a = [r for r in got if r[1] == "a" and r[2] == ("3",)]
    assert first_a and first_a[0][3] == 6  # 00:09 minus a's last search of the first batch (00:03)


def test_jobs_publish_every_batch_through_a_writer(spark, replay):
    base = fresh_dir(spark, "publish-test")
    published = Counter()

    def record(rows) -> None:
        published.update((r.topic, r.key, r.value) for r in rows.select("topic", "key", "value").collect())

    jobs.start_search_job(read_interval_files_stream(spark, replay, 1), f"{base}/none", f"{base}/ck1", DRAIN, publish=record).awaitTermination()
    jobs.start_search_job(read_interval_files_stream(spark, replay, 1), f"{base}/sink", f"{base}/ck2", DRAIN).awaitTermination()
    assert published == sink_rows(spark, f"{base}/sink", ["topic", "key", "value"])
    assert published and not os.path.exists(f"{base}/none")


def cart_line(path: str, user, **payload) -> str:
    body = json.dumps({"user_id": user, **payload})
    return f"[2024-03-04 00:00:00,000] - INFO - 10.0.0.1 - `POST ~ /product/car/{path}.action ~ HTTP/1.1 ~ -` - OK - `200 ~ 5 ~ <{body}>`"


@pytest.mark.parametrize("files_per_trigger", [1, 3, 100])
def test_cart_products_are_published_again_only_after_a_day(spark, files_per_trigger):
    # Made-up cart lines; "a" has product 1 again after 23, 24, 25 and 48 hours.
    start, hour = 1709510400, 3600
    add, check = (lambda u, p: cart_line("add_to_car", u, product_id=p)), (lambda u, *p: cart_line("checked_car_items", u, items=p))
    intervals = {
        start: [add("a", "1"), add("a", "1"), check("b", "1", "2", "2"), "not a log line"],
        start + 5: [check("a", "1", "3")],
        start + 23 * hour: [add("a", "1"), add(None, "1")],
        start + 24 * hour: [add("a", "1"), add("b", "2")],
        start + 25 * hour: [add("a", "1"), add("b", "1")],
        start + 48 * hour: [add("a", "1"), add("a", "3")],
        start + 72 * hour - 5: [add("a", "1")],
    }
    base = fresh_dir(spark, "renewed-test")
    names = sorted(intervals)
    # The job stops after each part and goes on from its checkpoint.
    for part in (names[:3], names[3:]):
        for name in part:
            build_replay(f"{base}/source", {name: intervals[name]})
            os.utime(f"{base}/source/start={name:012d}/part-0.txt", (name, name))
        lines = read_interval_files_stream(spark, f"{base}/source", files_per_trigger)
        jobs.start_renewed_cart_job(lines, f"{base}/sink", f"{base}/checkpoint", DRAIN).awaitTermination()
    found = spark.read.parquet(f"{base}/sink").select(F.unix_seconds("batch_start"), F.col("key").cast("string"), F.get_json_object(F.col("value").cast("string"), "$.product_id"))
    assert Counter((at - start, user, product) for at, user, product in found.collect()) == Counter([
        (0, "a", "1"), (24 * hour, "a", "1"), (48 * hour, "a", "1"), (0, "b", "1"), (25 * hour, "b", "1"),
        (0, "b", "2"), (24 * hour, "b", "2"), (5, "a", "3"), (48 * hour, "a", "3"),
    ])


def test_the_consumer_ends_by_itself_behind_the_last_end_marker(spark):
    # Made-up records of two partitions; both have records behind their markers.
    base = fresh_dir(spark, "consumer-test")
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"

    def deliver(*rows):
        data = [(topic, p, o, key.encode() if key else None, b'{"product_id": "7"}', None) for topic, p, o, key in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{base}/topic")

    def consume(trigger):
        stream = spark.readStream.schema(schema).parquet(f"{base}/topic")
        return jobs.TopicConsumer(stream, "t", f"{base}/sink", f"{base}/markers", f"{base}/checkpoint", [0, 1], trigger)

    deliver(("t", 0, 1, "a"), ("t", 0, 2, "END"), ("t", 0, 3, "b"), ("t", 1, 1, None), ("other", 1, 2, "end"))
    first = consume(DRAIN)
    first.wait()
    assert not first.ended
    deliver(("t", 0, 4, "c"), ("t", 0, 5, "end"), ("t", 1, 5, "end "), ("t", 1, 7, "End"), ("t", 1, 8, "d"))
    # Started anew with a trigger that never ends the query.
    second = consume({"processingTime": "0 seconds"})
    second.wait()
    assert second.ended and not second.query.isActive
    assert second.stops == {0: 2, 1: 7}
    deliver(("t", 1, 9, "e"))
    found = spark.read.parquet(f"{base}/sink")
    assert sorted((r.partition, r.offset, r.key, r.product_id) for r in found.collect()) == [(0, 1, "a", "7"), (1, 1, None, "7"), (1, 5, "end ", "7")]


def test_lines_of_a_split_file_keep_their_order(spark):
    # Made-up searches in one second, so that only their order in the file tells their pauses.
    lines = [search_line(7, "a", [str(i)]) for i in range(300)] + [search_line(40, "a", ["last\r"]), "", search_line(90, "b", ["x"])]
    base = fresh_dir(spark, "split-test")
    build_replay(f"{base}/source", {1709510400: lines, 1709510405: lines[:3]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        stream = read_interval_lines_stream(spark, f"{base}/source", 10)

        def numbered(batch, batch_id):
            order = F.row_number().over(Window.partitionBy("batch_start").orderBy("seq")) - 1
            jobs.write_batch(in_file_order(batch).select("batch_start", order.alias("seq"), "value"), f"{base}/lines", batch_id)

        stream.writeStream.foreachBatch(numbered).option("checkpointLocation", f"{base}/c1").trigger(**DRAIN).start().awaitTermination()
        jobs.start_search_job(stream, f"{base}/sink", f"{base}/c2", DRAIN).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    plain = read_interval_files(spark, f"{base}/source")
    assert sink_rows(spark, f"{base}/lines", ["batch_start", "seq", "value"]) == Counter(map(tuple, plain.collect()))
    expected = Counter((r.key, r.value) for r in jobs.search_records(plain).collect())
    found = spark.read.parquet(f"{base}/sink").selectExpr("string(key)", "string(value)")
    assert Counter(map(tuple, found.collect())) == expected


def test_late_lines_join_stored_visits_across_restarts(spark, replay):
    # Made-up lines: the one at 00:25 arrives last and closes the pause between the others.
    late = [{1709510400: [search_line(0, "a", ["1"])]}, {1709510405: [search_line(3000, "a", ["2"])]}, {1709510410: [search_line(1500, "a", [])]}]
    table = jobs.visit_table(spark, f"{replay}/visits", period=2)
    found = []
    for intervals in late:
        build_replay(f"{replay}/late", intervals)
        lines = read_interval_files_stream(spark, f"{replay}/late", 1)
        none = lines.where("false")
        jobs.start_visits_job(lines, none, table, f"{replay}/visits-checkpoint", DRAIN).awaitTermination()
        found.append(sorted((r.visit_start - 1709510400, r.session_time, r.searches) for r in table.read().collect()))
    assert found == [[(0, 0, 1)], [(0, 0, 1), (3000, 0, 1)], [(0, 3000, 3)]]


def test_stamped_lines_keep_their_intervals_and_order(spark):
    # Made-up searches of two arrival intervals in one file; one text has a line break in it.
    texts = [search_line(7, "a", [str(i)]) for i in range(40)] + ["", "cut\nshort", "end\r"]
    data = [(i, 1709510400 + i // 20 * 5, text) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(data, "line_id long, at long, value string").withColumn("arrived_at", F.timestamp_seconds("at"))
    base = fresh_dir(spark, "stamped-test")
    lines.coalesce(1).sortWithinPartitions("line_id").select(stamped_line().alias("value")).write.text(f"{base}/source")
    found = []

    def keep(batch, batch_id):
        found.extend(map(tuple, in_file_order(batch).orderBy("batch_start", "seq").select(F.unix_seconds("batch_start"), "value").collect()))

    stream = read_stamped_lines_stream(spark, f"{base}/source")
    stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{base}/checkpoint").trigger(**DRAIN).start().awaitTermination()
    assert found == [(at, part.removesuffix("\r")) for _, at, text in data for part in text.split("\n")]


def test_cart_products_are_held_back_by_bucket(spark):
    # Many pairs share few calls, so that their number doesn't decide how long a batch takes.
    base = fresh_dir(spark, "buckets-test")
    add = lambda n: cart_line("add_to_car", str(n % 60), product_id=str(n))
    build_replay(f"{base}/source", {1709510400: [add(n) for n in range(6000)], 1709510405: [add(n) for n in range(6000)]})
    lines = read_interval_files_stream(spark, f"{base}/source", 1)
    query = jobs.start_renewed_cart_job(lines, f"{base}/sink", f"{base}/checkpoint", DRAIN)
    query.awaitTermination()
    assert spark.read.parquet(f"{base}/sink").count() == 6000
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= jobs.HELD_BUCKETS
