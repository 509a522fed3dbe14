"""Record encoding, decoding and reading up to an end marker."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from shoplens.operators import records
from shoplens.plans.stored import decode_record_folder, publish_records
from shoplens.sources.workspace import fresh_dir

# Every record below is made up for the tests, including the undecodable bytes.
REC = "topic string, partition int, offset long, key binary, value binary"


def rec(spark, rows):
    data = [(t, p, o, None if k is None else k.encode(), None if v is None else (v if isinstance(v, bytes) else v.encode())) for t, p, o, k, v in rows]
    return spark.createDataFrame(data, REC)


def test_until_end_marker(spark):
    rows = [("t", 0, i, user, '{"product_id":"lamp"}') for i, user in ((2, "ann"), (3, None), (7, "bo"))]
    rows += [("t", 0, 9, "end", "true"), ("t", 0, 14, "ann", "{}")]
    rows += [("t", 1, 0, None, "x"), ("t", 1, 1, "END", "true"), ("t", 1, 2, "End", "true")]
    rows += [("t", 2, 5, "end ", "a"), ("t", 2, 6, "endpoint-check", "b"), ("u", 0, 3, "x", "y")]
    got = sorted((r.topic, r.partition, r.offset) for r in records.until_end_marker(rec(spark, rows)).collect())
    want = [("t", 0, i) for i in (2, 3, 7)] + [("t", 1, 0), ("t", 2, 5), ("t", 2, 6), ("u", 0, 3)]
    assert got == sorted(want)


def test_until_end_marker_without_broadcast(spark):
    rows = [("t", 0, 0, "a", "1"), ("t", 0, 1, "END", "1"), ("t", 0, 2, "b", "1")]
    got = records.until_end_marker(rec(spark, rows), max_broadcast_rows=0).collect()
    assert [r.offset for r in got] == [0]


def test_decode_records(spark):
    rows = [
        ("t", 0, 0, "u", '{"items":["1",2],"browsing_time":30}'),
        ("t", 0, 1, "u", '"1000000"'),
        ("t", 0, 2, "u", '{"signal":"cart","product_id":"p"}'),
        ("t", 0, 3, "u", "true"),
        ("t", 0, 4, "u", '{"colour":1}'),
        ("t", 0, 5, None, ""),
        ("t", 0, 6, "u", None),
        ("t", 0, 7, "u", '{"items":["1"'),
        ("t", 0, 8, "u", b"\xff\xfe\x00"),
        ("t", 0, 9, "u", '{"items":"x","browsing_time":"12"}'),
        ("t", 0, 10, "u", '"a","b"'),
        ("t", 0, 11, "u", '"a"] x'),
        ("t", 0, 12, "u", '{"product_id":"p"} x'),
        ("t", 0, 13, "u", '{"product_id":"p"}] x'),
        ("t", 0, 14, "u", '[{"product_id":"p"}]'),
    ]
    out = {r.offset: r for r in records.decode_records(rec(spark, rows)).collect()}
    assert out[0].items == ["1", "2"] and out[0].browsing_time == 30
    assert out[1].product_id == "1000000" and out[1].items is None
    assert (out[2].signal, out[2].product_id) == ("cart", "p")
    for i in (3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14):
        assert (out[i].items, out[i].browsing_time, out[i].product_id, out[i].signal) == (None, None, None, None)
    assert out[9].items is None
    assert out[5].key is None and out[5].value_text == ""


def test_encoded_records_round_trip_through_a_folder(spark):
    feed = spark.createDataFrame(
        [
            ("search", "u1", None, ["a", None], 12),
            ("search", None, None, None, None),
            ("detail", "u2", "p", None, None),
            ("cart", "u3", None, None, None),
            ("detail", "u2", "p", None, None),
        ],
        "signal string, user_id string, product_id string, items array<string>, browsing_time long",
    )
    encoded = records.encode_records(feed)
    values = [json.loads(r.value) for r in encoded.collect()]
    assert {"signal": "search", "items": ["a", None], "browsing_time": 12} in values
    assert {"signal": "cart", "product_id": None} in values
    sink = fresh_dir(spark, "records-test")
    publish_records(encoded, sink)
    publish_records(encoded, sink)  # a rerun replaces, never duplicates
    back = decode_record_folder(spark, sink)
    def norm(rows):
        return Counter((r.signal, r.user_id, r.product_id, None if r.items is None else tuple(r.items), r.browsing_time) for r in rows)

    assert norm(back.collect()) == norm(feed.collect())
    assert back.where(F.col("signal") == "detail").count() == 2
