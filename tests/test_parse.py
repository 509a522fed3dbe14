"""Header, request, response and payload parsing on hand-made dirty lines."""

from __future__ import annotations

import pytest

from shoplens.functions.logline import bracketed_epoch_seconds
from shoplens.operators import events as ev
from shoplens.operators import parse
from shoplens.sources.text import read_log_text
from shoplens.sources.workspace import fresh_dir

# A made-up log line; the tests below corrupt it on purpose (bad times, cut lines, bad JSON).
BASE = (
    "[2020-04-22 10:00:00,000] - INFO - 10.0.0.1 - `GET ~ /s ~ HTTP/1.1 ~ -` - OK - "
    "`200 ~ 5 ~ <{PAYLOAD}>`"
)


def line(payload='{"user_id":"a","items":["x"]}', head=None):
    text = BASE.replace("{PAYLOAD}", payload)
    if head is not None:
        text = head + text[len("[2020-04-22 10:00:00,000]"):]
    return text


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_well_formed_line(spark):
    row = parse.access_log(lines_df(spark, [line()])).collect()[0]
    assert row.access_time == 1587549600
    assert (row.log_level, row.remote_ip, row.message) == ("INFO", "10.0.0.1", "OK")
    assert (row.request_method, row.request_path, row.request_http_version, row.request_referrer) == (
        "GET",
        "/s",
        "HTTP/1.1",
        "-",
    )
    assert (row.response_info_status, row.response_info_duration) == ("200", "5")
    assert row.response_info_data == '<{"user_id":"a","items":["x"]}>'


@pytest.mark.parametrize(
    "head",
    [
        "2020-04-22 10:00:00,000",  # no brackets
        "[2020-04-22 10:00:00]",  # no milliseconds
        "[2020-02-30 10:00:00,000]",  # impossible date
        "[2020-04-22 24:00:00,000]",  # impossible hour
        "[2020-04-22 10:00:60,000]",  # impossible second
    ],
)
def test_bad_times_are_null(spark, head):
    row = parse.log_fields(lines_df(spark, [line(head=head)])).collect()[0]
    assert row.access_time is None
    assert row.log_level == "INFO"


def test_short_and_blank_lines_keep_a_row(spark):
    values = ["", "Traceback (most recent call last):", "   ", "[2020-04-22 10:00:00,000] - INFO - 1.2.3.4"]
    rows = parse.access_log(lines_df(spark, values)).orderBy("line_id").collect()
    assert len(rows) == 4
    assert all(r.request_method is None and r.response_info_status is None for r in rows)
    assert rows[3].access_time == 1587549600 and rows[3].remote_ip == "1.2.3.4"


def test_malformed_lines_are_quarantined(spark):
    values = [line(), "", line(head="[2020-02-30 10:00:00,000]"), "[2020-04-22 10:00:00,000] - INFO", line("{bad")]
    got = sorted(r.line_id for r in parse.malformed_lines(lines_df(spark, values)).collect())
    assert got == [1, 2, 3]  # a bad payload alone is not malformed


def test_extra_separator_shifts_fields(spark):
    text = line().replace(" - OK - ", " - OK - extra - ")
    row = parse.log_fields(lines_df(spark, [text])).collect()[0]
    assert row.message == "OK" and row.response_info == "extra"


def decoded(spark, payloads, schema="item_detail"):
    df = ev.payload_decode(lines_df(spark, [line(p) for p in payloads]), schema)
    return [r.payload for r in df.orderBy("line_id").collect()]


def test_separator_inside_payload_nulls_it(spark):
    rows = decoded(spark, ['{"user_id":"a","items":["x - y"]}', '{"user_id":"a","items":["x ~ y"]}'])
    assert all(r is None or (r.user_id is None and r.items is None) for r in rows)


def test_angle_brackets_and_backticks_are_removed(spark):
    rows = decoded(spark, ['{"user_id":"a","items":["<b>x`"]}', '{"user_id":"a","items":["手机"]}'])
    assert rows[0].items == ["bx"]
    assert rows[1].items == ["手机"]


def test_json_types_become_text(spark):
    rows = decoded(spark, ['{"user_id":7,"items":[1,2,null],"checked":true,"quantity":3}'], "shop_car")
    r = rows[0]
    assert (r.user_id, r.items, r.checked, r.quantity) == ("7", ["1", "2", None], "true", "3")


def test_single_quotes_parse(spark):
    assert decoded(spark, ["{'user_id':'a','items':['x']}"])[0].user_id == "a"


@pytest.mark.parametrize(
    "payload",
    [
        '{"user_id":True,"items":["x"]}',
        '{"user_id":"a","items":None}',
        '{"user_id":"a","items":["x"',
        '{"user_id":"a","client_args":{"order_by":',
        '{"user_id":"a","items":["x"]} junk',
        '{"user_id":"a","items":["x"]}] junk',
        '{"user_id":"a"},{"user_id":"b"}',
        '[{"user_id":"a","items":["x"]}]',
        "",
    ],
)
def test_invalid_json_nulls_every_field(spark, payload):
    for schema in ("item_detail", "search_items"):
        r = decoded(spark, [payload], schema)[0]
        assert r is None or all(v is None for v in r)


def test_mistyped_member_is_null_alone(spark):
    r = decoded(spark, ['{"user_id":"u","items":"a"}'])[0]
    assert r.user_id == "u" and r.items is None


def test_no_trimming_of_ids(spark):
    assert decoded(spark, ['{"user_id":" 42","items":[]}'])[0].user_id == " 42"


def test_unknown_schema_name_raises(spark):
    with pytest.raises(ValueError):
        ev.payload_decode(lines_df(spark, [line()]), "no_such_schema")


def test_search_events_flatten_client_args(spark):
    payload = (
        '{"user_id":"u","client_args":{"order_by":"price","page":2,"keyword":"kw","reverse":true},'
        '"keyword_tokenizer":["kw"],"items":["1"]}'
    )
    r = ev.search_events(lines_df(spark, [line(payload), ""])).orderBy("line_id").collect()
    assert (r[0].order_by, r[0].page, r[0].keyword, r[0].reverse) == ("price", "2", "kw", "true")
    assert r[0].keyword_tokenizer == ["kw"]
    assert r[1].user_id is None and r[1].order_by is None


def test_a_line_break_after_the_time_is_not_accepted(spark):
    df = spark.createDataFrame([("[2024-03-04 00:00:01,000]",), ("[2024-03-04 00:00:01,000]\r",), ("[2024-03-04 00:00:01,000]\n",)], "t string")
    assert [r[0] for r in df.select(bracketed_epoch_seconds("t")).collect()] == [1709510401, None, None]


def test_one_carriage_return_is_stripped_from_a_line(spark):
    path = fresh_dir(spark, "log-text")
    spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "value string").coalesce(1).write.text(path)
    assert [r.value for r in read_log_text(spark, path).collect()] == ["a\r", "b", "c"]
