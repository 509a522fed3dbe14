"""Detail views, cart interest and keyword tokens on hand-made rows."""

from __future__ import annotations

from collections import Counter

from shoplens.operators import cart, tokens, views
from shoplens.schemas import CART_ADD_PATH, CART_CHECK_PATH

# Shop events below are made up for the tests.
COLS = "line_id long, log_level string, message string, request_path string, user_id string, items array<string>, product_id string"


def shop(spark, rows):
    return spark.createDataFrame(rows, COLS)


def pairs(df):
    return Counter((r.user_id, r.product_id) for r in df.collect())


def test_detail_views_rules(spark):
    rows = [
        (1, "INFO", "OK", "/product/detail.action", "u", ["p1", "p1", None], None),
        (2, "ERROR", "OK", "/product/detail.action", "u", ["e"], None),
        (3, "INFO", "ok", "/product/detail.action", "u", ["m"], None),
        (4, "INFO", "OK ", "/product/detail.action", "u", ["t"], None),
        (5, "INFO", "OK", "/product/detail.action", None, ["n"], None),
        (6, "INFO", "OK", "/product/detail.action", "u", [], None),
        (7, "INFO", "OK", CART_CHECK_PATH, "u", ["c"], None),
        (8, "INFO", "OK", "/product/detail.action", "", ["empty-user"], None),
    ]
    assert pairs(views.detail_views(shop(spark, rows))) == Counter(
        {("u", "p1"): 2, ("u", "c"): 1, ("", "empty-user"): 1}
    )


def test_item_explode_keeps_positions_and_nulls(spark):
    rows = [(1, "INFO", "OK", "/x", None, ["a", None, "a"], None), (2, "INFO", "OK", "/x", "u", None, None)]
    got = sorted(map(tuple, views.item_explode(shop(spark, rows), carry=["line_id"]).collect()))
    assert got == [(1, 0, None, "a"), (1, 1, None, None), (1, 2, None, "a")]


def test_cart_interest_rules(spark):
    rows = [
        (1, "INFO", "OK", CART_CHECK_PATH, "u", ["p1", "p2"], None),
        (2, "INFO", "OK", CART_ADD_PATH, "u", None, "p1"),
        (3, "ERROR", "FAIL", CART_CHECK_PATH, "u", ["p3"], None),
        (4, "INFO", "OK", CART_ADD_PATH, "u", ["p4"], None),
        (5, "INFO", "OK", CART_ADD_PATH + "?x=1", "u", None, "p5"),
        (6, "INFO", "OK", CART_ADD_PATH, "42", None, " 42"),
        (7, "INFO", "OK", CART_ADD_PATH, " 42", None, " 42"),
        (8, "INFO", "OK", CART_CHECK_PATH, None, ["p6"], None),
    ]
    df = shop(spark, rows)
    assert pairs(cart.all_pairs(df)) == Counter(
        {("u", "p1"): 2, ("u", "p2"): 1, ("u", "p3"): 1, ("42", " 42"): 1, (" 42", " 42"): 1}
    )
    assert pairs(cart.all_pairs(df)) == pairs(cart.check_pairs(df)) + pairs(cart.add_pairs(df))
    assert pairs(cart.cart_interest(df)) == Counter(
        {("u", "p1"): 1, ("u", "p2"): 1, ("u", "p3"): 1, ("42", " 42"): 1, (" 42", " 42"): 1}
    )


def test_cart_interest_reads_events_once(spark):
    rows = [(1, "INFO", "OK", CART_CHECK_PATH, "u", ["p1"], None)]
    plan = cart.cart_interest(shop(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1 and "Union" not in plan


def test_token_unions(spark):
    # Made-up keyword lists.
    a = spark.createDataFrame([(1, "lamp,desk"), (2, "mug"), (2, "mug,tea")], "type long, value string")
    b = spark.createDataFrame([(1, "desk,Lamp"), (3, "mug")], "type long, value string")
    every = Counter({(1, "lamp"): 1, (1, "desk"): 2, (2, "mug"): 2, (2, "tea"): 1, (1, "Lamp"): 1, (3, "mug"): 1})
    assert Counter(map(tuple, tokens.token_union_all(a, b).collect())) == every
    assert Counter(map(tuple, tokens.token_union_distinct(a, b).collect())) == Counter(dict.fromkeys(every, 1))


def test_tokens_kept_exactly(spark):
    df = spark.createDataFrame([(1, "a,,b"), (2, "a,"), (3, ""), (4, None), (5, " blue,BLUE")], "type long, value string")
    got = Counter(map(tuple, tokens.token_explode(df).collect()))
    assert got == Counter({(1, "a"): 1, (1, ""): 1, (1, "b"): 1, (2, "a"): 1, (2, ""): 1, (3, ""): 1, (5, " blue"): 1, (5, "BLUE"): 1})
