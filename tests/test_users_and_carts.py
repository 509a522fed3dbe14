"""Visits, anonymous lines, carts, products opened next and search words, on small made-up events."""

from __future__ import annotations

import random

import pytest

from shoplens.operators import addresses, cart, outcomes, views
from shoplens.operators.visits import VISIT_SCHEMA, merged_visits, visits
from shoplens.schemas import CART_ADD_PATH, CART_CHECK_PATH, CART_REMOVE_PATH

EVENTS = "feed string, user_id string, access_time long, request_path string"
PLACED = "line_id long, user_id string, remote_ip string, access_time long"
CART = (
    "line_id long, line string, request_path string, access_time long, log_level string, message string, "
    "user_id string, checked string, product_id string, items array<string>, quantity string"
)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_visits_end_by_a_pause_and_count_what_was_done(spark):
    events = [
        ("search", "a", 1000, None), ("shop", "a", 2799, "/product/detail.action?id=1"), ("shop", "a", 2799, CART_ADD_PATH),
        ("shop", "a", 4599, "/order/confirm.action"), ("search", "a", 4599, "/product/detail.action"),
        ("shop", "", 5, CART_ADD_PATH + "?x=1"), ("shop", None, 5, None), ("shop", "a", None, None),
    ]
    assert rows(visits(spark.createDataFrame(events, EVENTS))) == [
        ("", 5, 0, 0, 0, 0, 0), ("a", 1000, 1799, 1, 1, 1, 0), ("a", 4599, 0, 1, 0, 0, 1),
    ]


def test_visits_of_separate_batches_merge_to_those_of_all_lines(spark):
    rnd = random.Random(3)
    events = [(rnd.choice(["search", "shop"]), rnd.choice("abc"), rnd.randrange(200_000), "/order/confirm.action") for _ in range(600)]
    whole = rows(visits(spark.createDataFrame(events, EVENTS)))
    parts = [visits(spark.createDataFrame(events[i::4], EVENTS)) for i in range(4)]
    stored = parts[0].unionByName(parts[1])
    assert rows(merged_visits(merged_visits(stored).unionByName(parts[2]).unionByName(parts[3]))) == whole
    assert 10 < len(whole) < 400
    assert merged_visits(spark.createDataFrame([], VISIT_SCHEMA)).count() == 0


@pytest.mark.parametrize("span", [100, 1000, 10_000])
def test_anonymous_lines_get_the_nearest_user_at_their_address(spark, span):
    rnd = random.Random(span)
    lines = [
        (i, rnd.choice([None, "", "a", "b", "c"]), rnd.choice(["1.1.1.1", "2.2.2.2", None]), rnd.choice([None, *range(0, 9000, 30)]))
        for i in range(300)
    ]
    want = []
    for line, user, ip, at in lines:
        if user or ip is None or at is None:
            continue
        near = [(abs(t - at), t, -i, u) for i, u, p, t in lines if u and p == ip and t is not None and abs(t - at) < 90]
        want.append((line, min(near)[3], min(near)[0]) if near else (line, None, None))
    got = addresses.identify_anonymous(spark.createDataFrame(lines, PLACED), within=90, span=span)
    assert rows(got) == sorted(want, key=repr)
    assert any(user is None for _, user, _ in want) and any(apart for _, _, apart in want)


def test_carts_follow_the_order_of_actions(spark):
    def line(n, path, at, product=None, items=None, quantity=None, checked=None, text=None, message="OK", user="u"):
        return (n, text or f"line {n}", path, at, "INFO", message, user, checked, product, items, quantity)

    add, check, remove = CART_ADD_PATH, CART_CHECK_PATH, CART_REMOVE_PATH
    events = [
        line(1, add, 10, "p", quantity="2"), line(2, add, 11, "p", quantity="3", text="again"), line(9, add, 11, "p", quantity="3", text="again"),
        line(3, check, 12, items=["p", "q", None], checked="true"), line(4, add, 12, "q", quantity="1"),
        line(5, add, 1, "r", quantity="7"), line(6, check, 2, items=["r"], checked="true"), line(7, remove, 3, items=["r", "r"]), line(8, add, 3, "r", quantity="1"),
        line(10, check, 4, items=["r"], checked="false"), line(11, check, 5, items=["r"], checked="True"),
        line(12, add, 1, "gone", quantity="1"), line(13, remove, 1, items=["gone"]),
        *(line(20 + i, add, 1, "bad", quantity=q) for i, q in enumerate(["0", "-1", "1.0", "1\n", "", None, "1234567890", "٣"])),
        line(30, add, 1, None, quantity="1"), line(31, add, 1, "p", quantity="1", message="FAIL"), line(32, add, 1, "p", quantity="1", user=None),
        line(33, add, None, "p", quantity="1"), line(34, add + "?a", 99, "p", quantity="1"), line(35, add, 1, "", quantity="007"),
    ]
    assert rows(cart.cart_contents(spark.createDataFrame(events, CART))) == [
        ("u", "", 7, None, 1), ("u", "p", 5, True, 11), ("u", "q", 1, None, 12), ("u", "r", 1, False, 3),
    ]


@pytest.mark.parametrize("rows_per_slice", [None, 20])
def test_products_opened_next_are_ranked_by_users(spark, rows_per_slice):
    rnd = random.Random(8)
    seen = [(rnd.choice("aaaaabc"), rnd.choice("12345"), rnd.randrange(0, 5000, 10), i // 2, i % 2) for i in range(400)]
    moves = {}
    for user in "abc":
        mine = sorted((v for v in seen if v[0] == user), key=lambda v: v[2:])
        for one, two in zip(mine, mine[1:]):
            if one[1] != two[1] and two[2] - one[2] < 20:
                moves.setdefault((one[1], two[1]), []).append(user)
    want = []
    for product in "12345":
        best = sorted((-len(set(users)), -len(users), after) for (first, after), users in moves.items() if first == product)
        want += [(product, i + 1, after, -users, -n) for i, (users, n, after) in enumerate(best[:3])]
    frame = spark.createDataFrame(seen, "user_id string, product_id string, access_time long, line_id long, pos int")
    assert rows(views.opened_next(frame, 3, 20, rows_per_slice)) == sorted(want, key=repr)


def test_a_view_counts_for_the_latest_search_that_lists_the_product(spark):
    searches = [
        (1, "u", 10, ["red", "red", None, "shoe"], ["p", "q", "p"]), (2, "u", 10, ["red"], ["p"]), (3, "u", 20, None, ["p"]),
        (4, "v", 10, ["shoe"], ["p", None]), (5, None, 10, ["red"], ["p"]), (6, "v", 30, ["", "shoe"], ["p"]),
    ]
    seen = [("u", "p", 10), ("u", "p", 11), ("u", "p", 25), ("v", "p", 9), ("v", "p", 30), ("v", "q", 50), ("u", "q", None)]
    got = outcomes.search_word_products(
        spark.createDataFrame(searches, "line_id long, user_id string, access_time long, keyword_tokenizer array<string>, items array<string>"),
        spark.createDataFrame(seen, "user_id string, product_id string, access_time long"),
    )
    assert rows(got) == [("", "p", 1, 1), ("red", "p", 2, 1), ("shoe", "p", 3, 1)]
