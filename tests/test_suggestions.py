"""Product suggestions: what is held out, the search for the best scores, and their quality."""

from __future__ import annotations

import os

import numpy as np

from shoplens.operators import suggestions
from shoplens.plans import reports
from tests.conftest import data_root

VIEWS = "user_id string, product_id string, access_time long, line_id long, pos int"


def test_the_last_viewed_product_is_held_out(spark):
    views = [
        ("a", "1", 50, 1, 0), ("a", "2", 40, 9, 0), ("a", "1", 10, 2, 0),
        ("b", "1", 7, 3, 0), ("b", "2", 7, 3, 1), ("b", "3", None, 8, 0), ("b", "4", 7, 2, 5),
        ("c", "5", 1, 4, 0), ("c", "5", 2, 5, 0),
        ("", "6", None, 6, 0), ("", "7", None, 5, 0),
    ]
    pairs, held_out = suggestions.split_last_view(spark.createDataFrame(views, VIEWS))
    assert sorted(map(tuple, held_out.collect())) == [("", "6"), ("a", "1"), ("b", "2")]
    assert sorted(map(tuple, pairs.collect())) == [("", "7"), ("a", "2"), ("b", "1"), ("b", "3"), ("b", "4"), ("c", "5")]


def test_the_search_finds_the_best_of_all_products(monkeypatch):
    monkeypatch.setattr(suggestions, "STEP", 16)
    rnd = np.random.default_rng(5)
    # Whole numbers, so that many scores are equal.
    products = rnd.integers(-3, 4, (300, 3)) * rnd.choice([0, 1, 1, 5], (300, 1))
    products = products[np.argsort(-np.linalg.norm(products, axis=1), kind="stable")].astype(np.float32)
    users = rnd.integers(-3, 4, (40, 3)).astype(np.float32)
    numbers, lengths = rnd.permutation(300), np.linalg.norm(products, axis=1) * 1.00001
    own = [rnd.choice(300, rnd.choice([0, 5, 200, 295]), replace=False) for _ in users]
    none = np.empty(0, np.float32), np.empty(0, np.int64)
    found = suggestions.best_products(users, own, numbers, products, lengths, [none] * len(users), 10)
    for user, mine, (scores, which) in zip(users, own, found):
        every = sorted((-float(s), int(n)) for s, n in zip(products @ user, numbers) if n not in mine)[:10]
        assert [(-float(s), int(n)) for s, n in zip(scores, which)] == every


def test_suggestions_are_new_to_the_user_and_follow_their_interests(spark):
    # Made-up shops: users of each view products of their own shop only, all but one of ten.
    pairs = [(f"u{shop}{u}", f"p{shop}{p}") for shop in range(3) for u in range(10) for p in range(10) if p != u]
    found = suggestions.suggest(spark.createDataFrame(pairs, "user_id string, product_id string"), k=3).collect()
    lists = {}
    for row in sorted(found, key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(row.user_id, []).append(row)
    assert len(lists) == 30 and {len(x) for x in lists.values()} == {3}
    assert all(x[0].product_id[1:] == user[1:] for user, x in lists.items())
    assert all([r.rank for r in x] == [1, 2, 3] and x[0].score >= x[1].score >= x[2].score for x in lists.values())
    assert not {(r.user_id, r.product_id) for r in found} & set(pairs)


def test_fewer_products_than_asked_for(spark):
    pairs = spark.createDataFrame([("a", "1"), ("b", "2"), ("b", "1")], "user_id string, product_id string")
    assert [(r.user_id, r.product_id) for r in suggestions.suggest(pairs).collect()] == [("a", "2")]
    assert suggestions.suggest(pairs.where("false")).count() == 0


def test_held_out_products_are_found_half_as_often_as_among_the_most_popular_ones_at_least(spark):
    views = reports.views_in_order(spark, os.path.join(data_root(), "sf0.1"))
    pairs, held_out = suggestions.split_last_view(views)
    pairs, held_out = pairs.cache(), held_out.cache()
    quality = suggestions.held_out_hits(suggestions.suggest(pairs), held_out, pairs).first()
    assert quality.held_out > 2000
    assert 2 * quality.hits >= quality.popular > 0
