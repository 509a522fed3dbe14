"""The combined feed and the interest profile made from it."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from shoplens.plans import reports

FIRST, SECOND = datetime(2024, 5, 6, 7, 0), datetime(2024, 5, 6, 7, 0, 5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_pass_gives_the_views_and_cart_products_of_separate_passes(spark, folder, request):
    tables = request.getfixturevalue(folder)
    feed = reports.interest_feed(spark, tables).where("signal <> 'search'")
    views, cart = (df.select(F.lit(s), "batch_start", "user_id", "product_id") for s, df in (
        ("detail", reports.detail_views_by_batch(spark, tables)), ("cart", reports.cart_interest_by_batch(spark, tables))))
    found = Counter(map(tuple, feed.select("signal", "batch_start", "user_id", "product_id").collect()))
    assert found == Counter(map(tuple, views.unionAll(cart).collect()))
    assert max(found.values()) > 1
