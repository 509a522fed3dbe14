"""Browsing gaps and search interest: hand-made groups, NULL handling, ties, skew slicing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators import gaps

# Users, times and result lists below are made up for the tests.
BASE = 1587549600  # 2020-04-22 10:00:00 UTC


def events(spark, rows):
    """rows: (line_id, user_id, access_time offset or None, item)"""
    data = [(i, u, None if t is None else BASE + t, None if item is None else [item]) for i, u, t, item in rows]
    return spark.createDataFrame(data, "line_id long, user_id string, access_time long, items array<string>")


def interest(df, **kw):
    out = gaps.search_interest(df, **kw).collect()
    return Counter((r.user_id, tuple(r.items) if r.items else None, r.browsing_time) for r in out)


EDGE = [
    # user a: whole seconds (milliseconds already dropped), a tie gives three rows
    (1, "a", 0, "a0"),
    (2, "a", 10, "a1"),
    (3, "a", 40, "a2"),
    (4, "a", 50, "a3"),
    # user b: a lone visit is output with a NULL gap
    (5, "b", 0, "b0"),
    # user c: a NULL gap ranks after the one measured gap
    (6, "c", 0, "c0"),
    (7, "c", 7, "c1"),
]


def test_edge_cases(spark):
    got = interest(events(spark, EDGE))
    assert got == Counter(
        {
            ("a", ("a2",), 30): 1,
            ("a", ("a1",), 10): 1,
            ("a", ("a3",), 10): 1,
            ("b", ("b0",), None): 1,
            ("c", ("c1",), 7): 1,
            ("c", ("c0",), None): 1,
        }
    )


def test_measured_drops_null_gaps(spark):
    out = gaps.measured_interest(events(spark, EDGE)).collect()
    got = Counter((r.user_id, tuple(r.items), r.browsing_time) for r in out)
    assert got == Counter({("a", ("a2",), 30): 1, ("a", ("a1",), 10): 1, ("a", ("a3",), 10): 1, ("c", ("c1",), 7): 1})


def test_null_users_form_one_group_and_null_times_sort_first(spark):
    rows = [(1, None, 5, "n1"), (2, None, None, "n0"), (3, None, 20, "n2"), (4, None, 21, "n3")]
    got = interest(events(spark, rows))
    # order: n0 (NULL time), n1, n2, n3 -> gaps NULL, NULL, 15, 1
    assert got == Counter({(None, ("n2",), 15): 1, (None, ("n3",), 1): 1})
    named = gaps.named_user_interest(events(spark, rows)).collect()
    assert named == []


def test_ties_in_time_break_by_line_id(spark):
    rows = [(2, "u", 0, "second"), (1, "u", 0, "first"), (3, "u", 9, "third")]
    out = gaps.browsing_gaps(events(spark, rows)).orderBy("line_id").collect()
    assert [(r.line_id, r.browsing_time) for r in out] == [(1, None), (2, 0), (3, 9)]


def test_scoped_gaps_restart_per_scope(spark):
    df = events(spark, EDGE).withColumn("scope", F.when(F.col("line_id") <= 2, 0).otherwise(1))
    out = gaps.browsing_gaps(df, scope=["scope"]).orderBy("line_id").collect()
    assert [r.browsing_time for r in out] == [None, 10, None, 10, None, None, 7]


def skewed(spark, n=600):
    """One hot user with many rows, NULL times and ties, next to small users."""
    rows = []
    for i in range(n):
        t = None if i % 97 == 0 else (i * 37) % 5000
        rows.append((i, "hot", t, f"h{i}"))
    for i in range(n, n + 60):
        rows.append((i, f"u{i % 7}", (i * 13) % 300, f"s{i}"))
    for i in range(n + 60, n + 90):
        rows.append((i, None, None if i % 5 == 0 else i, f"z{i}"))
    return events(spark, rows)


@pytest.mark.parametrize("rows_per_slice", [7, 50, 333])
def test_sliced_lag_equals_plain_lag(spark, rows_per_slice):
    df = skewed(spark)
    plain = gaps.browsing_gaps(df, rows_per_slice=None).select("line_id", "before_time").collect()
    sliced = gaps.browsing_gaps(df, rows_per_slice=rows_per_slice).select("line_id", "before_time").collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, sliced))
    assert len(sliced) == df.count()


def test_sliced_interest_equals_plain(spark):
    df = skewed(spark)
    assert interest(df, rows_per_slice=None) == interest(df, rows_per_slice=20)


def test_sliced_lag_falls_back_to_shuffle_join(spark):
    df = skewed(spark)
    plain = gaps.previous_in_order(df, ["user_id"], ["access_time", "line_id"], "access_time", rows_per_slice=None)
    shuffled = gaps.previous_in_order(
        df, ["user_id"], ["access_time", "line_id"], "access_time", rows_per_slice=20, max_broadcast_rows=0
    )
    key = ["line_id", "before_time"]
    assert sorted(map(tuple, plain.select(key).collect())) == sorted(map(tuple, shuffled.select(key).collect()))


def test_rank_plans_as_group_limit(spark):
    plan = gaps.search_interest(events(spark, EDGE), rows_per_slice=None)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_far_off_date_and_many_rows_without_time(spark):
    # Made-up rows: half of the hot user's have no time, and one is a century early.
    rows = [(i, "hot", None if i % 2 else (i * 7919) % 90_000, f"h{i}") for i in range(1000)]
    rows += [(2000, "hot", -3_000_000_000, "early"), (2001, "calm", 5, "a"), (2002, "calm", 9, "b")]
    df = events(spark, rows)
    plain = gaps.browsing_gaps(df, rows_per_slice=None).select("line_id", "before_time").collect()
    sliced = gaps.browsing_gaps(df, rows_per_slice=50).select("line_id", "before_time").collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, sliced))
    cuts = gaps._hot_groups(df, ["user_id"], "access_time", 50, 1000).frame.first()["_cuts"]
    times = sorted(BASE + r[2] for r in rows if r[1] == "hot" and r[2] is not None)
    sizes = Counter(sum(c < t for c in cuts) for t in times)
    assert len(sizes) >= 10 and max(sizes.values()) <= 75


def test_ranks_with_ties_and_unmeasured_gaps(spark):
    rows = [(1, "u", 0, "a"), (2, "u", 9, "b"), (3, "u", 18, "c"), (4, "u", 19, "d"), (5, None, None, "e"), (6, None, 4, "f")]
    ranked = gaps.ranked_gaps(gaps.browsing_gaps(events(spark, rows)))
    assert {r.line_id: r["rank"] for r in ranked.collect()} == {1: 4, 2: 1, 3: 1, 4: 3, 5: 1, 6: 1}


def test_visit_interest(spark):
    # Made-up visits.
    rows = [
        ("2021-08-14 09:00:00", "mira", "[11]"),
        ("2021-08-14 09:00:45", "mira", "[12,11]"),
        ("2021-08-14 10:30:45", "mira", "[13]"),
        ("2021-08-14 10:31:00", "mira", "[14]"),
        ("2021-08-15 08:00:00", "mira", "[15,16]"),
        ("2021-08-14 07:10:00", "tobe", "[21]"),
        ("2021-08-14 07:00:00", "tobe", "[22]"),
        ("2021-08-14T07:30:00", "tobe", "[0]"),  # not the accepted spelling: no time
        ("2021-08-14 25:00:00", "tobe", "[0]"),  # impossible hour: no time
        ("2021-08-14 07:40:00\n", "tobe", "[0]"),  # a line break after it: no time
        (None, None, "[7]"),
    ]
    from shoplens.functions.logline import plain_epoch_seconds

    df = spark.createDataFrame(rows, "access_time string, user_name string, items string")
    visits = df.select("user_name", "items", plain_epoch_seconds("access_time").alias("t"))
    got = sorted(map(tuple, gaps.visit_interest(visits).collect()))
    assert got == [("mira", "[13]"), ("mira", "[15,16]"), ("tobe", "[21]")]


def test_sessions_over_midnight_and_in_slices(spark):
    # Made-up searches: one every 20 minutes for two days, then a pause of exactly half an hour.
    rows = [(i, "u", 1200 * i, f"s{i}") for i in range(150)] + [(200, "u", 1200 * 149 + 1800, "next"), (201, "u", None, "no time")]
    df = events(spark, rows)
    for size in (None, 20):
        got = gaps.session_interest(df, rows_per_slice=size).collect()
        starts = Counter((r.session_start, r.browsing_time) for r in got)
        assert starts == {(BASE, 1200): 149, (BASE + 1200 * 149 + 1800, None): 1, (None, None): 1}
