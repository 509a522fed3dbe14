"""Browsing gaps and search interest: which result lists follow each user's longest pauses?

Rows are grouped per user (user id as exact text, all NULL ids forming one group)
within an optional *scope* (a micro-batch, a day), ordered by access time with
NULL first and ties broken by line order. A row's gap is its time minus the
previous row's time, so the gap belongs to the later search. Gaps are ranked
longest first with standard rank (NULLs last) and ranks 1 and 2 are kept.

Skew. A single user (a crawler, the anonymous group) may hold a large share of
all rows, and a window over one user runs in one task. ``previous_in_order``
therefore finds such hot groups first (a partial aggregate, broadcast back
behind a size check) and cuts each at quantiles of its ordering key into slices of
about ``rows_per_slice`` rows. The lag runs per slice in parallel; the first row of
each slice then takes the last value of the previous slice from a small window over
slice heads. Rows without a time come first and have no previous time, nor does the
first row after them, so each is a partition of its own. Picking the top needs no
slicing: ``rank() <= k`` plans as a window group limit that keeps only the top rows of
each group on the map side before the shuffle. To rank every row, distinct gaps are
ranked by their counts and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.joins import DEFAULT_BROADCAST_ROWS, Measured, join_small, measured, null_safe_keys

# Rows of one group handled by one window task before the group is sliced.
DEFAULT_ROWS_PER_SLICE = 2_000_000

# Most slices that one group is cut into.
MAX_SLICES = 1000

# Seconds without a search after which a user's next one starts a new session.
SESSION_PAUSE = 1800

_TMP = ("_n", "_cuts", "_slice", "_alone", "_prev", "_rn", "_last")


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _matching(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> Column:
    return null_safe_keys(df, hot, [(k, f"_hk{i}") for i, k in enumerate(keys)])


def _hot_groups(df: DataFrame, keys: Sequence[str], lead: str, rows_per_slice: int, max_broadcast_rows: int) -> Measured:
    """Groups with more than ``rows_per_slice`` timed rows, with the values of ``lead`` to cut them at.

    At most total_rows / rows_per_slice groups qualify. Without one there is no second pass.
    """
    timed = df.where(F.col(lead).isNotNull()).select(*keys, lead)
    names = [f"_hk{i}" for i in range(len(keys))]
    counts = timed.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias("_n"))
    hot = measured(counts.where(F.col("_n") > rows_per_slice))
    if hot.rows == 0:
        return hot
    most = hot.frame.agg(F.max("_n")).first()[0]
    slices = min(-(-most // rows_per_slice), MAX_SLICES)
    shares = [i / slices for i in range(1, slices)]
    within = join_small(timed, hot, _matching(timed, hot.frame, keys), "inner", max_broadcast_rows)
    cuts = F.array_distinct(F.percentile_approx(lead, shares, 10 * slices)).alias("_cuts")
    return measured(within.groupBy(*names).agg(cuts))


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str = "before_time",
    rows_per_slice: int | None = DEFAULT_ROWS_PER_SLICE,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the ``keys`` group in ``order``.

    ``order`` columns sort ascending with NULL first; the first one must be numeric
    (it is the key hot groups are sliced on). The first row of a group gets NULL.
    With ``rows_per_slice=None`` no skew handling is done (for bounded inputs such
    as one micro-batch).
    """
    keys = list(keys)
    order = list(order)
    lead = order[0]
    # Only where the value is the lead key does its absence also mean that the next row has no value before it.
    alone = F.when(F.col(lead).isNull(), F.xxhash64(*order[1:])) if value == lead else F.lit(None).cast("long")
    df = df.withColumn("_alone", alone)
    plain = Window.partitionBy(*keys, "_alone").orderBy(*_asc(order))
    hot = None if rows_per_slice is None else _hot_groups(df, keys, lead, rows_per_slice, max_broadcast_rows)
    if hot is None or hot.rows == 0:
        return df.withColumn(name, F.lag(value).over(plain)).drop("_alone")

    joined = join_small(df, hot, _matching(df, hot.frame, keys), "left", max_broadcast_rows).drop(*[f"_hk{i}" for i in range(len(keys))])
    below = F.size(F.filter("_cuts", lambda cut: cut < F.col(lead)))
    sliced = joined.withColumn("_slice", F.when(F.col("_cuts").isNull(), 0).otherwise(below))
    w = Window.partitionBy(*keys, "_alone", "_slice").orderBy(*_asc(order))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = sliced.select(
        "*",
        F.lag(value).over(w).alias("_prev"),
        F.row_number().over(w).alias("_rn"),
        F.last(value).over(whole).alias("_last"),
    )
    head = (F.col("_rn") == 1) & F.col("_cuts").isNotNull() & F.col("_alone").isNull()
    body = x.where(~head).withColumn(name, F.col("_prev"))
    heads = x.where(head).withColumn(
        name, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
    )
    return body.unionByName(heads).drop(*_TMP)


def top_ranked(df: DataFrame, keys: Sequence[str], by: str, k: int = 2) -> DataFrame:
    """Rows ranked 1..k per ``keys`` group by ``by`` descending, NULLs last; ties share a rank."""
    w = Window.partitionBy(*keys).orderBy(F.col(by).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= F.lit(k)).drop("_rank")


def browsing_gaps(
    events: DataFrame,
    scope: Sequence[str] = (),
    tiebreak: str = "line_id",
    rows_per_slice: int | None = DEFAULT_ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``before_time`` and ``browsing_time`` (seconds since the user's previous search).

    Groups are ``(*scope, user_id)``; order is ``access_time`` (NULL first), then
    ``tiebreak``. ``browsing_time`` is NULL on a group's first row and when either
    time is NULL.
    """
    prev = previous_in_order(
        events, [*scope, "user_id"], ["access_time", tiebreak], "access_time", "before_time", rows_per_slice
    )
    return prev.withColumn("browsing_time", F.col("access_time") - F.col("before_time"))


def ranked_gaps(gaps: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``: standard rank of ``browsing_time`` per user, longest first, NULLs last."""
    keys = [*scope, "user_id", "browsing_time"]
    names = [f"_k{i}" for i in range(len(keys))]
    counts = gaps.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias("_n"))
    longer = Window.partitionBy(*names[:-1]).orderBy(F.col(names[-1]).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("rank", (F.coalesce(F.sum("_n").over(longer), F.lit(0)) + 1).cast("int")).drop("_n")
    return gaps.join(ranks, null_safe_keys(gaps, ranks, list(zip(keys, names)))).drop(*names)


def search_interest(
    events: DataFrame,
    scope: Sequence[str] = (),
    k: int = 2,
    tiebreak: str = "line_id",
    rows_per_slice: int | None = DEFAULT_ROWS_PER_SLICE,
) -> DataFrame:
    """Each user's result lists following the ``k`` longest pauses, per scope.

    Returns ``*scope, user_id, items, browsing_time``. Every row counts, whatever
    its path, level or message; a group with fewer than ``k`` measured gaps also
    returns NULL gaps, and ties can return more than ``k`` rows.
    """
    gaps = browsing_gaps(events, scope, tiebreak, rows_per_slice)
    top = top_ranked(gaps, [*scope, "user_id"], "browsing_time", k)
    return top.select(*scope, "user_id", "items", "browsing_time")


def session_interest(
    events: DataFrame,
    k: int = 2,
    pause: int = SESSION_PAUSE,
    rows_per_slice: int | None = DEFAULT_ROWS_PER_SLICE,
) -> DataFrame:
    """``session_start, user_id, items, browsing_time`` after each session's ``k`` longest pauses.

    A search ``pause`` seconds or more after the user's previous one starts a session. A
    user's rows without a time are a session of their own. Searches in the same second are in
    the same session, so starts are carried over one row for each second with a search, and
    within days first. However many searches a user makes, no task orders more than that.
    """
    gaps = browsing_gaps(events, (), "line_id", rows_per_slice)
    begins = F.col("browsing_time").isNull() | (F.col("browsing_time") >= pause)
    gaps = gaps.withColumn("_start", F.when(begins, F.col("access_time")))
    timed = gaps.where(F.col("access_time").isNotNull()).groupBy(F.col("user_id").alias("_user"), F.col("access_time").alias("_at"))
    seconds = timed.agg(F.max("_start").alias("_start")).withColumn("_day", F.floor(F.col("_at") / 86400))
    today = Window.partitionBy("_user", "_day").orderBy("_at")
    earlier = Window.partitionBy("_of").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy(F.col("_user").alias("_of"), F.col("_day").alias("_on")).agg(F.max("_start").alias("_latest"))
    carried = days.select("_of", "_on", F.max("_latest").over(earlier).alias("_carried"))
    running = seconds.withColumn("_today", F.max("_start").over(today))
    starts = running.join(carried, null_safe_keys(running, carried, [("_user", "_of"), ("_day", "_on")])).select(
        "_user", "_at", F.lit(None).cast("long").alias("_apart"), F.coalesce("_today", "_carried").alias("session_start")
    )
    # Rows without a time match no start; their lines spread them over the join's tasks.
    rows = gaps.select(
        "user_id", "items", "access_time", F.when(~begins, F.col("browsing_time")).alias("browsing_time"), F.when(F.col("access_time").isNull(), F.col("line_id")).alias("_apart_of")
    )
    joined = rows.join(starts, null_safe_keys(rows, starts, [("user_id", "_user"), ("access_time", "_at"), ("_apart_of", "_apart")]), "left")
    top = top_ranked(joined, ["user_id", "session_start"], "browsing_time", k)
    return top.select("session_start", "user_id", "items", "browsing_time")


def measured_interest(
    events: DataFrame,
    k: int = 2,
    tiebreak: str = "line_id",
    rows_per_slice: int | None = DEFAULT_ROWS_PER_SLICE,
) -> DataFrame:
    """Search interest over measured pauses only.

    Gaps are computed over all rows; then rows with a NULL user, items or gap
    are removed and the rest ranked. The output holds no NULL.
    """
    gaps = browsing_gaps(events, (), tiebreak, rows_per_slice)
    kept = gaps.where(
        F.col("user_id").isNotNull() & F.col("items").isNotNull() & F.col("browsing_time").isNotNull()
    )
    return top_ranked(kept, ["user_id"], "browsing_time", k).select("user_id", "items", "browsing_time")


def named_user_interest(
    events: DataFrame,
    k: int = 2,
    tiebreak: str = "line_id",
    rows_per_slice: int | None = DEFAULT_ROWS_PER_SLICE,
) -> DataFrame:
    """Search interest without the anonymous group; empty and blank ids stay users."""
    return search_interest(events.where(F.col("user_id").isNotNull()), (), k, tiebreak, rows_per_slice)


def visit_interest(
    visits: DataFrame,
    k: int = 2,
    rows_per_slice: int | None = DEFAULT_ROWS_PER_SLICE,
) -> DataFrame:
    """Result lists following each visitor's ``k`` longest measured pauses.

    ``visits`` has ``user_name``, ``items`` (text) and ``t`` (epoch seconds or NULL).
    Order is ``t`` then ``items``, NULL first. Rows with a NULL name, items, time or
    previous time are removed before ranking.
    """
    prev = previous_in_order(visits, ["user_name"], ["t", "items"], "t", "_prev_t", rows_per_slice)
    kept = prev.where(
        F.col("user_name").isNotNull()
        & F.col("items").isNotNull()
        & F.col("t").isNotNull()
        & F.col("_prev_t").isNotNull()
    ).withColumn("_gap", F.col("t") - F.col("_prev_t"))
    return top_ranked(kept, ["user_name"], "_gap", k).select("user_name", "items")
