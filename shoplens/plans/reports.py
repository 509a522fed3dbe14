"""Whole-table reports: each function takes a session and the folder holding the
tables and returns a lazy DataFrame with a fixed set of columns.

These are the batch forms of the analyses. Per-batch reports tag each line with
the 5-second arrival interval it would have been streamed in and add that tag to
every grouping key, so all micro-batches are computed by one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.batching import interval_start, utc_day
from shoplens.functions.logline import plain_epoch_seconds
from shoplens.operators import cart as cart_ops
from shoplens.operators import events as ev
from shoplens.operators import gaps as gap_ops
from shoplens.operators import health, outcomes, parse, records, suggestions, tokens, views
from shoplens.operators import visits as visit_ops
from shoplens.operators.addresses import identify_anonymous
from shoplens.operators.feed import interest_feed as stack_feed, shop_signals
from shoplens.schemas import HEADER_COLUMNS, REQUEST_COLUMNS, RESPONSE_COLUMNS, SEARCH_FEED, SHOP_FEED
from shoplens.sources.tables import read_feed, read_feeds, read_table, read_token_lists, read_topic_records

# Rows printed per micro-batch by the console preview.
PREVIEW_ROWS = 100


def _lines(spark: SparkSession, root: str, feed: str, batched: bool = False) -> DataFrame:
    """Raw lines of one feed with ``line_id`` (and ``batch_start`` when ``batched``)."""
    lines = read_feed(spark, root, feed)
    cols = ["line_id", "value"]
    if batched:
        return lines.select(interval_start("arrived_at").alias("batch_start"), *cols)
    return lines.select(*cols)


# ---- parsing -------------------------------------------------------------


def log_fields(spark: SparkSession, root: str) -> DataFrame:
    """The six header fields of every line of both feeds; time as epoch seconds."""
    lines = read_feeds(spark, root).select("feed", "line_id", "value")
    return parse.log_fields(lines).select("feed", "line_id", *HEADER_COLUMNS)


def request_fields(spark: SparkSession, root: str) -> DataFrame:
    """Method, path, HTTP version and referrer of every line of both feeds."""
    lines = read_feeds(spark, root).select("feed", "line_id", "value")
    return parse.request_parts(lines).select("feed", "line_id", *REQUEST_COLUMNS)


def response_fields(spark: SparkSession, root: str) -> DataFrame:
    """Status, duration and raw payload text of every line of both feeds."""
    lines = read_feeds(spark, root).select("feed", "line_id", "value")
    return parse.response_parts(lines).select("feed", "line_id", *RESPONSE_COLUMNS)


def access_log(spark: SparkSession, root: str) -> DataFrame:
    """The typed access-log record of every line of both feeds."""
    return parse.access_log(read_feeds(spark, root))


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of both feeds whose header cannot be parsed, for quarantine."""
    return parse.malformed_lines(read_feeds(spark, root).select("feed", "line_id", "value"))


def service_health_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Requests, server errors and the 95th percentile of durations of each page and hour."""
    lines = parse.access_log(read_feeds(spark, root), keep_value=True)
    return health.service_health(lines.where(~parse.is_malformed()))


# ---- event tables ---------------------------------------------------------


def payload_decode_search(spark: SparkSession, root: str) -> DataFrame:
    """Search-feed payloads decoded with the search schema."""
    return ev.payload_decode(_lines(spark, root, SEARCH_FEED), "search_items")


def payload_decode_detail(spark: SparkSession, root: str) -> DataFrame:
    """Shop-feed payloads decoded with the item-detail schema."""
    return ev.payload_decode(_lines(spark, root, SHOP_FEED), "item_detail")


def payload_decode_cart(spark: SparkSession, root: str) -> DataFrame:
    """Shop-feed payloads decoded with the cart schema."""
    return ev.payload_decode(_lines(spark, root, SHOP_FEED), "shop_car")


def search_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed search event table."""
    return ev.search_events(_lines(spark, root, SEARCH_FEED))


def detail_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed item-detail event table (every shop line)."""
    return ev.detail_events(_lines(spark, root, SHOP_FEED))


def cart_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed cart event table (every shop line)."""
    return ev.cart_events(_lines(spark, root, SHOP_FEED))


# ---- item-detail views ----------------------------------------------------


def successful_lines(spark: SparkSession, root: str) -> DataFrame:
    """Shop lines logged with level INFO and message OK."""
    lines = parse.access_log(_lines(spark, root, SHOP_FEED))
    return views.successful_lines(lines).select("line_id", "request_path", "response_info_status")


def detail_item_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed product of each item-detail event, with its position."""
    return views.item_explode(ev.detail_events(_lines(spark, root, SHOP_FEED)), carry=["line_id"])


def detail_views(spark: SparkSession, root: str) -> DataFrame:
    """(user, product) per listed item of each successful shop line; duplicates kept."""
    return views.detail_views(ev.detail_events(_lines(spark, root, SHOP_FEED)))


def detail_views_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Detail views tagged with the 5-second arrival batch of their line."""
    events = ev.detail_events(_lines(spark, root, SHOP_FEED, batched=True))
    return views.detail_views(events, carry=["batch_start"])


def detail_views_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed products of each UTC day; views without a time form one group."""
    seen = views.detail_views(ev.detail_events(_lines(spark, root, SHOP_FEED)), carry=["access_time"])
    return views.top_products(seen.withColumn("day", utc_day("access_time")))


def views_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Detail views with what orders them: access time, line and position in the line's items."""
    events = views.successful_lines(ev.detail_events(_lines(spark, root, SHOP_FEED)))
    return views.complete_pairs(views.item_explode(events, carry=["line_id", "access_time"]))


def suggested_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten new products for each user, learned from all views but each user's last product."""
    pairs, _ = suggestions.split_last_view(views_in_order(spark, root))
    return suggestions.suggest(pairs)


def products_opened_next(spark: SparkSession, root: str) -> DataFrame:
    """The ten products that most users open right after each product."""
    events = views.successful_lines(ev.cart_events(_lines(spark, root, SHOP_FEED)))
    pages = events.where(views.is_product_page() & F.col("access_time").isNotNull())
    return views.opened_next(views.complete_pairs(views.item_explode(pages, carry=["line_id", "access_time"])))


def console_preview(spark: SparkSession, root: str) -> DataFrame:
    """Up to 100 detail views per 5-second batch, as the console preview prints them."""
    return views.preview_per_batch(detail_views_by_batch(spark, root), PREVIEW_ROWS)


# ---- cart -----------------------------------------------------------------


def cart_check_actions(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines that check or uncheck items."""
    events = ev.cart_events(_lines(spark, root, SHOP_FEED))
    return cart_ops.check_actions(events).select("line_id", "user_id", "items", "checked")


def cart_add_actions(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines that add a product."""
    events = ev.cart_events(_lines(spark, root, SHOP_FEED))
    return cart_ops.add_actions(events).select("line_id", "user_id", "product_id", "quantity")


def cart_check_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(user, product) per listed item of each check action."""
    return cart_ops.check_pairs(ev.cart_events(_lines(spark, root, SHOP_FEED)))


def cart_add_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(user, product) per add action."""
    return cart_ops.add_pairs(ev.cart_events(_lines(spark, root, SHOP_FEED)))


def cart_pairs_all(spark: SparkSession, root: str) -> DataFrame:
    """Check pairs and add pairs together, duplicates kept."""
    return cart_ops.all_pairs(ev.cart_events(_lines(spark, root, SHOP_FEED)))


def cart_interest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user, product) pairs checked or added, over the whole feed."""
    return cart_ops.cart_interest(ev.cart_events(_lines(spark, root, SHOP_FEED)))


def cart_interest_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cart (user, product) pairs within each 5-second arrival batch."""
    events = ev.cart_events(_lines(spark, root, SHOP_FEED, batched=True))
    return cart_ops.cart_interest(events, scope=["batch_start"])


def cart_contents(spark: SparkSession, root: str) -> DataFrame:
    """What was left in each user's cart at the end of the log."""
    lines = _lines(spark, root, SHOP_FEED).withColumn("line", F.col("value"))
    return cart_ops.cart_contents(ev.cart_events(lines))


# ---- users across both feeds ----------------------------------------------


def _user_events(spark: SparkSession, root: str) -> DataFrame:
    return ev.user_events(read_feeds(spark, root).select("feed", "line_id", "value"))


def anonymous_lines_identified(spark: SparkSession, root: str) -> DataFrame:
    """The user seen nearest in time at the address of each line without a user."""
    return identify_anonymous(_user_events(spark, root))


def visits(spark: SparkSession, root: str) -> DataFrame:
    """Every user's visits: when they began, how long they lasted and what the user did."""
    return visit_ops.visits(_user_events(spark, root))


# ---- search gaps and interest ---------------------------------------------


def _search(spark: SparkSession, root: str, batched: bool = False) -> DataFrame:
    cols = ["line_id", "user_id", "access_time", "items"]
    events = ev.search_events(_lines(spark, root, SEARCH_FEED, batched))
    return events.select(*(["batch_start"] if batched else []), *cols)


def browsing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every search line's pause since the same user's previous search."""
    gaps = gap_ops.browsing_gaps(_search(spark, root))
    return gaps.select("line_id", "user_id", "access_time", "before_time", "browsing_time")


def ranked_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every search line's pause ranked within its user, longest first."""
    ranked = gap_ops.ranked_gaps(gap_ops.browsing_gaps(_search(spark, root)))
    return ranked.select("line_id", "user_id", "browsing_time", "rank")


def search_interest(spark: SparkSession, root: str) -> DataFrame:
    """Result lists after each user's two longest pauses, whole feed as one batch."""
    return gap_ops.search_interest(_search(spark, root))


def search_interest_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Search interest within each 5-second arrival batch."""
    return gap_ops.search_interest(_search(spark, root, batched=True), scope=["batch_start"], rows_per_slice=None)


def search_interest_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Search interest within each UTC day of access time (NULL times form one day)."""
    events = _search(spark, root).withColumn("day", utc_day("access_time"))
    return gap_ops.search_interest(events, scope=["day"])


def search_interest_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Search interest within each browsing session, which ends by a pause of half an hour."""
    return gap_ops.session_interest(_search(spark, root))


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How many products listed by each search its user then viewed or put in the cart."""
    shop = _lines(spark, root, SHOP_FEED)
    seen = views.detail_views(ev.detail_events(shop), carry=["access_time"])
    return outcomes.search_outcomes(_search(spark, root), seen, cart_ops.all_pairs(ev.cart_events(shop), carry=["access_time"]))


def search_word_products(spark: SparkSession, root: str) -> DataFrame:
    """Which products users open after searching for a word, and how often each was shown."""
    searches = ev.search_events(_lines(spark, root, SEARCH_FEED))
    seen = views.detail_views(ev.detail_events(_lines(spark, root, SHOP_FEED)), carry=["access_time"])
    return outcomes.search_word_products(searches, seen)


def search_interest_measured(spark: SparkSession, root: str) -> DataFrame:
    """Search interest over measured pauses only."""
    return gap_ops.measured_interest(_search(spark, root))


def search_interest_named_users(spark: SparkSession, root: str) -> DataFrame:
    """Search interest without the anonymous group."""
    return gap_ops.named_user_interest(_search(spark, root))


def search_gaps_across_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch search interest where a user's first pause in a batch reaches back
    to the user's last search of an earlier batch.

    Ordering a user's rows by (batch, access time, line) and taking the previous
    row gives exactly that carried-over pause; ranking stays per batch.
    """
    events = _search(spark, root, batched=True).withColumn("_b", F.unix_seconds("batch_start"))
    prev = gap_ops.previous_in_order(
        events, ["user_id"], ["_b", "access_time", "line_id"], "access_time", "before_time"
    )
    gaps = prev.withColumn("browsing_time", F.col("access_time") - F.col("before_time"))
    top = gap_ops.top_ranked(gaps, ["batch_start", "user_id"], "browsing_time")
    return top.select("batch_start", "user_id", "items", "browsing_time")


def visit_interest(spark: SparkSession, root: str) -> DataFrame:
    """Result lists after each visitor's two longest measured pauses, from the visit log."""
    visits = read_table(spark, root, "visit_log").select(
        "user_name", "items", plain_epoch_seconds("access_time").alias("t")
    )
    return gap_ops.visit_interest(visits)


# ---- combined feed and records ---------------------------------------------


def interest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Search pauses, detail views and cart products per 5-second batch, tagged by signal."""
    shop = ev.cart_events(_lines(spark, root, SHOP_FEED, batched=True))
    return stack_feed(search_interest_by_batch(spark, root), shop_signals(shop))


def encode_records(spark: SparkSession, root: str) -> DataFrame:
    """The combined feed as keyed records for the interest topic."""
    return records.encode_records(interest_feed(spark, root), carry=["batch_start"])


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Topic records with text keys and typed interest fields."""
    return records.decode_records(read_topic_records(spark, root))


def until_end_marker(spark: SparkSession, root: str) -> DataFrame:
    """Each topic partition's records before its first end marker."""
    return records.until_end_marker(read_topic_records(spark, root))


# ---- keyword tokens ---------------------------------------------------------


def token_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per comma-separated token of the first keyword-list table."""
    return tokens.token_explode(read_token_lists(spark, root, "a"))


def token_union_all(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of both keyword-list tables, duplicates kept."""
    return tokens.token_union_all(read_token_lists(spark, root, "a"), read_token_lists(spark, root, "b"))


def token_union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (category, token) pairs of either keyword-list table."""
    return tokens.token_union_distinct(read_token_lists(spark, root, "a"), read_token_lists(spark, root, "b"))
