"""The continuous jobs: search, item detail, cart, the combined feed and the access-log table.

Every job reads a stream of raw lines tagged with ``batch_start`` (the arrival
interval) and ``seq`` (line order), evaluates its analysis on each micro-batch
with the same operators the table reports use, and writes the result from the
executors. Writes are keyed by the micro-batch id and replace that id's output
(dynamic partition overwrite), so a batch that is re-run after a failure or a
restart replaces its earlier attempt: with the checkpoint, every batch's output
is present exactly once.

Windows and distincts are scoped by ``batch_start``, so a micro-batch holding
several intervals (a replay catching up) gives the same rows as one micro-batch
per interval. Apart from ``start_search_carry_job`` and ``start_renewed_cart_job`` no
state is kept between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from shoplens.operators import cart as cart_ops
from shoplens.operators import events as ev
from shoplens.operators import gaps as gap_ops
from shoplens.operators import records, views
from shoplens.operators.feed import interest_feed, product_interest, shop_signals, summed_interest
from shoplens.operators.joins import Measured
from shoplens.operators.parse import access_log, is_malformed
from shoplens.operators.visits import VISIT_SCHEMA, merged_visits, visits
from shoplens.functions.batching import utc_day
from shoplens.schemas import ACCESS_LOG_COLUMNS, SEARCH_FEED, SHOP_FEED
from shoplens.sources.text import in_file_order
from shoplens.streaming import held
from shoplens.streaming.summed import SummedTable

# Seconds for which a cart product that was published isn't published again.
HOLD_SECONDS = 24 * 3600
# Buckets that these pairs are dealt out to. A checkpoint holds for one number of buckets only.
HELD_BUCKETS = 1024
LAST_SCHEMA = "user_id string, batch_start timestamp, access_time long"
PROFILE_SCHEMA = "user_id string, product_id string, searches long, views long, carts long, last_batch_start timestamp"
MARKER_SCHEMA = "topic string, partition int, _stop long, batch_id long"
LIVE_TRIGGER = {"processingTime": "5 seconds"}
BatchTransform = Callable[[DataFrame], DataFrame]
Publisher = Callable[[DataFrame], None]


# ---- per-batch analyses (lines: batch_start, seq, value) --------------------


def search_rows(lines: DataFrame) -> DataFrame:
    """``batch_start, user_id, items, browsing_time``: two longest pauses per user and batch."""
    events = ev.search_events(lines)
    return gap_ops.search_interest(events, scope=["batch_start"], tiebreak="seq", rows_per_slice=None)


def detail_rows(lines: DataFrame) -> DataFrame:
    """``batch_start, user_id, product_id``: successful views, duplicates kept."""
    return views.detail_views(ev.detail_events(lines), carry=["batch_start"])


def cart_rows(lines: DataFrame) -> DataFrame:
    """``batch_start, user_id, product_id``: distinct cart products per user and batch."""
    return cart_ops.cart_interest(ev.cart_events(lines), scope=["batch_start"])


def search_records(lines: DataFrame) -> DataFrame:
    """Keyed search records: value ``{"items", "browsing_time"}``."""
    return records.keyed_records(search_rows(lines), records.search_value(), ["batch_start"])


def detail_records(lines: DataFrame) -> DataFrame:
    """Keyed detail records: value ``{"product_id"}``."""
    return records.keyed_records(detail_rows(lines), records.product_value(), ["batch_start"])


def cart_records(lines: DataFrame) -> DataFrame:
    """Keyed cart records: value ``{"product_id"}``."""
    return records.keyed_records(cart_rows(lines), records.product_value(), ["batch_start"])


def feed_rows(lines: DataFrame) -> DataFrame:
    """Signal-tagged rows of all three analyses from lines tagged with ``feed``."""
    search = lines.where(F.col("feed") == F.lit(SEARCH_FEED)).drop("feed")
    shop = lines.where(F.col("feed") == F.lit(SHOP_FEED)).drop("feed")
    return interest_feed(search_rows(search), shop_signals(ev.cart_events(shop)))


def feed_records(lines: DataFrame) -> DataFrame:
    """``feed_rows`` as keyed records."""
    return records.encode_records(feed_rows(lines), carry=["batch_start"])


def profile_rows(lines: DataFrame) -> DataFrame:
    """What a micro-batch adds to the profile of each user's interest in each product."""
    return product_interest(feed_rows(lines))


# ---- sinks -----------------------------------------------------------------


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Replace micro-batch ``batch_id``'s part of a Parquet sink with ``df``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(sink)
    )


def start_batch_job(
    lines: DataFrame,
    transform: BatchTransform,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    publish: Publisher | None = None,
) -> StreamingQuery:
    """Run ``transform`` on every micro-batch of ``lines`` and store its rows per batch id.

    With ``publish`` the rows go there instead of the ``sink`` folder, such as to a topic:
    ``lambda rows: write_topic(rows, servers, topic)``. A batch that is run again after a
    failure is published again; a folder holds each batch once.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = transform(in_file_order(batch))
        if publish:
            publish(rows)
        else:
            write_batch(rows, sink, batch_id)

    writer = lines.writeStream.outputMode("append").foreachBatch(run).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


def start_search_job(
    lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, publish: Publisher | None = None
) -> StreamingQuery:
    """The search job: each user's two longest pauses per batch, published as keyed records."""
    return start_batch_job(lines, search_records, sink, checkpoint, trigger, "search_interest", publish)


def start_detail_job(
    lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, publish: Publisher | None = None
) -> StreamingQuery:
    """The item-detail job: successful views per batch, published as keyed records."""
    return start_batch_job(lines, detail_records, sink, checkpoint, trigger, "detail_views", publish)


def start_cart_job(
    lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, publish: Publisher | None = None
) -> StreamingQuery:
    """The cart job: distinct cart products per user and batch, published as keyed records."""
    return start_batch_job(lines, cart_records, sink, checkpoint, trigger, "cart_interest", publish)


def _both(search_lines: DataFrame, shop_lines: DataFrame) -> DataFrame:
    return search_lines.withColumn("feed", F.lit(SEARCH_FEED)).unionByName(
        shop_lines.withColumn("feed", F.lit(SHOP_FEED))
    )


def start_feed_job(
    search_lines: DataFrame,
    shop_lines: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    publish: Publisher | None = None,
) -> StreamingQuery:
    """All three jobs as one query into one topic, each record tagged with its signal."""
    return start_batch_job(_both(search_lines, shop_lines), feed_records, sink, checkpoint, trigger, "interest_feed", publish)


def interest_profile(spark: SparkSession, path: str, period: int = 1000) -> SummedTable:
    """The stored profile of every user's interest in every product; ``read`` gives
    ``user_id, product_id, searches, views, carts, last_batch_start``."""
    return SummedTable(spark, path, PROFILE_SCHEMA, summed_interest, period)


def start_profile_job(
    search_lines: DataFrame, shop_lines: DataFrame, profile: SummedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the interest profile up to date from both feeds; nothing counts twice, restarts included."""
    return _start_table_job(_both(search_lines, shop_lines), lambda lines: profile_rows(in_file_order(lines)), profile, checkpoint, trigger, "interest_profile")


def _start_table_job(
    lines: DataFrame, transform: BatchTransform, table: SummedTable, checkpoint: str, trigger: dict | None, name: str
) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        table.add(transform(batch), batch_id)

    writer = lines.writeStream.outputMode("append").foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.queryName(name).trigger(**(trigger or LIVE_TRIGGER)).start()


def visit_table(spark: SparkSession, path: str, period: int = 1000) -> SummedTable:
    """The stored visits of every user; ``read`` gives the columns of ``operators.visits.visits``."""
    return SummedTable(spark, path, VISIT_SCHEMA, merged_visits, period)


def start_visits_job(
    search_lines: DataFrame, shop_lines: DataFrame, table: SummedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the visits up to date from both feeds, in whatever order and batches lines arrive.

    Each micro-batch adds the visits found in it alone. Reading merges them with those of
    other batches, so a late line still lengthens a visit or joins two into one.
    """
    found = lambda lines: visits(ev.user_events(lines.select("feed", "value")))
    return _start_table_job(_both(search_lines, shop_lines), found, table, checkpoint, trigger, "visits")


def start_search_replay(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Search interest rows (not records) per replayed interval."""
    return start_batch_job(lines, search_rows, sink, checkpoint, trigger, "search_replay")


def start_cart_replay(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Cart interest rows (not records) per replayed interval."""
    return start_batch_job(lines, cart_rows, sink, checkpoint, trigger, "cart_replay")


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the block ends, also on error (``with running(start_cart_job(...)) as q:``)."""
    try:
        yield query
    finally:
        query.stop()


# ---- console preview ---------------------------------------------------------


def start_console_preview(
    lines: DataFrame, sink: str, checkpoint: str, n: int = 100, trigger: dict | None = None
) -> StreamingQuery:
    """Print up to ``n`` detail views of every batch interval; the printed rows are also stored."""

    def run(batch: DataFrame, batch_id: int) -> None:
        shown = views.preview_per_batch(detail_rows(batch), n).persist()
        try:
            rows = shown.count()
            print(f"-- detail views preview, micro-batch {batch_id}: {rows} rows")
            # By and by: the driver holds one partition at a time.
            for row in shown.orderBy("batch_start").toLocalIterator():
                print(*row, sep=" | ")
            write_batch(shown, sink, batch_id)
        finally:
            shown.unpersist()

    writer = lines.writeStream.outputMode("append").foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


# ---- access-log table --------------------------------------------------------


def start_access_log_job(
    search_lines: DataFrame,
    shop_lines: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse both feeds continuously into a day-partitioned table plus a quarantine.

    Input streams carry ``line_id``, ``arrived_at`` and ``value``. Each batch is
    parsed once (kept for its two writes) and written under ``day=/batch_id=``,
    replacing an earlier attempt of the same batch.
    """
    lines = search_lines.withColumn("feed", F.lit(SEARCH_FEED)).unionByName(
        shop_lines.withColumn("feed", F.lit(SHOP_FEED))
    ).select("feed", "line_id", "arrived_at", "value")

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = access_log(batch, keep_value=True).persist()
        try:
            bad = is_malformed()
            good = parsed.where(~bad).select(*ACCESS_LOG_COLUMNS, utc_day("access_time").alias("day"))
            (
                good.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "batch_id")
                .parquet(table)
            )
            write_batch(parsed.where(bad).select("feed", "line_id", "value"), quarantine, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.outputMode("append").foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


# ---- search gaps carried across batches --------------------------------------


def last_searches(spark: SparkSession, path: str, period: int = 50) -> SummedTable:
    """The stored time of every user's last search; of several batches, the latest counts."""
    latest = lambda rows: rows.groupBy("user_id").agg(F.max("batch_start").alias("batch_start"), F.max_by("access_time", "batch_start").alias("access_time"))
    return SummedTable(spark, path, LAST_SCHEMA, latest, period)


def carry_gap_rows(events: DataFrame, before: DataFrame) -> DataFrame:
    """Search interest of a micro-batch where pauses may reach back to an earlier batch.

    ``before`` has each user's last search of earlier batches. It takes its place ahead of the
    user's rows and is left out again. Rows are ranked per (batch_start, user); ranks 1-2 stay.
    """
    rows = events.withColumn("_new", F.lit(True)).unionByName(before, allowMissingColumns=True).withColumn("_b", F.unix_seconds("batch_start"))
    prev = gap_ops.previous_in_order(rows, ["user_id"], ["_b", "access_time", "seq"], "access_time", rows_per_slice=None)
    gaps = prev.where("_new").withColumn("browsing_time", F.col("access_time") - F.col("before_time"))
    return gap_ops.top_ranked(gaps, ["batch_start", "user_id"], "browsing_time").select("batch_start", "user_id", "items", "browsing_time")


def start_search_carry_job(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store ``carry_gap_rows`` of each micro-batch per batch id. Batches must come in order.

    The users' last searches are kept in a table beside the checkpoint's own files.
    """
    table = last_searches(lines.sparkSession, f"{checkpoint}/last-searches")

    def run(batch: DataFrame, batch_id: int) -> None:
        events = ev.search_events(in_file_order(batch)).select("batch_start", "seq", "user_id", "access_time", "items")
        before = table.read(batch_id) if batch_id else batch.sparkSession.createDataFrame([], LAST_SCHEMA)
        write_batch(carry_gap_rows(events, before), sink, batch_id)
        # Rows without a time come first, so the last row has the latest time, if any has one.
        ends = events.groupBy("user_id", "batch_start").agg(F.max("access_time").alias("access_time"))
        table.add(table.total(ends), batch_id)

    writer = lines.writeStream.outputMode("append").foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


# ---- cart products without repeats ---------------------------------------------


def renewed_cart_rows(lines: DataFrame, seconds: int = HOLD_SECONDS, late: str = "1 hour") -> DataFrame:
    """``batch_start, user_id, product_id``: streaming cart interest, each pair at its first
    batch and then no sooner than ``seconds`` after the batch that last gave it.

    State is one number for each pair, and it goes within an hour after the pair's time is over. Batches must
    come in order: one that comes ``late`` or more behind the newest is dropped.
    """
    pairs = cart_ops.all_pairs(ev.cart_events(lines.withWatermark("batch_start", late)), ["batch_start"])
    cloudpickle.register_pickle_by_value(held)
    bucket = F.pmod(F.xxhash64("user_id", "product_id"), F.lit(HELD_BUCKETS))
    rows = pairs.withColumn("at", F.unix_seconds("batch_start")).withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        held.held_back(seconds), held.HELD_OUTPUT, held.HELD_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return rows.select(F.timestamp_seconds("at").alias("batch_start"), "user_id", "product_id")


def start_renewed_cart_job(
    lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, publish: Publisher | None = None
) -> StreamingQuery:
    """The cart job without repeats: publish a pair once a day at most, as a keyed record."""
    encode = lambda rows: records.keyed_records(rows, records.product_value(), ["batch_start"])
    return start_batch_job(renewed_cart_rows(lines), encode, sink, checkpoint, trigger, "renewed_cart_interest", publish)


# ---- topic consumer ------------------------------------------------------------


class TopicConsumer:
    """Decodes a topic's records and stops each partition at its first end marker.

    ``topic_records`` is a stream with the Kafka source's columns, delivered in offset order
    per partition. Once every one of ``partitions`` has ended, the query stops by itself;
    without them it runs on, and still takes nothing behind a marker. The markers, at most
    one for each partition, are kept in memory and in the folder ``markers``, from which a
    restarted consumer takes them up.
    """

    def __init__(self, topic_records: DataFrame, topic: str, sink: str, markers: str, checkpoint: str, partitions: Iterable[int] = (), trigger: dict | None = None):
        self.topic, self.sink, self.markers = topic, sink, markers
        self.partitions = set(partitions)
        self.stops: dict[int, int] | None = None
        self._ended_in: int | None = None
        writer = topic_records.writeStream.outputMode("append").foreachBatch(self._run).option("checkpointLocation", checkpoint)
        self.query = writer.trigger(**(trigger or LIVE_TRIGGER)).start()

    @property
    def ended(self) -> bool:
        """Whether all partitions have reached their end markers."""
        return self._ended_in is not None

    def _run(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.stops is None:
            earlier = spark.read.schema(MARKER_SCHEMA).parquet(self.markers).where(F.col("batch_id") < batch_id) if batch_id else None
            self.stops = dict(earlier.groupBy("partition").agg(F.min("_stop")).collect()) if earlier else {}
        if self.ended:
            return
        mine = batch.where((F.col("topic") == F.lit(self.topic)) & ~F.col("partition").isin(*self.stops))
        found = records.first_markers(mine).collect()
        write_batch(spark.createDataFrame(found, "topic string, partition int, _stop long"), self.markers, batch_id)
        stops = Measured(spark.createDataFrame(found, "_mt string, _mp int, _stop long"), len(found))
        write_batch(records.decode_records(records.cut_at_stops(mine, stops)), self.sink, batch_id)
        self.stops |= {row.partition: row._stop for row in found}
        if self.partitions and self.partitions <= self.stops.keys():
            self._ended_in = batch_id

    def wait(self, pause: float = 0.2) -> None:
        """Return when the query has ended: stopped after the batch with the last marker, or drained."""
        while self.query.isActive:
            done = self.query.lastProgress
            if self.ended and done and done["batchId"] >= self._ended_in:
                self.query.stop()
            else:
                self.query.awaitTermination(pause)
        if self.query.exception():
            raise self.query.exception()
