"""The event application and the other long-running streams.

The tracking application fans one topic out to three queries, each with its
own checkpoint folder:

* ``log``: decoded records appended exactly once to the event log, those of
  unregistered shoppers marked as rejected;
* ``counts``: the all-time count per product (complete mode; counts never
  expire, so late events always count), the count table replaced whole after
  every micro-batch;
* ``tap``: parsed events shown on the console.

If any query fails, the others are stopped and the failure is raised.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.decode import decode_messages
from cartlens.functions.emails import canonical_email
from cartlens.operators import reminders, trending
from cartlens.streaming.sinks import ChangesSink, LogAppendSink, SnapshotSink, TapSink
from cartlens.streaming.source import record_stream

CLOCK_TOLERANCE = "1 HOUR"
WINDOW_KEYS = ["window_start", "window_end", "product_id"]


@dataclass(frozen=True)
class AppFolders:
    """Where the application keeps its tables and checkpoints."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/tables/event_log"

    @property
    def counts(self) -> str:
        return f"{self.root}/tables/product_counts"

    @property
    def tap(self) -> str:
        return f"{self.root}/tables/tap"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start queries with ``partitions`` state-store partitions.

    A stateful query fixes its partition count when it first starts and keeps
    it in its checkpoint; restarts ignore the session setting. The session
    value is restored after the start.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _begin(writer, trigger: dict | None, partitions: int | None, spark: SparkSession) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitions(spark, partitions):
        return writer.start()


def _start(df: DataFrame, name: str, mode: str, sink, checkpoint: str, trigger: dict | None,
           partitions: int | None = None, on_stored: Callable[[str, int], None] | None = None) -> StreamingQuery:
    def store(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        if on_stored:
            on_stored(name, batch_id)

    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    return _begin(writer.foreachBatch(store), trigger, partitions, df.sparkSession)


def start_log_append(records: DataFrame, users: Callable[[], DataFrame], folders: AppFolders,
                     trigger: dict | None = None, partitions: int | None = None,
                     on_stored: Callable[[str, int], None] | None = None) -> StreamingQuery:
    """Append records to the event log, exactly once, and mark those of unknown shoppers as rejected."""
    decoded = decode_messages(records, keep=["topic_partition", "msg_offset"])
    return _start(decoded, "log", "append", LogAppendSink(users, folders.log, folders.checkpoint("log")),
                  folders.checkpoint("log"), trigger, partitions, on_stored)


def start_count_snapshot(records: DataFrame, folders: AppFolders, trigger: dict | None = None,
                         partitions: int | None = None, has_copies: bool = True,
                         on_stored: Callable[[str, int], None] | None = None) -> StreamingQuery:
    """Keep the per-product count table current, replacing it after each micro-batch."""
    counts = trending.product_counts(record_stream(records, has_copies))
    return _start(counts, "counts", "complete", SnapshotSink(folders.counts),
                  folders.checkpoint("counts"), trigger, partitions, on_stored)


def start_tap(records: DataFrame, folders: AppFolders, trigger: dict | None = None, capture: bool = False,
              partitions: int | None = None, has_copies: bool = True) -> StreamingQuery:
    """Show parsed events per micro-batch; optionally keep what was shown."""
    sink = TapSink(folders.tap if capture else None)
    return _start(record_stream(records, has_copies), "tap", "append", sink, folders.checkpoint("tap"),
                  trigger, partitions)


def start_tracking_app(records_source: Callable[[], DataFrame], users: Callable[[], DataFrame],
                       folders: AppFolders, trigger: dict | None = None,
                       capture_tap: bool = False, partitions: int | None = None,
                       has_copies: bool = True,
                       on_stored: Callable[[str, int], None] | None = None) -> list[StreamingQuery]:
    """Start log, counts and tap; ``records_source`` builds a fresh topic stream per query.

    ``has_copies`` tells whether the source can deliver a record twice, as
    overlapping exports do; for Kafka pass False, so no record keys are kept.
    ``on_stored`` is called with ``log`` or ``counts`` and the number of each
    micro-batch once its table is written, before Spark commits the batch.

    ``partitions`` sets the state-store partitions of a first start (size it
    to the topic's volume); restarts keep what their checkpoints recorded.
    """
    return [
        start_log_append(records_source(), users, folders, trigger, partitions, on_stored),
        start_count_snapshot(records_source(), folders, trigger, partitions, has_copies, on_stored),
        start_tap(records_source(), folders, trigger, capture_tap, partitions, has_copies),
    ]


def start_running_top3(records: DataFrame, products: Callable[[], DataFrame], table_dir: str,
                       checkpoint: str, trigger: dict | None = None, k: int = 3,
                       partitions: int | None = None) -> StreamingQuery:
    """Keep the trending list current: counts in state, top ``k`` written per micro-batch."""
    counts = trending.product_counts(record_stream(records))
    sink = SnapshotSink(table_dir, lambda batch: trending.trending_products(batch, products(), k))
    return _start(counts, "trending_top3", "complete", sink, checkpoint, trigger, partitions)


def start_abandoned_carts(records: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None,
                          partitions: int | None = None) -> StreamingQuery:
    """Keep the table of carts to remind shoppers of, made anew after each micro-batch.

    A late purchase or add thus takes back a reminder that it disproves. The
    state holds the cart times of each shopper and product; as sets, so copies
    of a record need no state of their own.
    """
    moments = reminders.cart_moments(decode_messages(records, keep=["publish_ts"]))
    return _start(moments, "abandoned_carts", "complete", SnapshotSink(table_dir, reminders.abandoned_carts),
                  checkpoint, trigger, partitions)


def start_running_last_interaction(records: DataFrame, table_dir: str, checkpoint: str,
                                   trigger: dict | None = None, partitions: int | None = None,
                                   on_stored: Callable[[str, int], None] | None = None) -> StreamingQuery:
    """Keep each shopper's latest event time per product; upsert changed pairs.

    Each micro-batch writes only the pairs it changed; read the table with
    ``sinks.read_max_table(spark, table_dir, ["email", "product_id"], "last_ts")``.
    """
    latest = (
        decode_messages(records)  # copies of a record don't change a maximum
        .where(F.col("email").isNotNull())
        .groupBy(canonical_email("email").alias("email"), "product_id")
        .agg(F.max("event_ts").alias("last_ts"))
    )
    return _start(latest, "last_interaction", "update", ChangesSink(table_dir), checkpoint, trigger, partitions, on_stored)


def start_message_dedup(records: DataFrame, table_dir: str, checkpoint: str,
                        trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write each (topic_partition, msg_offset) once to a Parquet table (file sink)."""
    unique = records.dropDuplicates(["topic_partition", "msg_offset"])
    writer = (unique.writeStream.queryName("dedup").outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table_dir))
    return _begin(writer, trigger, partitions, records.sparkSession)


def misdated() -> Column:
    """Whether a record's event time is missing or lies well after its publish time."""
    latest = F.col("publish_ts") + F.expr(f"INTERVAL {CLOCK_TOLERANCE}")
    return F.col("event_ts").isNull() | F.coalesce(F.col("event_ts") > latest, F.lit(False))


def start_misdated_events(records: DataFrame, table_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append the records that no hourly window can hold to a table of their own."""
    decoded = decode_messages(records, keep=["topic_partition", "msg_offset", "publish_ts"]).where(misdated())
    writer = (decoded.writeStream.queryName("misdated_events").outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table_dir))
    return _begin(writer, trigger, None, records.sparkSession)


def start_windowed_counts(records: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None,
                          window: str = "1 hour", lateness: str = "2 hours",
                          partitions: int | None = None) -> StreamingQuery:
    """Per-product counts in event-time windows; events later than ``lateness`` are dropped.

    Each micro-batch writes the counts it changed, so open windows are in the
    table too; read the latest counts with ``sinks.read_max_table(spark,
    table_dir, WINDOW_KEYS, "event_count")``. State stays bounded by the
    windows that the event-time watermark has not passed. Events dated more than
    ``CLOCK_TOLERANCE`` after their publish time come from a wrong clock; they
    don't move the watermark and are left to :func:`start_misdated_events`.
    """
    events = record_stream(records).where(~misdated())
    counts = (
        events.withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", window).alias("w"), "product_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "product_id", "event_count")
    )
    sink = ChangesSink(table_dir)  # a window's count only grows
    return _start(counts, "windowed_counts", "update", sink, checkpoint, trigger, partitions)


def run_together(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait for all queries; when any one fails, stop the rest and raise its error.

    For unbounded triggers this runs until a query stops or fails.
    """
    try:
        while True:
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            if not any(q.isActive for q in queries):
                return
            for q in queries:
                if q.isActive:
                    q.awaitTermination(poll_seconds)
                    break
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
