"""Streaming jobs run over a folder of tables until the topic export is consumed.

Each job streams ``tracking_messages`` from ``tables_dir`` (exported topic
records) with an ``availableNow`` trigger, writes its tables and checkpoints
into a fresh folder under ``spark.checkpoint.dir``, and returns what it wrote
read back. In production the same ``start_*`` functions run on the Kafka
stream with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.decode import with_decoded
from cartlens.operators import personal, trending
from cartlens.plans import maintenance
from cartlens.schemas import PRODUCT_COLUMNS, TOPIC_RECORD_SCHEMA
from cartlens.session import run_dir
from cartlens.sources import event_log, storage, tables
from cartlens.streaming import app
from cartlens.streaming.sinks import read_max_table, read_tap
from cartlens.streaming.source import file_topic_stream

ONCE = {"availableNow": True}
TOPIC_EXPORT = "tracking_messages.parquet"

TAP_SCHEMA = T.StructType([
    T.StructField("parsed_timestamp", T.TimestampType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("email", T.StringType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("event_count", T.LongType()),
])


def _parallelism(spark: SparkSession) -> int:
    """State partitions for a first start: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic export as a stream, whether stored as one Parquet file or a folder of them."""
    path = f"{tables_dir.rstrip('/')}/{TOPIC_EXPORT}"
    if storage.is_folder(spark, path):
        return file_topic_stream(spark, path, "*.parquet")
    return file_topic_stream(spark, tables_dir, TOPIC_EXPORT)


def _snapshot_or_empty(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    df = storage.read_snapshot(spark, table_dir)
    return spark.createDataFrame([], schema) if df is None else df


def tracking_stream_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the event application over the topic export; return the final count table."""
    folders = app.AppFolders(run_dir(spark, "tracking_app"))
    queries = app.start_tracking_app(lambda: _topic(spark, tables_dir), lambda: tables.users(spark, tables_dir),
                                     folders, trigger=ONCE,
                                     partitions=_parallelism(spark))
    app.run_together(spark, queries)
    return _snapshot_or_empty(spark, folders.counts, COUNTS_SCHEMA)


def stream_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream records into the event log; return the rows appended to it."""
    folders = app.AppFolders(run_dir(spark, "log_append"))
    q = app.start_log_append(_topic(spark, tables_dir), lambda: tables.users(spark, tables_dir), folders, ONCE,
                                 partitions=_parallelism(spark))
    app.run_together(spark, [q])
    return event_log.read_accepted(spark, folders.log)


def stream_rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream records into the event log; return the rejected rows."""
    folders = app.AppFolders(run_dir(spark, "log_append"))
    q = app.start_log_append(_topic(spark, tables_dir), lambda: tables.users(spark, tables_dir), folders, ONCE,
                                 partitions=_parallelism(spark))
    app.run_together(spark, [q])
    return event_log.read_rejected(spark, folders.log)


def stream_count_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-product counts; return the final snapshot of the count table."""
    folders = app.AppFolders(run_dir(spark, "count_snapshot"))
    q = app.start_count_snapshot(_topic(spark, tables_dir), folders, ONCE, partitions=_parallelism(spark))
    app.run_together(spark, [q])
    return _snapshot_or_empty(spark, folders.counts, COUNTS_SCHEMA)


def event_tap_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console tap of parsed events; return every row the tap showed."""
    folders = app.AppFolders(run_dir(spark, "tap"))
    q = app.start_tap(_topic(spark, tables_dir), folders, ONCE, capture=True,
                      partitions=_parallelism(spark))
    app.run_together(spark, [q])
    return read_tap(spark, folders.tap, TAP_SCHEMA)


def running_trending_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the trending list current while records stream in; return the final list."""
    root = run_dir(spark, "trending_top3")
    q = app.start_running_top3(_topic(spark, tables_dir), lambda: tables.products(spark, tables_dir),
                               f"{root}/tables/trending", f"{root}/checkpoints/top3", ONCE,
                               partitions=_parallelism(spark))
    app.run_together(spark, [q])
    df = storage.read_snapshot(spark, f"{root}/tables/trending")
    if df is None:
        df = trending.trending_products(spark.createDataFrame([], COUNTS_SCHEMA), tables.products(spark, tables_dir))
    return df.orderBy("rank")


def abandoned_cart_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic and keep the products that shoppers added and didn't buy within a day; return the final table."""
    root = run_dir(spark, "abandoned_carts")
    table = f"{root}/tables/abandoned_carts"
    q = app.start_abandoned_carts(_topic(spark, tables_dir), table, f"{root}/checkpoints/abandoned_carts", ONCE,
                                  partitions=_parallelism(spark))
    app.run_together(spark, [q])
    return _snapshot_or_empty(spark, table, "email string, product_id long, added_ts timestamp")


def running_last_interaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each shopper's latest event time per product; return the final serving table."""
    root = run_dir(spark, "last_interaction")
    table = f"{root}/tables/last_interaction"
    q = app.start_running_last_interaction(_topic(spark, tables_dir), table,
                                           f"{root}/checkpoints/last_interaction", ONCE,
                                           partitions=_parallelism(spark))
    app.run_together(spark, [q])
    result = read_max_table(spark, table, ["email", "product_id"], "last_ts")
    if result is None:
        schema = T.StructType([T.StructField("email", T.StringType()), T.StructField("product_id", T.LongType()),
                               T.StructField("last_ts", T.TimestampType())])
        return spark.createDataFrame([], schema)
    return result


def write_storefront(spark: SparkSession, folders: app.AppFolders, products: DataFrame) -> DataFrame:
    """Make the shop's trending and recently-touched lists from the application's tables; return both.

    Each list is written as a new version of its serving table.
    """
    counts = _snapshot_or_empty(spark, folders.counts, COUNTS_SCHEMA)
    recents = personal.recent_products_all_users(event_log.read_accepted(spark, folders.log), products)
    trending_dir, recents_dir = f"{folders.root}/tables/trending", f"{folders.root}/tables/recent_products"
    storage.write_snapshot(trending.trending_products(counts, products), trending_dir)
    maintenance.write_recent_products_serving(recents, recents_dir)
    top = storage.read_snapshot(spark, trending_dir).select(
        F.lit("trending").alias("section"), F.lit(None).cast("string").alias("email"), "rank", *PRODUCT_COLUMNS,
        "event_count", F.lit(None).cast("timestamp").alias("last_ts"))
    return top.unionByName(storage.read_snapshot(spark, recents_dir).select(
        F.lit("recent").alias("section"), "email", "rank", *PRODUCT_COLUMNS,
        F.lit(None).cast("long").alias("event_count"), "last_ts"))


def storefront_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into log and counts, then build the shop's lists from those tables; return the lists."""
    folders = app.AppFolders(run_dir(spark, "storefront"))
    maintenance.seed_event_log(tables.tracking_log(spark, tables_dir), folders.log)
    partitions = _parallelism(spark)
    app.run_together(spark, [
        app.start_log_append(_topic(spark, tables_dir), lambda: tables.users(spark, tables_dir), folders, ONCE, partitions),
        app.start_count_snapshot(_topic(spark, tables_dir), folders, ONCE, partitions),
    ])
    return write_storefront(spark, folders, tables.products(spark, tables_dir))


def stream_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop doubly delivered records from the stream; return the de-duplicated records."""
    root = run_dir(spark, "message_dedup")
    table = f"{root}/tables/records"
    q = app.start_message_dedup(_topic(spark, tables_dir), table, f"{root}/checkpoints/dedup", ONCE,
                                partitions=_parallelism(spark))
    app.run_together(spark, [q])
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table)


def windowed_product_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-product counts by event time, with a two-hour lateness watermark.

    Events that no window can hold are stored in a table beside the counts.
    """
    root = run_dir(spark, "windowed_counts")
    table = f"{root}/tables/windowed_counts"
    app.run_together(spark, [
        app.start_windowed_counts(_topic(spark, tables_dir), table, f"{root}/checkpoints/windowed", ONCE,
                                  partitions=_parallelism(spark)),
        app.start_misdated_events(_topic(spark, tables_dir), f"{root}/tables/misdated_events",
                                  f"{root}/checkpoints/misdated", ONCE),
    ])
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()),
                           T.StructField("product_id", T.LongType()),
                           T.StructField("event_count", T.LongType())])
    counts = read_max_table(spark, table, app.WINDOW_KEYS, "event_count")
    return spark.createDataFrame([], schema) if counts is None else counts


# Reference SQL (DuckDB) for what the streams above return.
DISTINCT_TOPIC_RECORDS_SQL = """
SELECT DISTINCT topic_partition, msg_offset, publish_ts, topic, msg_key, value FROM tracking_messages"""

_PRODUCT = ", ".join(PRODUCT_COLUMNS)
STOREFRONT_REFRESH_SQL = f"""
SELECT 'trending' AS section, NULL AS email, rank, {_PRODUCT}, event_count, NULL AS last_ts
FROM ({trending.TRENDING_PRODUCTS_SQL})
UNION ALL
SELECT 'recent', email, rank, {_PRODUCT}, NULL, last_ts
FROM ({personal.RECENT_PRODUCTS_ALL_USERS_SQL.replace("tracking_log", f"({maintenance.BACKFILL_TRACKING_LOG_SQL})")})"""

TAP_ROWS_SQL = with_decoded("""
SELECT event_ts AS parsed_timestamp, product_id, email FROM decoded""")
