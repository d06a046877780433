"""Jobs that write tables: backfill, archive, publish, catalog loads, serving tables.

Each job takes ``(spark, tables_dir)``, writes into a fresh folder under
``spark.checkpoint.dir`` and returns what it wrote, read back. The library
functions they call take explicit folders, so the same steps run against
production tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.dates import utc_date
from cartlens.functions.emails import canonical_email
from cartlens.functions.decode import decode_messages, decode_records, with_decoded
from cartlens.functions.encode import encode_events, wire_message
from cartlens.operators import catalog, personal, registration, sketches, trending
from cartlens.schemas import EVENT_LOG_SCHEMA, PRODUCT_COLUMNS, PRODUCT_SCHEMA
from cartlens.session import run_dir
from cartlens.sources import event_log, storage, tables
from cartlens.sources.topic import publish_to_folder

# --- event log -------------------------------------------------------------------

def seed_event_log(history: DataFrame, log_dir: str) -> None:
    """Start an event log from stored history, whose rows have no topic key."""
    fields = {f.name: f.dataType for f in event_log.RECORD_SCHEMA}
    keyed = history.select(
        *(F.lit(None).cast(fields[k]).alias(k) for k in event_log.KEYS),
        *EVENT_LOG_SCHEMA.fieldNames(), F.lit(True).alias("accepted"))
    keyed.write.parquet(f"{log_dir}/writer=history")


def backfill_event_log(records: DataFrame, users: DataFrame, log_dir: str) -> None:
    """Append archived topic records to the event log, each record at most once.

    Records that the log holds already, from a stream or an earlier backfill,
    are skipped, so running it again adds nothing.
    """
    decoded = decode_records(records, ["event_ts", "product_id", "email"], keep=[])
    event_log.append_records(decoded, users, log_dir, f"backfill-{uuid.uuid4().hex}")


def backfill_tracking_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill archived topic records into a copy of the stored log; return the log after it."""
    root = run_dir(spark, "backfill")
    log_dir = f"{root}/event_log"
    seed_event_log(tables.tracking_log(spark, tables_dir), log_dir)
    backfill_event_log(tables.tracking_messages(spark, tables_dir), tables.users(spark, tables_dir), log_dir)
    return event_log.read_accepted(spark, log_dir)


def archive_by_day(log: DataFrame, archive_dir: str, partitions: int | None = None) -> None:
    """Write the log into one folder per UTC event date, plus one for rows without a time.

    Rewriting replaces only the dates present in the input. Rows are range
    partitioned by (date, time) first, so each task writes few date folders
    and a very busy date is split across several tasks.
    """
    dated = log.withColumn("event_date", utc_date("event_ts"))
    n = partitions or dated.sparkSession.sparkContext.defaultParallelism
    # The row hash splits what shares one time, as all rows without a time do.
    laid_out = dated.repartitionByRange(n, "event_date", "event_ts", F.xxhash64("product_id", "email"))
    storage.write_by_date(laid_out, archive_dir, "event_date")


def log_archive_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the log by event date; return the archive read back."""
    archive = f"{run_dir(spark, 'archive')}/event_log_by_day"
    archive_by_day(tables.tracking_log(spark, tables_dir), archive)
    schema = T.StructType(EVENT_LOG_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(archive)


def publish_tracking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the stored log as wire messages, publish them as text lines; return them."""
    folder = f"{run_dir(spark, 'publish')}/messages"
    publish_to_folder(encode_events(tables.tracking_log(spark, tables_dir)), folder)
    return spark.read.text(folder)


def replay_topic(messages: DataFrame, replay_dir: str, quarantine_dir: str, text_dir: str) -> DataFrame:
    """Encode archived topic records anew and publish them; return them with their topic keys.

    Each record keeps its own action, so a purchase stays a purchase. Malformed
    records go to the quarantine as they were received.
    """
    keys = event_log.KEYS
    records = decode_records(messages, ["action", "product_id", "email", "event_ts", "is_malformed"], keep=[])
    clean = records.where("not is_malformed").select(*keys, wire_message(F.col("action")).alias("value"))
    clean.write.parquet(replay_dir)
    malformed = decode_messages(messages, keep=[*keys, "value"]).where("is_malformed")
    malformed.select(*keys, "value").distinct().write.parquet(quarantine_dir)
    replayed = messages.sparkSession.read.parquet(replay_dir)
    publish_to_folder(replayed, text_dir)
    return replayed


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the archived topic records again as clean wire messages; return them."""
    root = run_dir(spark, "topic_replay")
    return replay_topic(tables.tracking_messages(spark, tables_dir), f"{root}/records", f"{root}/malformed",
                        f"{root}/messages")


# --- count and serving tables ----------------------------------------------------

def add_shopper_days(log: DataFrame, days_dir: str) -> None:
    """Store a sketch of each day's shoppers; call it with the events of days that ``days_dir`` lacks."""
    sketches.daily_shopper_sketches(log).coalesce(1).write.mode("append").parquet(days_dir)


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated shoppers of the last 7 and 28 days as of each day, from stored daily sketches."""
    days_dir = f"{run_dir(spark, 'shopper_days')}/days"
    add_shopper_days(tables.tracking_log(spark, tables_dir), days_dir)
    return sketches.rolling_active_users(spark.read.parquet(days_dir))


def counts_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the count table from the stored log, replacing it whole; return it."""
    table = f"{run_dir(spark, 'counts_from_log')}/product_counts"
    storage.write_snapshot(trending.product_counts(tables.tracking_log(spark, tables_dir)), table)
    return storage.read_snapshot(spark, table)


def write_recent_products_serving(result: DataFrame, table_dir: str, partitions: int | None = None) -> None:
    """Write the all-shopper recents as the next version of a serving table, ordered by email.

    Range partitioning and sorting by canonical email keep each file and row
    group to a narrow email range, so a one-shopper lookup
    (:func:`lookup_recent_products`) skips nearly all of them.
    """
    n = partitions or result.sparkSession.sparkContext.defaultParallelism
    laid_out = result.repartitionByRange(n, "email").sortWithinPartitions("email", "rank")
    storage.write_snapshot(laid_out, table_dir)


def lookup_recent_products(spark: SparkSession, table_dir: str, email: str) -> DataFrame:
    """One shopper's rows of the recents serving table, in rank order.

    The canonical form of ``email`` is a literal, so the equality filter is
    pushed into the Parquet scan.
    """
    table = storage.read_snapshot(spark, table_dir)
    return table.where(F.col("email") == canonical_email(F.lit(email))).drop("email").orderBy("rank")


def recent_products_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shopper's three most recent products, written as a serving table; return it."""
    table = f"{run_dir(spark, 'recent_products')}/recent_products"
    result = personal.recent_products_all_users(tables.tracking_log(spark, tables_dir),
                                                tables.products(spark, tables_dir))
    write_recent_products_serving(result, table)
    return storage.read_snapshot(spark, table)


# --- catalog -----------------------------------------------------------------------

REJECTED_FEED_SCHEMA = T.StructType([
    T.StructField("feed_line", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def load_feed_into_catalog(spark: SparkSession, feed: DataFrame, catalog_dir: str, quarantine_dir: str,
                           staging_dir: str) -> DataFrame:
    """Insert-only load: append accepted feed lines to the catalog table.

    Accepted lines (with feed_line) are staged first and returned; rejected
    lines go to the quarantine table with their reason. Both are decided
    against the catalog as it was before the append.
    """
    current = spark.read.schema(PRODUCT_SCHEMA).parquet(catalog_dir)
    accepted, rejected = catalog.load_catalog(feed, current)
    rejected.write.mode("append").parquet(quarantine_dir)
    accepted.write.mode("errorifexists").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    staged.select(*PRODUCT_COLUMNS).write.mode("append").parquet(catalog_dir)
    return staged


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw feed into a copy of the catalog; return the accepted lines."""
    root = run_dir(spark, "load_catalog")
    catalog_dir = f"{root}/catalog"
    tables.products(spark, tables_dir).select(*PRODUCT_COLUMNS).write.parquet(catalog_dir)
    return load_feed_into_catalog(spark, tables.product_feed(spark, tables_dir), catalog_dir,
                                  f"{root}/rejected_feed_lines", f"{root}/accepted_feed_lines")


def merge_feed_into_catalog(spark: SparkSession, feed: DataFrame, catalog_dir: str, quarantine_dir: str) -> DataFrame:
    """Upsert the feed into the catalog as its next version; return it."""
    current = storage.read_snapshot(spark, catalog_dir, PRODUCT_SCHEMA)
    merged, rejected = catalog.merge_catalog(feed, current)
    storage.write_snapshot(merged, catalog_dir)
    storage.write_snapshot(rejected, quarantine_dir)
    return storage.read_snapshot(spark, catalog_dir, PRODUCT_SCHEMA)


def catalog_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw feed into a copy of the catalog; return the merged catalog."""
    root = run_dir(spark, "catalog_merge")
    catalog_dir, quarantine_dir = f"{root}/catalog", f"{root}/rejected_feed_lines"
    storage.write_snapshot(tables.products(spark, tables_dir).select(*PRODUCT_COLUMNS), catalog_dir)
    return merge_feed_into_catalog(spark, tables.product_feed(spark, tables_dir), catalog_dir, quarantine_dir)


# Reference SQL (DuckDB).
BACKFILL_TRACKING_LOG_SQL = registration.ACCEPTED_EVENTS_SQL.replace(
    "\nSELECT d.event_ts, d.product_id, d.email\nFROM decoded d",
    "\nSELECT event_ts, product_id, email FROM tracking_log\nUNION ALL\n"
    "SELECT d.event_ts, d.product_id, d.email\nFROM decoded d",
)

TOPIC_REPLAY_SQL = with_decoded("""
SELECT topic_partition, msg_offset,
       '{"action":' || coalesce(CAST(to_json(action) AS VARCHAR), 'null')
       || ',"productId":' || coalesce(CAST(product_id AS VARCHAR), 'null')
       || ',"email":' || coalesce(CAST(to_json(email) AS VARCHAR), 'null')
       || ',"timestamp":' || coalesce(CAST(epoch_s AS VARCHAR), 'null') || '}' AS value
FROM decoded WHERE NOT is_malformed""")

LOG_ARCHIVE_BY_DAY_SQL = """
SELECT event_ts, product_id, email, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM tracking_log"""

PUBLISH_TRACKING_EVENTS_SQL = """
SELECT '{"action":"add_to_cart","productId":' || coalesce(CAST(product_id AS VARCHAR), 'null')
       || ',"email":' || coalesce(CAST(to_json(email) AS VARCHAR), 'null')
       || ',"timestamp":' || coalesce(CAST(CAST(epoch(event_ts) AS BIGINT) AS VARCHAR), 'null') || '}' AS value
FROM tracking_log"""
