"""Batch reports over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs and returns
a lazy DataFrame; nothing is collected. ``tables_dir`` holds one Parquet
dataset per table: tracking_messages, tracking_log, products, users and
product_feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.decode import decode_messages as decode_rows
from cartlens.functions.decode import decode_records
from cartlens.functions.emails import canonical_email
from cartlens.functions.encode import encode_events as encode_log
from cartlens.operators import (
    activity,
    affinity,
    catalog,
    cohorts,
    list_hits,
    personal,
    quality,
    recommend,
    registration,
    sessions,
    shifts,
    similar_names,
    sketches,
    topic_reports,
    trending,
)
from cartlens.sources import tables


def decoded_records(spark: SparkSession, tables_dir: str, fields: list[str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Topic records, one per (topic_partition, msg_offset), decoded.

    ``fields`` and ``keep`` narrow the decoded and record columns to what a
    report needs (all decoded fields and publish_ts by default).
    """
    return decode_records(tables.tracking_messages(spark, tables_dir), fields, keep)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic row decoded into typed event fields, malformed bodies flagged."""
    return decode_rows(tables.tracking_messages(spark, tables_dir), keep=["topic_partition", "msg_offset"])


def trending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop's trending list: the three catalog products with the most records."""
    counts = trending.product_counts(decoded_records(spark, tables_dir, ["product_id"], keep=[]))
    return trending.trending_products(counts, tables.products(spark, tables_dir), k=3)


def trending_by_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trending list with counts that halve every seven days, so stale popularity fades."""
    latest = tables.tracking_messages(spark, tables_dir).agg(F.unix_micros(F.max("publish_ts"))).first()[0]
    records = decoded_records(spark, tables_dir, ["product_id"])
    return trending.trending_by_decay(records, tables.products(spark, tables_dir), latest)


def product_count_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted product, catalogued or not, ranked by its number of records."""
    counts = trending.product_counts(decoded_records(spark, tables_dir, ["product_id"], keep=[]))
    return trending.popularity_ranking(counts)


def counts_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product event counts rebuilt from the stored event log (null product as one row)."""
    return trending.product_counts(tables.tracking_log(spark, tables_dir))


def daily_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three catalog products with the most logged events on each UTC day."""
    return trending.daily_trending(tables.tracking_log(spark, tables_dir), tables.products(spark, tables_dir))


# --- per-shopper views -------------------------------------------------------

def most_active_shopper(spark: SparkSession, tables_dir: str) -> str | None:
    """The canonical email with the most log rows (ties to the smaller email)."""
    row = (
        tables.tracking_log(spark, tables_dir)
        .where(F.col("email").isNotNull())
        .groupBy(canonical_email("email").alias("email"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("email"))
        .select("email")
        .first()
    )
    return None if row is None else row["email"]


def recent_products(spark: SparkSession, tables_dir: str, email: str | None = None) -> DataFrame:
    """One shopper's three most recently touched products, in rank order.

    Without ``email`` the most active shopper of the log is shown.
    """
    email = most_active_shopper(spark, tables_dir) if email is None else email
    log = tables.tracking_log(spark, tables_dir)
    if email is None:
        log = log.limit(0)
        email = ""
    return personal.recent_products(log, tables.products(spark, tables_dir), email, k=3)


def open_cart_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products each shopper added and has not bought since, with catalog details."""
    records = decoded_records(spark, tables_dir, ["action", "product_id", "email", "event_ts"], keep=[])
    return personal.open_cart_products(records, tables.products(spark, tables_dir))


def open_cart_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: number of open cart products and their total catalog price."""
    records = decoded_records(spark, tables_dir, ["action", "product_id", "email", "event_ts"], keep=[])
    return personal.open_cart_value(records, tables.products(spark, tables_dir))


def login_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every email text seen in records: whether it belongs to a registered user."""
    records = decoded_records(spark, tables_dir, ["email"], keep=[])
    return registration.login_lookup(records, tables.users(spark, tables_dir))


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose email matches no registered user (the log's quarantine)."""
    records = decoded_records(spark, tables_dir, ["event_ts", "product_id", "email"], keep=[])
    _, rejected = registration.split_by_registration(records, tables.users(spark, tables_dir))
    return rejected.select("topic_partition", "msg_offset", "event_ts", "product_id", "email")


def unregistered_email_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical emails of records that match no user, with counts and publish span."""
    records = decoded_records(spark, tables_dir, ["email"])
    return registration.unregistered_emails(records, tables.users(spark, tables_dir))


def inactive_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered users with no event in the log."""
    return registration.inactive_users(tables.users(spark, tables_dir), tables.tracking_log(spark, tables_dir))


# --- log activity --------------------------------------------------------------

def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: events, distinct products, first and last activity."""
    return activity.user_activity_summary(tables.tracking_log(spark, tables_dir))


def product_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: events, anonymous events, distinct shoppers, first and last activity."""
    return activity.product_activity_summary(tables.tracking_log(spark, tables_dir))


def daily_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per product per UTC day."""
    return activity.daily_product_counts(tables.tracking_log(spark, tables_dir))


def untracked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog products that no logged event names."""
    return activity.untracked_products(tables.products(spark, tables_dir), tables.tracking_log(spark, tables_dir))


def unknown_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products named by logged events but missing from the catalog."""
    return activity.unknown_product_report(tables.tracking_log(spark, tables_dir), tables.products(spark, tables_dir))


def repeated_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events logged more than once with identical values."""
    return activity.repeated_event_report(tables.tracking_log(spark, tables_dir))


def email_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers whose email appears in the log in more than one spelling."""
    return activity.email_spelling_variants(tables.tracking_log(spark, tables_dir))


# --- topic records -------------------------------------------------------------

def topic_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets and doubly exported rows."""
    return topic_reports.topic_offset_audit(tables.tracking_messages(spark, tables_dir))


def json_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys carried by message bodies, with record counts."""
    return topic_reports.json_key_report(tables.tracking_messages(spark, tables_dir))


def malformed_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of unusable records by the first reason they fail."""
    return topic_reports.malformed_message_summary(tables.tracking_messages(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of records published more than a minute after their event time."""
    return topic_reports.late_event_report(decoded_records(spark, tables_dir, ["event_ts"]))


def event_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily quantiles of publish lag."""
    return topic_reports.event_lag_quantiles(decoded_records(spark, tables_dir, ["event_ts"]))


def product_cart_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: records that were adds, purchases and other actions."""
    return topic_reports.product_cart_outcomes(decoded_records(spark, tables_dir, ["action", "product_id"], keep=[]))


# --- constraint reports and catalog ---------------------------------------------

def catalog_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalog feed lines breaking each catalog rule."""
    return quality.catalog_constraint_report(tables.product_feed(spark, tables_dir))


def user_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users rows breaking each rule of the user table."""
    return quality.user_constraint_report(tables.users(spark, tables_dir))


def log_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event log rows breaking each rule the log should keep."""
    return quality.log_constraint_report(
        tables.tracking_log(spark, tables_dir), tables.users(spark, tables_dir), tables.products(spark, tables_dir))


def catalog_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalog with a display price label."""
    return catalog.catalog_page(tables.products(spark, tables_dir))


# --- estimates, sessions and affinities --------------------------------------------

def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of logged events, with estimated counts."""
    return sketches.approx_heavy_products(tables.tracking_log(spark, tables_dir))


def approx_distinct_users_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct shoppers per product."""
    return sketches.approx_distinct_users_per_product(tables.tracking_log(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct shoppers per UTC day."""
    return sketches.approx_daily_active_users(tables.tracking_log(spark, tables_dir))


def cart_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's events split into sessions separated by 30 idle minutes."""
    return sessions.activity_sessions(tables.tracking_log(spark, tables_dir))


def co_touched_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the three products most often touched by the same shoppers."""
    return affinity.co_touched_products(tables.tracking_log(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five untouched catalogued products per shopper, from learned affinities."""
    return recommend.product_recommendations(tables.tracking_log(spark, tables_dir),
                                             tables.products(spark, tables_dir), k=5)


def trending_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many logged events went to the products that were trending when it began."""
    return trending.trending_uptake(tables.tracking_log(spark, tables_dir), tables.products(spark, tables_dir))


def recent_list_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each purchase, the product's place in the shopper's recent-products list just before."""
    fields = ["action", "product_id", "email", "event_ts"]
    return list_hits.recent_list_hits(decoded_records(spark, tables_dir, fields, keep=[]))


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the shoppers who first came in a given week are active again in each later week."""
    return cohorts.retention_cohorts(tables.tracking_log(spark, tables_dir))


def demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the day on which its demand changed most for good, and how much."""
    return shifts.demand_shifts(tables.tracking_log(spark, tables_dir))


def similar_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely double entries in the catalog: products with the same name or names one typing slip apart."""
    return similar_names.similar_product_names(tables.products(spark, tables_dir))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each catalog entry has had, with the feed lines that began and ended it."""
    return catalog.catalog_history(tables.product_feed(spark, tables_dir), tables.products(spark, tables_dir))


# --- building blocks as jobs ----------------------------------------------------------

def last_interaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event time per shopper (canonical email) and product in the stored log."""
    return personal.last_interaction(tables.tracking_log(spark, tables_dir))


def referential_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records the event log accepts: email null or registered."""
    records = decoded_records(spark, tables_dir, ["event_ts", "product_id", "email"], keep=[])
    accepted, _ = registration.split_by_registration(records, tables.users(spark, tables_dir))
    return accepted.select("event_ts", "product_id", "email")


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log encoded as wire messages, one JSON value per row."""
    return encode_log(tables.tracking_log(spark, tables_dir))
