"""Activity reports over the stored event log.

All reports here are grouped aggregates. Spark aggregates partially inside
each map task before shuffling, so hot products and very active accounts are
reduced to one partial row per task and key. Distinct counts are planned as
a (key, value) de-duplication shuffle followed by a per-key count, which
spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import utc_date
from cartlens.functions.emails import canonical_email


def user_activity_summary(log: DataFrame) -> DataFrame:
    """Per canonical email: events, distinct products, first and last event time."""
    return (
        log.where(F.col("email").isNotNull())
        .groupBy(canonical_email("email").alias("email"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("product_id").alias("distinct_products"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def product_activity_summary(log: DataFrame) -> DataFrame:
    """Per product_id (null as one row): events, anonymous events, distinct shoppers, span."""
    return log.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("email").isNull()).alias("anonymous_events"),
        F.countDistinct(canonical_email("email")).alias("distinct_users"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def daily_product_counts(log: DataFrame) -> DataFrame:
    """Events per UTC day and product_id (null product as its own group)."""
    return (
        log.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"), "product_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def untracked_products(products: DataFrame, log: DataFrame) -> DataFrame:
    """Catalog products that no log row names."""
    named = log.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products.join(named, "product_id", "left_anti").select("product_id", "name")


def unknown_product_report(log: DataFrame, products: DataFrame) -> DataFrame:
    """Products named by the log but missing from the catalog, with counts and span.

    The log is aggregated per product first, so the anti-join sees one row per
    product rather than one per event.
    """
    per_product = (
        log.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("events"), F.min("event_ts").alias("first_ts"),
             F.max("event_ts").alias("last_ts"))
    )
    return per_product.join(products.select("product_id"), "product_id", "left_anti")


def repeated_event_report(log: DataFrame) -> DataFrame:
    """Identical log rows (exact values, nulls equal) that occur more than once."""
    return (
        log.groupBy("event_ts", "product_id", "email")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def email_spelling_variants(log: DataFrame) -> DataFrame:
    """Canonical emails that occur in the log in at least two exact spellings."""
    return (
        log.where(F.col("email").isNotNull())
        .groupBy(canonical_email("email").alias("email"))
        .agg(F.countDistinct("email").alias("spellings"), F.count(F.lit(1)).alias("events"))
        .where(F.col("spellings") >= 2)
    )


# Reference SQL (DuckDB).
USER_ACTIVITY_SUMMARY_SQL = """
SELECT lower(rtrim(email)) AS email, count(*) AS events, count(DISTINCT product_id) AS distinct_products,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM tracking_log WHERE email IS NOT NULL GROUP BY 1"""

PRODUCT_ACTIVITY_SUMMARY_SQL = """
SELECT product_id, count(*) AS events, count(*) FILTER (WHERE email IS NULL) AS anonymous_events,
       count(DISTINCT lower(rtrim(email))) AS distinct_users, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts
FROM tracking_log GROUP BY product_id"""

DAILY_PRODUCT_COUNTS_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, product_id, count(*) AS events
FROM tracking_log WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

UNTRACKED_PRODUCTS_SQL = """
SELECT product_id, name FROM products
WHERE product_id NOT IN (SELECT product_id FROM tracking_log WHERE product_id IS NOT NULL)"""

UNKNOWN_PRODUCT_REPORT_SQL = """
SELECT product_id, count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM tracking_log
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id"""

REPEATED_EVENT_REPORT_SQL = """
SELECT event_ts, product_id, email, count(*) AS copies
FROM tracking_log GROUP BY event_ts, product_id, email HAVING count(*) > 1"""

EMAIL_SPELLING_VARIANTS_SQL = """
SELECT lower(rtrim(email)) AS email, count(DISTINCT email) AS spellings, count(*) AS events
FROM tracking_log WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2"""
