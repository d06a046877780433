"""Per-shopper views: recent products, open carts, last interactions.

Emails are compared in canonical form (trailing blanks removed, lower case).
Per-shopper groupings first aggregate to one row per (shopper, product), so a
very active account shrinks to at most one row per product before any
per-shopper window runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.decode import DECODED_RECORDS_SQL
from cartlens.functions.emails import canonical_email
from cartlens.operators.ranking import top_k, top_k_per_group
from cartlens.schemas import PRODUCT_COLUMNS

ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"


def recency_order() -> list[Column]:
    return [F.col("last_ts").desc_nulls_last(), F.col("product_id").asc_nulls_last()]


def user_events(log: DataFrame, email: str) -> DataFrame:
    """The log rows of one shopper; null emails never match."""
    return log.where(canonical_email("email") == canonical_email(F.lit(email)))


def last_interaction(log: DataFrame) -> DataFrame:
    """Latest event time per (canonical email, product_id) over non-null emails.

    product_id null is one group; last_ts is null when no row has a time.
    """
    return (
        log.where(F.col("email").isNotNull())
        .groupBy(canonical_email("email").alias("email"), "product_id")
        .agg(F.max("event_ts").alias("last_ts"))
    )


def recent_products(log: DataFrame, products: DataFrame, email: str, k: int = 3) -> DataFrame:
    """One shopper's ``k`` most recently touched products, newest first.

    Limits before joining the catalog: a null or uncatalogued product keeps its
    rank slot and drops out, so ranks can have gaps.
    """
    latest = (
        user_events(log, email)
        .groupBy("product_id")
        .agg(F.max("event_ts").alias("last_ts"))
    )
    ranked = top_k(latest, recency_order(), k)
    joined = ranked.join(products.select(*PRODUCT_COLUMNS), "product_id", "inner")
    return joined.select("rank", *PRODUCT_COLUMNS, "last_ts").orderBy("rank")


def recent_products_all_users(log: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """:func:`recent_products` for every shopper of the log in one pass."""
    ranked = top_k_per_group(last_interaction(log), ["email"], recency_order(), k)
    joined = ranked.join(products.select(*PRODUCT_COLUMNS), "product_id", "inner")
    return joined.select("email", "rank", *PRODUCT_COLUMNS, "last_ts")


def open_cart_pairs(records: DataFrame) -> DataFrame:
    """(canonical email, product_id, last_ts) pairs added and not bought since.

    Uses decoded records with non-null email, product and time. A pair is open
    when its latest 'add_to_cart' is strictly later than its latest
    'purchase', or it has no purchase. Action names are case-sensitive.
    """
    usable = records.where(
        F.col("email").isNotNull() & F.col("product_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    pairs = usable.groupBy(canonical_email("email").alias("email"), "product_id").agg(
        F.max(F.when(F.col("action") == ADD_TO_CART, F.col("event_ts"))).alias("last_add"),
        F.max(F.when(F.col("action") == PURCHASE, F.col("event_ts"))).alias("last_purchase"),
    )
    is_open = F.col("last_add").isNotNull() & (
        F.col("last_purchase").isNull() | (F.col("last_add") > F.col("last_purchase"))
    )
    return pairs.where(is_open).select("email", "product_id", F.col("last_add").alias("last_ts"))


def open_cart_products(records: DataFrame, products: DataFrame) -> DataFrame:
    """Open cart pairs with catalog details; uncatalogued products drop out."""
    joined = open_cart_pairs(records).join(products.select(*PRODUCT_COLUMNS), "product_id", "inner")
    return joined.select("email", *PRODUCT_COLUMNS, "last_ts")


def open_cart_value(records: DataFrame, products: DataFrame) -> DataFrame:
    """Per shopper with an open cart: number of open products and their total price."""
    return open_cart_products(records, products).groupBy("email").agg(
        F.count(F.lit(1)).alias("open_products"),
        F.sum("price").cast("decimal(20,2)").alias("open_value"),
    )


# Reference SQL (DuckDB).
RECENT_PRODUCTS_ALL_USERS_SQL = """
WITH latest AS (
    SELECT lower(rtrim(email)) AS email, product_id, max(event_ts) AS last_ts
    FROM tracking_log WHERE email IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY email
                                 ORDER BY last_ts DESC NULLS LAST, product_id ASC NULLS LAST) AS rank
    FROM latest
)
SELECT r.email, CAST(r.rank AS INTEGER) AS rank, p.product_id, p.name, p.description, p.price,
       p.image_url, r.last_ts
FROM ranked r JOIN products p ON p.product_id = r.product_id
WHERE r.rank <= 3"""

OPEN_CART_PAIRS_SQL = """
open_pairs AS (
    SELECT email, product_id, last_add AS last_ts FROM (
        SELECT lower(rtrim(email)) AS email, product_id,
               max(CASE WHEN action = 'add_to_cart' THEN event_ts END) AS last_add,
               max(CASE WHEN action = 'purchase' THEN event_ts END) AS last_purchase
        FROM decoded
        WHERE email IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY 1, 2)
    WHERE last_add IS NOT NULL AND (last_purchase IS NULL OR last_add > last_purchase)
)"""

OPEN_CART_PRODUCTS_SQL = "WITH " + DECODED_RECORDS_SQL + "," + OPEN_CART_PAIRS_SQL + """
SELECT o.email, p.product_id, p.name, p.description, p.price, p.image_url, o.last_ts
FROM open_pairs o JOIN products p ON p.product_id = o.product_id"""

OPEN_CART_VALUE_SQL = "WITH " + DECODED_RECORDS_SQL + "," + OPEN_CART_PAIRS_SQL + """
SELECT o.email, count(*) AS open_products, CAST(sum(p.price) AS DECIMAL(20,2)) AS open_value
FROM open_pairs o JOIN products p ON p.product_id = o.product_id
GROUP BY o.email"""


def recent_products_sql(email_sql: str) -> str:
    """Reference SQL for one shopper's recent products; ``email_sql`` yields the email."""
    return f"""
WITH target AS ({email_sql}),
latest AS (
    SELECT product_id, max(event_ts) AS last_ts
    FROM tracking_log
    WHERE lower(rtrim(email)) = (SELECT lower(rtrim(email)) FROM target)
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY last_ts DESC NULLS LAST, product_id ASC NULLS LAST) AS rank
    FROM latest
)
SELECT CAST(r.rank AS INTEGER) AS rank, p.product_id, p.name, p.description, p.price, p.image_url,
       r.last_ts
FROM ranked r JOIN products p ON p.product_id = r.product_id
WHERE r.rank <= 3"""

# Latest event time per shopper and product over decoded records.
RECORD_LAST_INTERACTION_SQL = "WITH " + DECODED_RECORDS_SQL + """
SELECT lower(rtrim(email)) AS email, product_id, max(event_ts) AS last_ts
FROM decoded WHERE email IS NOT NULL GROUP BY 1, 2"""

LAST_INTERACTION_SQL = """
SELECT lower(rtrim(email)) AS email, product_id, max(event_ts) AS last_ts
FROM tracking_log WHERE email IS NOT NULL GROUP BY 1, 2"""
