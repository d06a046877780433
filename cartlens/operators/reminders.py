"""Reminders: products that shoppers put in the cart and didn't buy within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.decode import with_decoded
from cartlens.functions.emails import canonical_email

WAIT_SECONDS = 24 * 3600
LATEST_DAYS = 31


def cart_moments(records: DataFrame) -> DataFrame:
    """email, product_id, adds, purchases and last_publish_us of each shopper and product; also works on a stream.

    Adds and purchases are sets of times in microseconds, so neither the order
    of records nor repeats matter. Events dated after their publish time, or
    more than ``LATEST_DAYS`` before it, are left out. Every record still moves
    the clock: those that name no cart event count under a null email.
    """
    event_us, publish_us = F.unix_micros("event_ts"), F.unix_micros("publish_ts")
    usable = F.coalesce(
        F.col("email").isNotNull() & F.col("product_id").isNotNull() & F.col("action").isin("add_to_cart", "purchase")
        & (event_us <= publish_us) & (event_us >= publish_us - LATEST_DAYS * 86_400_000_000), F.lit(False))
    time_of = lambda action: F.collect_set(F.when(F.col("usable") & (F.col("action") == action), F.col("event_us")))
    return records.select(
        F.when(usable, canonical_email("email")).alias("email"), F.when(usable, F.col("product_id")).alias("product_id"),
        "action", event_us.alias("event_us"), publish_us.alias("publish_us"), usable.alias("usable"),
    ).groupBy("email", "product_id").agg(
        time_of("add_to_cart").alias("adds"), time_of("purchase").alias("purchases"),
        F.max("publish_us").alias("last_publish_us"))


def abandoned_carts(moments: DataFrame) -> DataFrame:
    """email, product_id, added_ts of each add with no purchase and no other add in the day after it.

    An add is only reported once that day has passed, by the latest publish time.
    """
    wait = WAIT_SECONDS * 1_000_000
    clock = moments.agg(F.max("last_publish_us").alias("now_us"))  # one row
    left = F.filter("adds", lambda t: ~F.exists("purchases", lambda p: p.between(t, t + wait))
                    & ~F.exists("adds", lambda other: (other > t) & (other <= t + wait)))
    return moments.where("email IS NOT NULL").select("email", "product_id", F.explode(left).alias("added_us")).join(
        F.broadcast(clock), F.col("added_us") + wait <= F.col("now_us")).select(
        "email", "product_id", F.timestamp_micros("added_us").alias("added_ts"))


ABANDONED_CARTS_SQL = with_decoded("""
SELECT email, product_id, added_ts FROM (
    SELECT DISTINCT lower(rtrim(email, ' ')) AS email, product_id, event_ts AS added_ts FROM decoded
    WHERE action = 'add_to_cart' AND email IS NOT NULL AND product_id IS NOT NULL
      AND event_ts BETWEEN publish_ts - INTERVAL 31 DAY AND publish_ts) a
WHERE added_ts + INTERVAL 24 HOUR <= (SELECT max(publish_ts) FROM tracking_messages)
  AND NOT EXISTS (
    SELECT 1 FROM decoded d
    WHERE lower(rtrim(d.email, ' ')) = a.email AND d.product_id = a.product_id
      AND d.event_ts BETWEEN d.publish_ts - INTERVAL 31 DAY AND d.publish_ts
      AND d.event_ts BETWEEN a.added_ts AND a.added_ts + INTERVAL 24 HOUR
      AND (d.action = 'purchase' OR (d.action = 'add_to_cart' AND d.event_ts > a.added_ts)))""")
