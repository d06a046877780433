"""Approximate reports: distinct shoppers and heavy-hitter products.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
a sketch stays a short list while a group has few distinct values and grows
to at most 2^lgK registers, so the per-task sketches that are shuffled stay
small; merged sketches can also be stored and rolled up later. Heavy hitters
use Spark's ``approx_top_k``, whose sketches are merged the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import utc_date
from cartlens.functions.emails import canonical_email

# Sketch sizes (log2 of registers). Relative standard error is about
# 1.04 / sqrt(2^lgK): 0.8% per product (the 5% bound is six errors away) and
# 0.4% per day (the 2% bound is five errors away).
PRODUCT_USERS_LGK = 14
DAILY_USERS_LGK = 16
ROLLING_USERS_LGK = 14


def distinct_estimate(col, lgk: int):
    """Estimated number of distinct non-null values of ``col`` (0 when none)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lgk)).cast("double")


def approx_distinct_users_per_product(log: DataFrame, lgk: int = PRODUCT_USERS_LGK) -> DataFrame:
    """Estimated distinct canonical emails per non-null product_id (0 when none)."""
    return (
        log.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(distinct_estimate(canonical_email("email"), lgk).alias("est_users"))
    )


def approx_daily_active_users(log: DataFrame, lgk: int = DAILY_USERS_LGK) -> DataFrame:
    """Estimated distinct canonical emails per UTC day of non-null event_ts."""
    return (
        log.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(distinct_estimate(canonical_email("email"), lgk).alias("est_users"))
    )


def approx_heavy_products(log: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products holding at least ``share`` of events with a non-null product_id.

    The sketch tracks up to ``tracked`` products. With ``tracked`` well above
    10 / share, every product at or above ``share`` is reported and none below
    ``share / 2``.
    """
    least = 0.75 * share
    top = F.expr(f"approx_top_k(product_id, {int(1 / least) + 1}, {tracked})")
    return (
        log.where(F.col("product_id").isNotNull())
        .agg(F.count("*").alias("events"), top.alias("top"))
        .select("events", F.inline("top").alias("product_id", "est_events"))
        .where(F.col("est_events") >= least * F.col("events"))
        .select(F.col("product_id").cast("long").alias("product_id"), "est_events")
    )


def daily_shopper_sketches(log: DataFrame) -> DataFrame:
    """event_date and a sketch of the day's shoppers; days add up by merging sketches."""
    return log.where("event_ts IS NOT NULL").groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.hll_sketch_agg(canonical_email("email"), F.lit(ROLLING_USERS_LGK)).alias("shoppers"))


def rolling_active_users(days: DataFrame) -> DataFrame:
    """event_date, users_7d, users_28d from one stored sketch for each day.

    Each day's sketch goes to the dates whose last 7 or 28 days hold it, so no
    event is read again. Estimates lie within a few per cent.
    """
    ahead = days.select("event_date", "shoppers", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("later")).select(
        F.date_add("event_date", F.col("later")).alias("event_date"), "shoppers", "later")
    estimate = lambda sketches: F.coalesce(
        F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double"), F.lit(0.0))
    merged = ahead.join(days.select("event_date"), "event_date", "left_semi").groupBy("event_date")
    return merged.agg(estimate(F.when(F.col("later") < 7, F.col("shoppers"))).alias("users_7d"),
                      estimate(F.col("shoppers")).alias("users_28d"))


# Exact figures the estimates are tested against (DuckDB).
EXACT_DISTINCT_USERS_PER_PRODUCT_SQL = """
SELECT product_id, CAST(count(DISTINCT lower(rtrim(email))) AS DOUBLE) AS users
FROM tracking_log WHERE product_id IS NOT NULL GROUP BY product_id"""

EXACT_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       CAST(count(DISTINCT lower(rtrim(email))) AS DOUBLE) AS users
FROM tracking_log WHERE event_ts IS NOT NULL GROUP BY 1"""

EXACT_PRODUCT_COUNTS_SQL = """
SELECT product_id, count(*) AS events FROM tracking_log WHERE product_id IS NOT NULL GROUP BY product_id"""
