"""Trending products: per-product counts, their ranking, and the top three.

Counts include every record of any action and any shopper; identical bodies
at different offsets count separately. The aggregate runs partial per map task
first, so a hot product (one product can hold a tenth of all events) is
summed locally before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.dates import utc_date
from cartlens.functions.decode import with_decoded
from cartlens.operators.ranking import global_rank, top_k, top_k_per_group
from cartlens.schemas import PRODUCT_COLUMNS
from cartlens.session import shared_dir


def product_counts(events: DataFrame) -> DataFrame:
    """One row per product_id (null as one group): product_id, event_count."""
    return events.groupBy("product_id").agg(F.count(F.lit(1)).alias("event_count"))


def popularity_order():
    return [F.col("event_count").desc(), F.col("product_id").asc_nulls_last()]


def popularity_ranking(counts: DataFrame) -> DataFrame:
    """Every counted product ranked 1..n: most events first, ties to the lower id."""
    ranked = global_rank(counts, popularity_order())
    return ranked.select("rank", "product_id", "event_count")


def trending_products(counts: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` catalog products with the most events, ranked 1..k.

    Joins before limiting, so null and uncatalogued products take no slot.
    """
    joined = counts.join(products.select(*PRODUCT_COLUMNS), "product_id", "inner")
    top = top_k(joined, popularity_order(), k)
    return top.select("rank", *PRODUCT_COLUMNS, "event_count").orderBy("rank")


def trending_by_decay(records: DataFrame, products: DataFrame, latest_us: int | None,
                      half_life_days: float = 7, k: int = 3) -> DataFrame:
    """The ``k`` catalog products with the highest counts when older records weigh less.

    A record's weight halves with every ``half_life_days`` between its
    ``publish_ts`` and ``latest_us`` (microseconds since 1970).
    """
    age = (F.lit(latest_us).cast("long") - F.unix_micros("publish_ts")) / (half_life_days * 86_400_000_000)
    counts = records.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.pow(F.lit(0.5), age)).alias("decayed_count"))
    joined = counts.join(products.select(*PRODUCT_COLUMNS), "product_id")
    top = top_k(joined, [F.desc("decayed_count"), F.asc("product_id")], k)
    return top.select("rank", *PRODUCT_COLUMNS, "decayed_count").orderBy("rank")


def daily_trending(log: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day of the log, the ``k`` catalog products with the most events."""
    daily = (
        log.where(F.col("event_ts").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"), "product_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    catalogued = daily.join(products.select("product_id", "name"), "product_id", "inner")
    ranked = top_k_per_group(catalogued, ["event_date"],
                             [F.col("events").desc(), F.col("product_id").asc()], k)
    return ranked.select("event_date", "rank", "product_id", "name", "events")


def trending_uptake(log: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day: events, and how many went to the ``k`` products trending when the day began.

    A product's count stands from one of its days to the next. Only counts that
    reach the lowest of the ``k`` overall leaders on some day can be on that
    day's list, so only those are spread over the days for which they stand.
    """
    shared_dir(log.sparkSession)
    daily = (
        log.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"), "product_id").agg(F.count(F.lit(1)).alias("events"))
        .checkpoint()
    )
    # One row per calendar day, so numbering them in one task is no burden.
    days = daily.groupBy("event_date").agg(F.sum("events").alias("day_events")).withColumn(
        "day", F.row_number().over(Window.orderBy("event_date")))
    last_day = days.count()
    counted = daily.join(products.select("product_id"), "product_id").join(days.select("event_date", "day"), "event_date")
    leaders = [row["product_id"] for row in
               counted.groupBy("product_id").agg(F.sum("events").alias("n")).orderBy(F.desc("n"), "product_id").limit(k).collect()]

    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    leading = days.select("day", F.explode(F.array(*map(F.lit, leaders)).cast("array<long>")).alias("product_id")).join(
        counted.select("day", "product_id", "events"), ["day", "product_id"], "left")
    least = leading.withColumn("before", F.coalesce(F.sum("events").over(earlier), F.lit(0))).groupBy("day").agg(
        F.min("before").alias("least"))

    by_day = Window.partitionBy("product_id").orderBy("day")
    standing = counted.select(
        "product_id", (F.col("day") + 1).alias("day"), F.sum("events").over(by_day).alias("total"),
        F.coalesce(F.lead("day").over(by_day), F.lit(last_day)).alias("until"))
    # The leaders' counts only grow: what is below them at first stays below until it changes.
    rivals = standing.where("day <= until").join(least, "day").where("total >= least").select(
        "product_id", "total", F.explode(F.sequence("day", "until")).alias("day"))
    listed = top_k_per_group(rivals, ["day"], [F.desc("total"), F.asc("product_id")], k)
    hits = listed.join(counted, ["day", "product_id"]).groupBy("day").agg(F.sum("events").alias("hits"))
    return days.join(hits, "day", "left").select(
        "event_date", F.col("day_events").alias("events"), F.coalesce("hits", F.lit(0)).cast("long").alias("trending_events"))


# Reference SQL (DuckDB) for the reports above, over the tables as views.
TRENDING_PRODUCTS_SQL = with_decoded("""
SELECT CAST(rank AS INTEGER) AS rank, product_id, name, description, price, image_url, event_count
FROM (
    SELECT p.product_id, p.name, p.description, p.price, p.image_url, c.event_count,
           row_number() OVER (ORDER BY c.event_count DESC, p.product_id ASC) AS rank
    FROM (SELECT product_id, count(*) AS event_count FROM decoded GROUP BY product_id) c
    JOIN products p ON p.product_id = c.product_id
)
WHERE rank <= 3""")

TRENDING_BY_DECAY_SQL = with_decoded("""
SELECT CAST(row_number() OVER (ORDER BY c.decayed_count DESC, p.product_id) AS INTEGER) AS rank,
       p.product_id, p.name, p.description, p.price, p.image_url, c.decayed_count
FROM (SELECT product_id, sum(pow(0.5, (epoch_us((SELECT max(publish_ts) FROM tracking_messages))
                                       - epoch_us(publish_ts)) / 604800000000.0)) AS decayed_count
      FROM decoded GROUP BY product_id) c
JOIN products p ON p.product_id = c.product_id
ORDER BY rank LIMIT 3""")

PRODUCT_COUNT_RANKING_SQL = with_decoded("""
SELECT row_number() OVER (ORDER BY event_count DESC, product_id ASC NULLS LAST) AS rank,
       product_id, event_count
FROM (SELECT product_id, count(*) AS event_count FROM decoded GROUP BY product_id)""")

COUNTS_FROM_LOG_SQL = """
SELECT product_id, count(*) AS event_count FROM tracking_log GROUP BY product_id"""

DAILY_TRENDING_SQL = """
SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, name, events
FROM (
    SELECT d.event_date, d.product_id, p.name, d.events,
           row_number() OVER (PARTITION BY d.event_date ORDER BY d.events DESC, d.product_id) AS rank
    FROM (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, product_id, count(*) AS events
          FROM tracking_log WHERE event_ts IS NOT NULL AND product_id IS NOT NULL
          GROUP BY 1, 2) d
    JOIN products p ON p.product_id = d.product_id
)
WHERE rank <= 3"""

TRENDING_UPTAKE_SQL = """
WITH daily AS (
    SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, product_id, count(*) AS events
    FROM tracking_log WHERE event_ts IS NOT NULL GROUP BY 1, 2
),
days AS (SELECT event_date, CAST(sum(events) AS BIGINT) AS events FROM daily GROUP BY 1),
listed AS (
    SELECT y.event_date, d.product_id
    FROM days y JOIN daily d ON d.event_date < y.event_date JOIN products p ON p.product_id = d.product_id
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY y.event_date ORDER BY sum(d.events) DESC, d.product_id) <= 3
)
SELECT y.event_date, y.events, CAST(coalesce(sum(d.events), 0) AS BIGINT) AS trending_events
FROM days y LEFT JOIN listed l ON l.event_date = y.event_date
LEFT JOIN daily d ON d.event_date = l.event_date AND d.product_id = l.product_id
GROUP BY 1, 2"""

# Counts per product over every decoded record (the count table).
RECORD_COUNTS_SQL = with_decoded("""
SELECT product_id, count(*) AS event_count FROM decoded GROUP BY product_id""")
