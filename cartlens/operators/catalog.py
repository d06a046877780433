"""The product catalog: display listing, feed loading and feed merging.

Feed lines arrive as text. A line is valid when its id (blanks trimmed, one
pair of enclosing single quotes removed) is 1 to 18 digits, its name is
present and at most 30 characters, description and image_url are null or
within 5000 and 255 characters, and its price is a plain decimal number whose
cents-rounded value lies below 10^8 in absolute value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.feed import feed_rejection_reason, parsed_id, rounded_price
from cartlens.schemas import PRODUCT_COLUMNS


def price_label(price) -> F.Column:
    """'$' and the price with exactly two decimals, no thousands separator."""
    c = F.col(price) if isinstance(price, str) else price
    return F.concat(F.lit("$"), c.cast("decimal(38,2)").cast("string"))


def catalog_page(products: DataFrame) -> DataFrame:
    """Every catalog row with its display price label."""
    return products.select(*PRODUCT_COLUMNS, price_label("price").alias("price_label"))


def checked_feed(feed: DataFrame) -> DataFrame:
    """Feed lines with ``reason`` (null when valid) and typed ``id`` and ``price_value``."""
    cols = {c: F.col(c) for c in ["product_id", "name", "description", "price", "image_url"]}
    return feed.select(
        "*",
        feed_rejection_reason(cols).alias("reason"),
        parsed_id(F.col("product_id")).alias("id"),
        rounded_price(F.col("price")).try_cast("decimal(10,2)").alias("price_value"),
    )


def _typed(lines: DataFrame) -> DataFrame:
    return lines.select(
        "feed_line",
        F.col("id").alias("product_id"),
        "name",
        "description",
        F.col("price_value").alias("price"),
        "image_url",
    )


def load_catalog(feed: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) feed lines for an insert-only load.

    Lines are taken in feed_line order: a valid line is accepted unless its id
    is already in the catalog or on an earlier accepted line. Rejected lines
    carry ``reason``: a broken rule, ``product_id_exists`` or
    ``product_id_repeated``.
    """
    checked = checked_feed(feed)
    existing = products.select(F.col("product_id").alias("__existing"))
    tagged = checked.join(existing, checked["id"] == existing["__existing"], "left")
    candidate = F.col("reason").isNull() & F.col("__existing").isNull()
    # The earliest valid line of each new id wins; an aggregate, so a much
    # repeated id is reduced per task instead of sorted in one window.
    first = tagged.where(candidate).groupBy(F.col("id").alias("__id")).agg(
        F.min("feed_line").alias("__first"))
    tagged = tagged.join(first, tagged["id"] == first["__id"], "left")
    tagged = tagged.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("__existing").isNotNull(), F.lit("product_id_exists"))
        .when(F.col("feed_line") != F.col("__first"), F.lit("product_id_repeated")),
    )
    accepted = _typed(tagged.where(F.col("reason").isNull()))
    rejected = tagged.where(F.col("reason").isNotNull()).select(*feed.columns, "reason")
    return accepted, rejected


def catalog_history(feed: DataFrame, products: DataFrame) -> DataFrame:
    """product_id, from_line, to_line and the values of every version of each catalog entry.

    The first version is the product's row in the catalog, whose ``from_line``
    is null. Each valid feed line makes a new one unless it changes nothing.
    Versions without ``to_line`` are the current ones: what :func:`merge_catalog`
    makes of the same feed.
    """
    values = ["name", "description", "price", "image_url"]
    lines = _typed(checked_feed(feed).where(F.col("reason").isNull()))
    rows = lines.unionByName(products.select(F.lit(None).cast("long").alias("feed_line"), *PRODUCT_COLUMNS))
    in_order = Window.partitionBy("product_id").orderBy(F.col("feed_line").asc_nulls_first())
    value = F.struct(*values)
    changed = F.lag(F.lit(1)).over(in_order).isNull() | ~value.eqNullSafe(F.lag(value).over(in_order))
    return rows.withColumn("changed", changed).where("changed").select(
        "product_id", F.col("feed_line").alias("from_line"), F.lead("feed_line").over(in_order).alias("to_line"), *values)


def merge_catalog(feed: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged catalog, rejected lines) for an upsert of the feed.

    Among valid lines the highest feed_line per id wins and replaces all five
    columns of that product or adds it; other products stay unchanged. Running
    the merge again with the same feed changes nothing.
    """
    checked = checked_feed(feed)
    valid = checked.where(F.col("reason").isNull())
    winners = (
        valid.groupBy("id")
        .agg(F.max_by(F.struct("name", "description", "price_value", "image_url"), F.col("feed_line")).alias("w"))
        .select(
            F.col("id").alias("product_id"),
            F.col("w.name").alias("name"),
            F.col("w.description").alias("description"),
            F.col("w.price_value").alias("price"),
            F.col("w.image_url").alias("image_url"),
        )
    )
    kept = products.select(*PRODUCT_COLUMNS).join(winners.select("product_id"), "product_id", "left_anti")
    merged = kept.unionByName(winners)
    rejected = checked.where(F.col("reason").isNotNull()).select(*feed.columns, "reason")
    return merged, rejected


# Reference SQL (DuckDB).
CATALOG_PAGE_SQL = """
SELECT product_id, name, description, price, image_url, '$' || CAST(price AS VARCHAR) AS price_label
FROM products"""

VALID_FEED_SQL = """
WITH f AS (
    SELECT *, regexp_replace(trim(product_id, ' '), '^''(.*)''$', '\\1') AS id_clean,
           trim(price, ' ') AS price_clean
    FROM product_feed
),
v AS (
    SELECT feed_line, CAST(id_clean AS BIGINT) AS id, name, description, image_url,
           CAST(round(TRY_CAST(price_clean AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS price_value
    FROM f
    WHERE regexp_full_match(id_clean, '[0-9]{1,18}')
      AND name IS NOT NULL AND length(name) <= 30
      AND (description IS NULL OR length(description) <= 5000)
      AND (image_url IS NULL OR length(image_url) <= 255)
      AND regexp_full_match(price_clean, '-?[0-9]+(\\.[0-9]+)?')
      AND TRY_CAST(price_clean AS DECIMAL(38,18)) IS NOT NULL
      AND abs(round(TRY_CAST(price_clean AS DECIMAL(38,18)), 2)) < 100000000
)"""

LOAD_CATALOG_SQL = VALID_FEED_SQL + """
SELECT feed_line, id AS product_id, name, description, price_value AS price, image_url
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_line) AS pos
    FROM v WHERE id NOT IN (SELECT product_id FROM products)
)
WHERE pos = 1"""

CATALOG_MERGE_SQL = VALID_FEED_SQL + """,
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_line DESC) AS pos FROM v)
      WHERE pos = 1)
SELECT product_id, name, description, price, image_url FROM products
WHERE product_id NOT IN (SELECT id FROM w)
UNION ALL
SELECT id, name, description, price_value, image_url FROM w"""


CATALOG_HISTORY_SQL = VALID_FEED_SQL + """,
rows AS (
    SELECT product_id, NULL::BIGINT AS line, name, description, price, image_url FROM products
    UNION ALL SELECT id, feed_line, name, description, price_value, image_url FROM v
), compared AS (
    SELECT *, row_number() OVER w > 1 AND lag((name, description, price, image_url)) OVER w
                  IS NOT DISTINCT FROM (name, description, price, image_url) AS same
    FROM rows WINDOW w AS (PARTITION BY product_id ORDER BY line NULLS FIRST)
)
SELECT product_id, line AS from_line, lead(line) OVER (PARTITION BY product_id ORDER BY line NULLS FIRST) AS to_line,
       name, description, price, image_url
FROM compared WHERE NOT same"""
