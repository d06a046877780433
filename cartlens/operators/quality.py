"""Constraint reports: how many rows break each rule a table should keep.

Each report is one pass: rows are flagged per rule, grouped by the key whose
duplicates are counted (partial aggregation first), and summed into one row
per rule. Rules that compare with another table aggregate the log per key
first, so the join sees one row per product or shopper rather than per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.emails import canonical_email
from cartlens.functions.feed import (
    ID_PATTERN,
    clean_id,
    parsed_id,
    price_is_number,
    price_out_of_range,
    price_text,
)
from cartlens.operators.registration import registered_keys
from cartlens.schemas import (
    DESCRIPTION_MAX_CHARS,
    EMAIL_MAX_CHARS,
    IMAGE_URL_MAX_CHARS,
    NAME_MAX_CHARS,
    PASSWORD_HASH_MAX_CHARS,
)

Rule = tuple[str, str, Column]


def _as_rule_rows(totals: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Turn one row of per-rule totals into one row per (rule, column)."""
    args = ", ".join(f"'{r}', '{c}', CAST(coalesce(`{r}`, 0) AS BIGINT)" for r, c in rules)
    return totals.selectExpr(f"stack({len(rules)}, {args}) AS (rule, column, violations)")


def rule_report(df: DataFrame, rules: list[Rule], duplicate: tuple[str, str, Column] | None = None) -> DataFrame:
    """Count rows breaking each rule; optionally count rows whose key repeats.

    ``rules`` are (rule, column, broken-condition). ``duplicate`` is
    (rule, column, key): rows whose non-null key occurs on another row too.
    """
    flags = [F.coalesce(cond, F.lit(False)).cast("int").alias(rule) for rule, _, cond in rules]
    if duplicate is None:
        totals = df.select(*flags).agg(*[F.sum(rule).alias(rule) for rule, _, _ in rules])
        return _as_rule_rows(totals, [(r, c) for r, c, _ in rules])
    dup_rule, dup_col, key = duplicate
    per_key = df.select(key.alias("__key"), *flags).groupBy("__key").agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(rule).alias(rule) for rule, _, _ in rules]
    )
    repeated = F.when(F.col("__key").isNotNull() & (F.col("__n") > 1), F.col("__n")).otherwise(0)
    totals = per_key.agg(*[F.sum(rule).alias(rule) for rule, _, _ in rules], F.sum(repeated).alias(dup_rule))
    return _as_rule_rows(totals, [(r, c) for r, c, _ in rules] + [(dup_rule, dup_col)])


def catalog_constraint_report(feed: DataFrame) -> DataFrame:
    """Raw catalog feed lines breaking each catalog rule, each rule judged alone."""
    pid = F.col("product_id")
    cleaned = clean_id(pid)
    price = F.col("price")
    rules: list[Rule] = [
        ("product_id_missing", "product_id", pid.isNull() | (cleaned == "")),
        ("product_id_not_integer", "product_id", (cleaned != "") & ~cleaned.rlike(ID_PATTERN)),
        ("name_null", "name", F.col("name").isNull()),
        ("name_too_long", "name", F.length("name") > NAME_MAX_CHARS),
        ("description_too_long", "description", F.length("description") > DESCRIPTION_MAX_CHARS),
        ("image_url_too_long", "image_url", F.length("image_url") > IMAGE_URL_MAX_CHARS),
        ("price_missing", "price", price.isNull() | (price_text(price) == "")),
        ("price_not_number", "price", (price_text(price) != "") & ~price_is_number(price)),
        ("price_out_of_range", "price", price_out_of_range(price)),
    ]
    return rule_report(feed, rules, ("product_id_duplicate", "product_id", parsed_id(pid)))


def user_constraint_report(users: DataFrame) -> DataFrame:
    """Users rows breaking each rule of the user table."""
    rules: list[Rule] = [
        ("email_null", "email", F.col("email").isNull()),
        ("email_too_long", "email", F.length("email") > EMAIL_MAX_CHARS),
        ("password_hash_null", "password_hash", F.col("password_hash").isNull()),
        ("password_hash_too_long", "password_hash", F.length("password_hash") > PASSWORD_HASH_MAX_CHARS),
    ]
    return rule_report(users, rules, ("email_duplicate", "email", canonical_email("email")))


def log_constraint_report(log: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Event log rows breaking each rule the log should keep (repeats counted)."""
    local = rule_report(log, [
        ("event_ts_null", "event_ts", F.col("event_ts").isNull()),
        ("product_id_null", "product_id", F.col("product_id").isNull()),
    ])
    per_product = log.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("__n"))
    unknown = per_product.join(products.select("product_id"), "product_id", "left_anti").agg(
        F.sum("__n").alias("product_unknown"))
    per_email = log.where(F.col("email").isNotNull()).groupBy(
        canonical_email("email").alias("__key")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.when(F.length("email") > EMAIL_MAX_CHARS, 1).otherwise(0)).alias("__long"))
    keys = registered_keys(users)
    email_totals = per_email.join(keys, per_email["__key"] == keys["__user_key"], "left").agg(
        F.sum("__long").alias("email_too_long"),
        F.sum(F.when(F.col("__user_key").isNull(), F.col("__n")).otherwise(0)).alias("email_unregistered"))
    return (
        local.unionByName(_as_rule_rows(unknown, [("product_unknown", "product_id")]))
        .unionByName(_as_rule_rows(email_totals, [("email_too_long", "email"),
                                                  ("email_unregistered", "email")]))
    )


# Reference SQL (DuckDB).
CATALOG_CONSTRAINT_REPORT_SQL = """
WITH f AS (
    SELECT *, regexp_replace(trim(product_id, ' '), '^''(.*)''$', '\\1') AS id_clean,
           trim(price, ' ') AS price_clean
    FROM product_feed
),
g AS (
    SELECT *, CASE WHEN regexp_full_match(id_clean, '[0-9]{1,18}') THEN CAST(id_clean AS BIGINT) END AS id_int,
           regexp_full_match(price_clean, '-?[0-9]+(\\.[0-9]+)?') AS price_num
    FROM f
),
h AS (
    SELECT *, count(*) OVER (PARTITION BY id_int) AS id_lines,
           round(TRY_CAST(CASE WHEN price_num THEN price_clean END AS DECIMAL(38,18)), 2) AS price_round
    FROM g
)
SELECT rule, "column", violations FROM (
    SELECT 'product_id_missing' AS rule, 'product_id' AS "column",
           count(*) FILTER (WHERE product_id IS NULL OR id_clean = '') AS violations FROM h
    UNION ALL SELECT 'product_id_not_integer', 'product_id',
           count(*) FILTER (WHERE id_clean <> '' AND NOT regexp_full_match(id_clean, '[0-9]{1,18}')) FROM h
    UNION ALL SELECT 'product_id_duplicate', 'product_id',
           count(*) FILTER (WHERE id_int IS NOT NULL AND id_lines > 1) FROM h
    UNION ALL SELECT 'name_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM h
    UNION ALL SELECT 'name_too_long', 'name', count(*) FILTER (WHERE length(name) > 30) FROM h
    UNION ALL SELECT 'description_too_long', 'description',
           count(*) FILTER (WHERE length(description) > 5000) FROM h
    UNION ALL SELECT 'image_url_too_long', 'image_url', count(*) FILTER (WHERE length(image_url) > 255) FROM h
    UNION ALL SELECT 'price_missing', 'price', count(*) FILTER (WHERE price IS NULL OR price_clean = '') FROM h
    UNION ALL SELECT 'price_not_number', 'price',
           count(*) FILTER (WHERE price_clean <> '' AND NOT price_num) FROM h
    UNION ALL SELECT 'price_out_of_range', 'price',
           count(*) FILTER (WHERE price_num AND (price_round IS NULL OR abs(price_round) >= 100000000)) FROM h
)"""

USER_CONSTRAINT_REPORT_SQL = """
WITH u AS (SELECT *, count(*) OVER (PARTITION BY lower(rtrim(email))) AS same_key FROM users)
SELECT 'email_null' AS rule, 'email' AS "column", count(*) FILTER (WHERE email IS NULL) AS violations FROM u
UNION ALL SELECT 'email_too_long', 'email', count(*) FILTER (WHERE length(email) > 100) FROM u
UNION ALL SELECT 'email_duplicate', 'email', count(*) FILTER (WHERE email IS NOT NULL AND same_key > 1) FROM u
UNION ALL SELECT 'password_hash_null', 'password_hash', count(*) FILTER (WHERE password_hash IS NULL) FROM u
UNION ALL SELECT 'password_hash_too_long', 'password_hash', count(*) FILTER (WHERE length(password_hash) > 255) FROM u"""

LOG_CONSTRAINT_REPORT_SQL = """
SELECT 'event_ts_null' AS rule, 'event_ts' AS "column", count(*) FILTER (WHERE event_ts IS NULL) AS violations
FROM tracking_log
UNION ALL SELECT 'product_id_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM tracking_log
UNION ALL SELECT 'product_unknown', 'product_id', count(*) FILTER (
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)) FROM tracking_log
UNION ALL SELECT 'email_too_long', 'email', count(*) FILTER (WHERE length(email) > 100) FROM tracking_log
UNION ALL SELECT 'email_unregistered', 'email', count(*) FILTER (
    WHERE email IS NOT NULL AND lower(rtrim(email)) NOT IN (
        SELECT lower(rtrim(email)) FROM users WHERE email IS NOT NULL)) FROM tracking_log"""
