"""Matching shopper emails against registered users.

The event log may only hold events whose email is empty or registered. Emails
match in canonical form. The users side is reduced to its distinct canonical
emails before any join, so no event row can be multiplied; Spark's adaptive
execution broadcasts it when its measured size is small and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.decode import DECODED_RECORDS_SQL
from cartlens.functions.emails import canonical_email


def registered_keys(users: DataFrame) -> DataFrame:
    """Distinct canonical emails of registered users: ``__user_key``."""
    return users.select(canonical_email("email").alias("__user_key")).where(
        F.col("__user_key").isNotNull()).distinct()


def tag_registration(events: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``is_registered``: the event's canonical email belongs to a user.

    Null emails are not registered (and are acceptable in the log).
    """
    return tag_with_keys(events, registered_keys(users))


def tag_with_keys(events: DataFrame, keys: DataFrame) -> DataFrame:
    """:func:`tag_registration` against precomputed :func:`registered_keys`."""
    tagged = events.join(keys, canonical_email(events["email"]) == keys["__user_key"], "left")
    return tagged.withColumn("is_registered", F.col("__user_key").isNotNull()).drop("__user_key")


def split_by_registration(events: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted rows have a null or registered email.

    Together the two outputs hold every input row exactly once.
    """
    tagged = tag_registration(events, users)
    accepted = tagged.where(F.col("email").isNull() | F.col("is_registered")).drop("is_registered")
    rejected = tagged.where(F.col("email").isNotNull() & ~F.col("is_registered")).drop("is_registered")
    return accepted, rejected


def login_lookup(records: DataFrame, users: DataFrame) -> DataFrame:
    """For each distinct non-null email text seen in records: is it registered, and as whom.

    Spellings that differ in case or blanks are separate rows.
    """
    seen = records.where(F.col("email").isNotNull()).select("email").distinct()
    # One account per canonical email, so no seen email can match twice.
    accounts = users.groupBy(canonical_email("email").alias("__key")).agg(
        F.min("email").alias("matched_email"))
    looked_up = seen.join(accounts, canonical_email(seen["email"]) == accounts["__key"], "left")
    return looked_up.select("email", F.col("matched_email").isNotNull().alias("is_registered"),
                            "matched_email")


def unregistered_emails(records: DataFrame, users: DataFrame) -> DataFrame:
    """Canonical emails of records that match no user, with record counts and publish span."""
    seen = records.where(F.col("email").isNotNull()).groupBy(canonical_email("email").alias("email")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("publish_ts").alias("first_publish_ts"),
        F.max("publish_ts").alias("last_publish_ts"),
    )
    keys = registered_keys(users)
    return seen.join(keys, seen["email"] == keys["__user_key"], "left_anti")


def inactive_users(users: DataFrame, log: DataFrame) -> DataFrame:
    """Users whose canonical email appears on no log row; email as stored."""
    active = log.where(F.col("email").isNotNull()).select(canonical_email("email").alias("__key")).distinct()
    return users.join(active, canonical_email(users["email"]) == active["__key"], "left_anti").select("email")


# Reference SQL (DuckDB).
USER_KEYS_SQL = "user_keys AS (SELECT DISTINCT lower(rtrim(email)) AS user_key FROM users)"

REJECTED_EVENTS_BODY_SQL = """
SELECT d.topic_partition, d.msg_offset, d.event_ts, d.product_id, d.email
FROM decoded d
WHERE d.email IS NOT NULL
  AND lower(rtrim(d.email)) NOT IN (SELECT user_key FROM user_keys WHERE user_key IS NOT NULL)"""

ACCEPTED_EVENTS_BODY_SQL = """
SELECT d.event_ts, d.product_id, d.email
FROM decoded d
WHERE d.email IS NULL OR lower(rtrim(d.email)) IN (SELECT user_key FROM user_keys)"""

LOGIN_LOOKUP_BODY_SQL = """
SELECT s.email, u.email IS NOT NULL AS is_registered, u.email AS matched_email
FROM (SELECT DISTINCT email FROM decoded WHERE email IS NOT NULL) s
LEFT JOIN (SELECT lower(rtrim(email)) AS user_key, min(email) AS email FROM users GROUP BY 1) u
       ON u.user_key = lower(rtrim(s.email))"""

UNREGISTERED_EMAIL_BODY_SQL = """
SELECT lower(rtrim(email)) AS email, count(*) AS records,
       min(publish_ts) AS first_publish_ts, max(publish_ts) AS last_publish_ts
FROM decoded
WHERE email IS NOT NULL AND lower(rtrim(email)) NOT IN (SELECT user_key FROM user_keys WHERE user_key IS NOT NULL)
GROUP BY 1"""

INACTIVE_USERS_SQL = """
SELECT email FROM users
WHERE lower(rtrim(email)) NOT IN (
    SELECT lower(rtrim(email)) FROM tracking_log WHERE email IS NOT NULL)"""

_PREFIX = "WITH " + DECODED_RECORDS_SQL + ",\n" + USER_KEYS_SQL + "\n"
REJECTED_EVENTS_SQL = _PREFIX + REJECTED_EVENTS_BODY_SQL
ACCEPTED_EVENTS_SQL = _PREFIX + ACCEPTED_EVENTS_BODY_SQL
LOGIN_LOOKUP_SQL = _PREFIX + LOGIN_LOOKUP_BODY_SQL
UNREGISTERED_EMAIL_REPORT_SQL = _PREFIX + UNREGISTERED_EMAIL_BODY_SQL
