"""Retention: how many shoppers of each first week come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import utc_date
from cartlens.functions.emails import canonical_email

_FIRST_MONDAY = 4  # 1970-01-05, in days since 1970-01-01


def retention_cohorts(log: DataFrame) -> DataFrame:
    """cohort_week, weeks_later, active_shoppers, cohort_shoppers.

    A shopper belongs to the week, Monday to Sunday in UTC, of their first
    event. Events are reduced to the distinct weeks of each shopper before
    anything is shuffled, so a very active account costs as much as any other.
    """
    week = F.floor((F.unix_date(utc_date("event_ts")) - _FIRST_MONDAY) / 7).cast("int")
    weeks = log.where("email IS NOT NULL AND event_ts IS NOT NULL").groupBy(
        canonical_email("email").alias("email")).agg(F.array_sort(F.collect_set(week)).alias("weeks"))
    first = F.get("weeks", F.lit(0))
    active = weeks.select(first.alias("first"), F.explode("weeks").alias("week")).groupBy("first", "week").agg(
        F.count(F.lit(1)).alias("active_shoppers"))
    sizes = active.where("week = first").select("first", F.col("active_shoppers").alias("cohort_shoppers"))
    return active.join(sizes, "first").select(
        F.date_from_unix_date(F.col("first") * 7 + _FIRST_MONDAY).alias("cohort_week"),
        (F.col("week") - F.col("first")).alias("weeks_later"), "active_shoppers", "cohort_shoppers")


RETENTION_COHORTS_SQL = """
WITH weeks AS (
    SELECT DISTINCT lower(rtrim(email, ' ')) AS email, date_trunc('week', event_ts AT TIME ZONE 'UTC')::DATE AS week
    FROM tracking_log WHERE email IS NOT NULL AND event_ts IS NOT NULL
), firsts AS (SELECT email, min(week) AS cohort_week FROM weeks GROUP BY email)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS active_shoppers,
       any_value(n) AS cohort_shoppers
FROM weeks JOIN firsts USING (email)
JOIN (SELECT cohort_week, count(*) AS n FROM firsts GROUP BY cohort_week) USING (cohort_week)
GROUP BY cohort_week, week"""
