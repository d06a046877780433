"""Demand shifts: the day on which a product's daily events changed most for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.dates import utc_date


def demand_shifts(log: DataFrame) -> DataFrame:
    """product_id, shift_date, mean_before, mean_after, explained.

    A split of a product's series into days before a date and days from it on
    is scored by the squared difference of the two means, weighted by their
    lengths. With no events on a date the score can only grow towards the
    next or the last date with events, so only splits beside those dates are
    scored and days without events are never written out. Scores are compared
    exactly: as a whole number and the fraction behind it.
    """
    daily = log.where("event_ts IS NOT NULL AND product_id IS NOT NULL").groupBy(
        "product_id", F.unix_date(utc_date("event_ts")).alias("day")).agg(F.count(F.lit(1)).alias("events"))
    span = daily.agg(F.min("day").alias("first_day"), (F.max("day") - F.min("day") + 1).alias("days"))  # one row
    whole = Window.partitionBy("product_id")
    so_far = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    series = daily.crossJoin(F.broadcast(span)).select(
        "product_id", "events", "first_day", "days", (F.col("day") - F.col("first_day")).alias("place"),
        F.coalesce(F.sum("events").over(so_far), F.lit(0)).alias("earlier"), F.sum("events").over(whole).alias("total"),
        F.sum(F.col("events").cast("decimal(19,0)") * F.col("events")).over(whole).alias("squares"))
    splits = series.select("*", F.explode(F.array(
        F.struct(F.col("place").alias("before"), F.col("earlier").alias("sum_before")),
        F.struct((F.col("place") + 1).alias("before"), (F.col("earlier") + F.col("events")).alias("sum_before")),
    )).alias("split")).select("*", "split.*").where("before > 0 AND before < days")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    difference = (exact("before") * exact("total") - exact("days") * exact("sum_before")).cast("decimal(19,0)")
    weight = F.col("before").cast("long") * (F.col("days") - F.col("before"))
    scored = splits.withColumn("square", (difference * difference).cast("decimal(38,0)")).withColumn("weight", weight)
    rest = F.col("square") % F.col("weight")
    best = scored.groupBy("product_id").agg(F.max(F.struct(
        ((F.col("square") - rest) / F.col("weight")).cast("decimal(38,0)").alias("score"),
        (rest.cast("double") / F.col("weight")).alias("fraction"), (-F.col("before")).alias("back"),
        "first_day", "days", "total", "squares", "sum_before")).alias("best")).select("product_id", "best.*")
    before = -F.col("back")
    spread = F.col("days") * F.col("squares").cast("double") - F.col("total").cast("double") * F.col("total")
    return best.where(F.col("days") * F.col("squares") != exact("total") * exact("total")).select(
        "product_id", F.date_from_unix_date(F.col("first_day") + before).alias("shift_date"),
        (F.col("sum_before") / before).alias("mean_before"),
        ((F.col("total") - F.col("sum_before")) / (F.col("days") - before)).alias("mean_after"),
        ((F.col("score").cast("double") + F.col("fraction")) / spread).alias("explained"))


DEMAND_SHIFTS_SQL = """
WITH events AS (
    SELECT product_id, (event_ts AT TIME ZONE 'UTC')::DATE AS day FROM tracking_log
    WHERE event_ts IS NOT NULL AND product_id IS NOT NULL
), days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM events),
series AS (
    SELECT product_id, day, coalesce(n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT product_id FROM events) CROSS JOIN days
    LEFT JOIN (SELECT product_id, day, count(*) AS n FROM events GROUP BY ALL) USING (product_id, day)
), sums AS (
    SELECT product_id, day, row_number() OVER w - 1 AS k, (sum(n) OVER w)::HUGEINT - n AS p,
           (sum(n) OVER (PARTITION BY product_id))::HUGEINT AS s, (sum(n * n) OVER (PARTITION BY product_id))::HUGEINT AS q,
           count(*) OVER (PARTITION BY product_id) AS d
    FROM series WINDOW w AS (PARTITION BY product_id ORDER BY day)
), scores AS (SELECT *, (k * s - d * p) * (k * s - d * p) AS a, k * (d - k) AS b FROM sums WHERE k > 0 AND d * q <> s * s)
SELECT product_id, day AS shift_date, p / k AS mean_before, (s - p) / (d - k) AS mean_after,
       a::DOUBLE / b / (d * q - s * s)::DOUBLE AS explained
FROM scores
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY a // b DESC, (a % b)::DOUBLE / b DESC, day) = 1"""
