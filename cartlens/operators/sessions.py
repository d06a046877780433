"""Activity sessions: runs of a shopper's events with no idle gap over 30 minutes.

One account can hold a third of all events, so sessions are not built in one
window over each shopper. Events are first split into (shopper, hour) slices
and sessions are found inside each slice in parallel. The slice sessions,
far fewer than events, are then stitched in time order per shopper: a slice
session joins the previous one when the idle gap between them is within the
limit. Event counts add up over the stitched parts; distinct products are
counted over (session, product) pairs.

Repeated emails compress so well that partitions sized by their bytes would
hold millions of events. So the number of tasks follows from the number of
events, and the memory of a task does not grow with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.emails import canonical_email
from cartlens.session import shared_dir

IDLE_GAP_SECONDS = 1800
SLICE_SECONDS = 3600
TASK_ROWS = 1 << 18


def _new_run(ts_us, prev_us, gap_us):
    return prev_us.isNull() | ((ts_us - prev_us) > F.lit(gap_us))


def activity_sessions(log: DataFrame, gap_seconds: int = IDLE_GAP_SECONDS,
                      slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """email, session_start, session_end, events, distinct_products per session."""
    gap_us = gap_seconds * 1_000_000
    tasks = 1 + log.count() // TASK_ROWS
    rows = log.where(F.col("email").isNotNull() & F.col("event_ts").isNotNull()).select(
        canonical_email("email").alias("email"),
        F.col("event_ts"),
        F.col("product_id"),
        F.unix_micros("event_ts").alias("ts_us"),
        F.floor(F.unix_seconds("event_ts") / slice_seconds).alias("slice"),
    ).repartition(tasks, "email", "slice")
    in_slice = Window.partitionBy("email", "slice").orderBy("ts_us")
    rows = rows.withColumn("starts", _new_run(F.col("ts_us"), F.lag("ts_us").over(in_slice), gap_us))
    # A range frame: rows with equal times see each other, so all of them
    # join the session one of them opens.
    rows = rows.withColumn(
        "part_start",
        F.max(F.when(F.col("starts"), F.col("ts_us"))).over(
            in_slice.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    # Written once: both the sessions and their products come from these rows, and the log is scanned once.
    shared_dir(log.sparkSession)
    touched = rows.groupBy("email", "slice", "part_start", "product_id").agg(
        F.max("ts_us").alias("part_end"), F.count(F.lit(1)).alias("part_events")).checkpoint()
    touched = touched.repartition(tasks, "email", "slice", "part_start")
    parts = touched.groupBy("email", "slice", "part_start").agg(
        F.max("part_end").alias("part_end"), F.sum("part_events").alias("part_events"))
    by_time = Window.partitionBy("email").orderBy("part_start")
    parts = parts.withColumn("joins", ~_new_run(F.col("part_start"), F.lag("part_end").over(by_time), gap_us))
    parts = parts.withColumn(
        "session_us",
        F.max(F.when(~F.col("joins"), F.col("part_start"))).over(
            by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    sessions = parts.groupBy("email", "session_us").agg(
        F.max("part_end").alias("end_us"), F.sum("part_events").alias("events"))
    product_pairs = (
        touched.where(F.col("product_id").isNotNull())
        .select("email", "slice", "part_start", "product_id")
        .join(parts.select("email", "slice", "part_start", "session_us"), ["email", "slice", "part_start"])
        .select("email", "session_us", "product_id")
        .repartition(tasks, "email", "session_us", "product_id").distinct()
        .groupBy("email", "session_us").agg(F.count(F.lit(1)).alias("distinct_products"))
    )
    return sessions.join(product_pairs, ["email", "session_us"], "left").select(
        "email",
        F.timestamp_micros("session_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        F.col("events").cast("long").alias("events"),
        F.coalesce(F.col("distinct_products"), F.lit(0)).cast("long").alias("distinct_products"),
    )


# Reference SQL (DuckDB): one window per shopper.
CART_ACTIVITY_SESSIONS_SQL = """
WITH r AS (
    SELECT lower(rtrim(email)) AS email, event_ts, product_id, epoch_us(event_ts) AS us
    FROM tracking_log WHERE email IS NOT NULL AND event_ts IS NOT NULL
),
g AS (
    SELECT *, CASE WHEN lag(us) OVER (PARTITION BY email ORDER BY us) IS NULL
                     OR us - lag(us) OVER (PARTITION BY email ORDER BY us) > 1800000000 THEN 1 ELSE 0 END AS new_s
    FROM r
),
s AS (
    SELECT *, sum(new_s) OVER (PARTITION BY email ORDER BY us RANGE UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT email, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(DISTINCT product_id) AS distinct_products
FROM s GROUP BY email, sid"""
