"""Reports over raw topic records: offsets, keys, malformed bodies, lateness.

Records are distinct (topic_partition, msg_offset); copies from overlapping
exports count once except where a report counts raw rows on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import seconds_between, utc_date
from cartlens.functions.decode import is_json, once, parse_body, with_decoded
from cartlens.schemas import CORRUPT_FIELD, INT32_MAX, INT32_MIN, MAX_EPOCH_SECONDS

LATE_AFTER_SECONDS = 60


def topic_offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset range, gaps and publish span."""
    audit = messages.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.countDistinct("msg_offset").alias("records"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("publish_ts").alias("first_publish_ts"),
        F.max("publish_ts").alias("last_publish_ts"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return audit.select("topic_partition", "rows_seen", "records", "min_offset", "max_offset",
                        missing.alias("missing_offsets"), "first_publish_ts", "last_publish_ts")


def json_key_report(messages: DataFrame) -> DataFrame:
    """How many records carry each top-level JSON key (exact text, any value).

    Keys are listed per row before de-duplication, so the shuffle carries
    short key arrays instead of message bodies.
    """
    keys = messages.select(
        "topic_partition", "msg_offset",
        F.when(is_json("value"), F.array_distinct(F.json_object_keys(F.col("value").cast("string")))).alias("keys"),
    ).distinct()
    return (
        keys.where(F.col("keys").isNotNull())
        .select(F.explode("keys").alias("json_key"))
        .groupBy("json_key")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def with_malformed_reason(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``reason``: the first reason a message body is unusable, or null.

    empty, not_object, bad_type, time_out_of_range, missing_time,
    missing_product; key names are case-sensitive. The body is parsed once in
    its own projection and the reason derived from the parsed fields.
    """
    v = F.col(value)
    parsed = messages.select(
        *messages.columns,
        (v.isNull() | (F.octet_length(v) == 0)).alias("__empty"),
        once(F.when(is_json(v), parse_body(v))).alias("__body"),
    )
    body = F.col("__body")
    pid = body.getField("productId")
    ts = body.getField("timestamp")
    failed = body.getField(CORRUPT_FIELD).isNotNull()
    # Only bodies that failed to parse need a second look: an object with a
    # mistyped field, or not an object at all.
    not_object = F.json_object_keys(F.col(value).cast("string")).isNull()
    # An integer of 19 digits or more may not fit the parsed type.
    text = F.col(value).cast("string")
    huge_time = ts.isNull() & text.rlike(r'"timestamp"\s*:\s*-?[0-9]{19,}\s*[,}]')
    raw_pid = F.get_json_object(text, "$.productId")
    reason = (
        F.when(F.col("__empty"), F.lit("empty"))
        .when(body.isNull(), F.lit("not_object"))
        .when(failed & not_object, F.lit("not_object"))
        .when(failed & huge_time & F.coalesce(pid.between(INT32_MIN, INT32_MAX), raw_pid.isNull()),
              F.lit("time_out_of_range"))
        .when(failed | ~F.coalesce(pid.between(INT32_MIN, INT32_MAX), F.lit(True)), F.lit("bad_type"))
        .when(~F.coalesce(ts.between(0, MAX_EPOCH_SECONDS), F.lit(True)), F.lit("time_out_of_range"))
        .when(ts.isNull(), F.lit("missing_time"))
        .when(pid.isNull(), F.lit("missing_product"))
    )
    return parsed.withColumn("reason", reason).drop("__empty", "__body", value)


def malformed_message_summary(messages: DataFrame) -> DataFrame:
    """Per UTC publish day and first failing reason: number of records."""
    reasons = with_malformed_reason(
        messages.select("topic_partition", "msg_offset", "publish_ts", "value")
    ).distinct()
    return (
        reasons.where(F.col("reason").isNotNull())
        .groupBy(utc_date("publish_ts").alias("publish_day"), "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def _lags(records: DataFrame) -> DataFrame:
    return records.where(F.col("event_ts").isNotNull()).select(
        utc_date("publish_ts").alias("publish_day"),
        seconds_between("publish_ts", "event_ts").alias("lag_s"),
    )


def late_event_report(records: DataFrame) -> DataFrame:
    """Per UTC publish day: records with a time, those published over a minute late, max lag."""
    return _lags(records).groupBy("publish_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_s") > LATE_AFTER_SECONDS).alias("late_records"),
        F.max("lag_s").alias("max_lag_s"),
    )


def event_lag_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily 50th, 90th and 99th percentiles of publish lag in seconds.

    ``percentile_approx`` keeps a bounded summary per day (rank error about
    1/accuracy), merged across tasks; no day's lags are sorted whole.
    """
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    return _lags(records).groupBy("publish_day").agg(q.alias("q")).select(
        "publish_day",
        F.col("q")[0].cast("double").alias("p50_s"),
        F.col("q")[1].cast("double").alias("p90_s"),
        F.col("q")[2].cast("double").alias("p99_s"),
    )


def product_cart_outcomes(records: DataFrame) -> DataFrame:
    """Per non-null product_id: records that were adds, purchases and anything else."""
    action = F.col("action")
    return records.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(action == "add_to_cart").alias("adds"),
        F.count_if(action == "purchase").alias("purchases"),
        F.count_if(action.isNull() | ~action.isin("add_to_cart", "purchase")).alias("other_actions"),
    )


# Reference SQL (DuckDB).
TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic_partition, count(*) AS rows_seen, count(DISTINCT msg_offset) AS records,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       min(publish_ts) AS first_publish_ts, max(publish_ts) AS last_publish_ts
FROM tracking_messages GROUP BY topic_partition"""

JSON_KEY_REPORT_BODY_SQL = """
SELECT json_key, count(*) AS records FROM (
    SELECT DISTINCT topic_partition, msg_offset, unnest(json_keys(obj)) AS json_key
    FROM decoded WHERE obj IS NOT NULL)
GROUP BY json_key"""

MALFORMED_SUMMARY_BODY_SQL = """
SELECT CAST(timezone('UTC', publish_ts) AS DATE) AS publish_day, reason, count(*) AS records FROM (
    SELECT publish_ts,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN obj IS NULL THEN 'not_object'
                WHEN (pid_type IS NOT NULL AND pid_type <> 'NULL'
                      AND NOT coalesce(pid_int BETWEEN -2147483648 AND 2147483647, false))
                  OR (ts_type IS NOT NULL AND ts_type <> 'NULL' AND ts_int IS NULL) THEN 'bad_type'
                WHEN ts_int IS NOT NULL AND NOT (ts_int BETWEEN 0 AND 253402300799) THEN 'time_out_of_range'
                WHEN ts_type IS NULL OR ts_type = 'NULL' THEN 'missing_time'
                WHEN pid_type IS NULL OR pid_type = 'NULL' THEN 'missing_product'
           END AS reason
    FROM decoded)
WHERE reason IS NOT NULL
GROUP BY 1, 2"""

LATE_EVENT_REPORT_BODY_SQL = """
SELECT CAST(timezone('UTC', publish_ts) AS DATE) AS publish_day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(publish_ts) - epoch_us(event_ts) > 60000000) AS late_records,
       max((epoch_us(publish_ts) - epoch_us(event_ts)) / 1e6) AS max_lag_s
FROM decoded WHERE event_ts IS NOT NULL GROUP BY 1"""

PRODUCT_CART_OUTCOMES_BODY_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE action = 'add_to_cart') AS adds,
       count(*) FILTER (WHERE action = 'purchase') AS purchases,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('add_to_cart', 'purchase')) AS other_actions
FROM decoded WHERE product_id IS NOT NULL GROUP BY product_id"""

JSON_KEY_REPORT_SQL = with_decoded(JSON_KEY_REPORT_BODY_SQL)
MALFORMED_MESSAGE_SUMMARY_SQL = with_decoded(MALFORMED_SUMMARY_BODY_SQL)
LATE_EVENT_REPORT_SQL = with_decoded(LATE_EVENT_REPORT_BODY_SQL)
PRODUCT_CART_OUTCOMES_SQL = with_decoded(PRODUCT_CART_OUTCOMES_BODY_SQL)

# Exact lags per record (DuckDB), against which the quantile estimates are tested.
RECORD_LAGS_SQL = with_decoded("""
SELECT CAST(timezone('UTC', publish_ts) AS DATE) AS publish_day,
       (epoch_us(publish_ts) - epoch_us(event_ts)) / 1e6 AS lag_s
FROM decoded WHERE event_ts IS NOT NULL""")
