"""Whether a purchased product stood in the shopper's recent-products list just before.

A shopper's list changes with every event, so it is followed in time order. One
account can hold a third of all events, so each shopper's events are followed
hour by hour in parallel, each hour starting from the list left by the hours
before. Only the first places of a list are ever kept: a product that has
dropped out of them can only come back by a new event.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.decode import DECODED_RECORDS_SQL
from cartlens.functions.emails import canonical_email
from cartlens.operators.personal import PURCHASE, recency_order
from cartlens.operators.ranking import top_k_per_group

SLICE_SECONDS = 3600

_LISTS = pa.schema([
    ("email", pa.string()), ("time", pa.int64()), ("product_id", pa.int64()), ("topic_partition", pa.int32()),
    ("msg_offset", pa.int64()),
    ("recent", pa.list_(pa.struct([("product_id", pa.int64()), ("touched", pa.int64())]))),
])


def _lists_before(rows: DataFrame, k: int) -> DataFrame:
    """For each row with ``asks``, the ``k`` products touched last at an earlier ``time`` of the same (email, part)."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, now, recent, new = None, None, [], {}
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (row["email"], row["part"]) != group:
                    group, now, recent, new = (row["email"], row["part"]), row["time"], [], {}
                elif row["time"] != now:
                    latest = sorted((dict(recent) | new).items(), key=lambda i: (-i[1], i[0] is None, i[0] or 0))
                    now, recent, new = row["time"], latest[:k], {}
                new[row["product_id"]] = max(row["touched"], new.get(row["product_id"], row["touched"]))
                if row["asks"]:
                    found.append(row | {"recent": [{"product_id": p, "touched": t} for p, t in recent]})
            yield pa.RecordBatch.from_pylist(found, schema=_LISTS)

    in_order = rows.repartition("email", "part").sortWithinPartitions("email", "part", "time")
    return in_order.mapInArrow(follow, "email string, time long, product_id long, topic_partition int, msg_offset long, "
                                       "recent array<struct<product_id: long, touched: long>>")


def recent_list_hits(records: DataFrame, k: int = 3, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per purchase with the product's place in the shopper's list before it, null when not in it.

    Uses decoded records with an email and a time. ``recent_rank`` is the place
    among the shopper's ``k`` products with the latest strictly earlier events;
    records without a product take one place together.
    """
    events = records.where(F.col("email").isNotNull() & F.col("event_ts").isNotNull()).select(
        canonical_email("email").alias("email"), F.floor(F.unix_seconds("event_ts") / slice_seconds).alias("part"),
        F.unix_micros("event_ts").alias("time"), "product_id", F.unix_micros("event_ts").alias("touched"),
        ((F.col("action") == PURCHASE) & F.col("product_id").isNotNull()).alias("asks"), "topic_partition", "msg_offset")
    no_record = [F.lit(None).cast("int").alias("topic_partition"), F.lit(None).cast("long").alias("msg_offset")]

    latest = events.groupBy("email", "part", "product_id").agg(F.max("touched").alias("last_ts"))
    left_by_hour = top_k_per_group(latest, ["email", "part"], recency_order(), k).select(
        "email", F.lit(0).cast("long").alias("part"), F.col("part").alias("time"), "product_id",
        F.col("last_ts").alias("touched"), (F.col("rank") == 1).alias("asks"), *no_record)
    at_start = _lists_before(left_by_hour, k).select("email", F.col("time").alias("part"), F.explode("recent").alias("r"))
    seeds = at_start.select("email", "part", F.col("r.touched").alias("time"), "r.product_id", "r.touched",
                            F.lit(False).alias("asks"), *no_record)

    place = F.array_position(F.transform("recent", lambda r: F.coalesce(r["product_id"], F.lit(-(1 << 40)))), F.col("product_id"))
    return _lists_before(events.unionByName(seeds), k).select(
        "topic_partition", "msg_offset", "email", "product_id", F.timestamp_micros("time").alias("purchase_ts"),
        F.nullif(place, F.lit(0)).cast("int").alias("recent_rank"))


# Reference SQL (DuckDB): every purchase joined with all earlier events of its shopper.
RECENT_LIST_HITS_SQL = "WITH " + DECODED_RECORDS_SQL + """, events AS (
    SELECT topic_partition, msg_offset, lower(rtrim(email)) AS email, product_id, event_ts, action
    FROM decoded WHERE email IS NOT NULL AND event_ts IS NOT NULL
),
bought AS (SELECT * FROM events WHERE action = 'purchase' AND product_id IS NOT NULL),
lists AS (
    SELECT b.topic_partition, b.msg_offset, e.product_id,
           row_number() OVER (PARTITION BY b.topic_partition, b.msg_offset
                              ORDER BY max(e.event_ts) DESC, e.product_id ASC NULLS LAST) AS place
    FROM bought b JOIN events e ON e.email = b.email AND e.event_ts < b.event_ts
    GROUP BY 1, 2, 3
)
SELECT b.topic_partition, b.msg_offset, b.email, b.product_id, b.event_ts AS purchase_ts,
       CAST(l.place AS INTEGER) AS recent_rank
FROM bought b LEFT JOIN lists l ON l.topic_partition = b.topic_partition AND l.msg_offset = b.msg_offset
                               AND l.product_id = b.product_id AND l.place <= 3"""
