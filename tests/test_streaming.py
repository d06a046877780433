"""Streams equal their batch counterparts however the input is split, stopped or replayed."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cartlens.functions.decode import decode_messages, with_decoded
from cartlens.operators import registration, reminders, trending
from cartlens.plans import maintenance, reports, streams
from cartlens.sources import event_log, jdbc, storage, tables
from cartlens.streaming import app
from cartlens.streaming.sinks import read_max_table, read_tap
from cartlens.streaming.source import file_topic_stream, record_stream
from tests.compare import assert_same, duck_connection, normalise, spark_rows
from tests.streaming_input import fail_after, run_to_failure, split_topic_export

COUNTS_SQL = with_decoded("SELECT product_id, count(*) AS event_count FROM decoded GROUP BY product_id")
ONCE = {"availableNow": True}


class NewCheckpoints(app.AppFolders):
    def checkpoint(self, query):
        return f"{self.root}/new-checkpoints/{query}"


def _stream(spark, folder):
    return file_topic_stream(spark, folder, "*.parquet", max_files_per_trigger=1)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cartlens-stream-")


def test_app_over_split_input_equals_batch(spark, small_dir, scratch):
    split_topic_export(small_dir, f"{scratch}/in", parts=4)
    folders, stored = app.AppFolders(f"{scratch}/out"), []
    queries = app.start_tracking_app(lambda: _stream(spark, f"{scratch}/in"), lambda: tables.users(spark, small_dir),
                                     folders, trigger=ONCE, capture_tap=True, on_stored=lambda *batch: stored.append(batch))
    app.run_together(spark, queries)
    con = duck_connection(small_dir)
    assert_same(storage.read_snapshot(spark, folders.counts), con, COUNTS_SQL)
    assert_same(event_log.read_accepted(spark, folders.log), con, registration.ACCEPTED_EVENTS_SQL)
    assert sorted(stored) == [(query, batch) for query in ("counts", "log") for batch in range(4)]
    rejected = event_log.read_rejected(spark, folders.log)
    assert_same(rejected, con, registration.REJECTED_EVENTS_SQL)
    tapped = read_tap(spark, folders.tap, streams.TAP_SCHEMA)
    assert tapped.count() == reports.decoded_records(spark, small_dir).count()


def test_restart_and_replay_lose_and_repeat_nothing(spark, small_dir, scratch):
    folders = app.AppFolders(f"{scratch}/out")

    def users():
        return tables.users(spark, small_dir)

    split_topic_export(small_dir, f"{scratch}/in", parts=5, last=3)
    log, counts, tap = app.start_tracking_app(
        lambda: _stream(spark, f"{scratch}/in"), users, folders, ONCE, on_stored=fail_after(2))
    run_to_failure([log, counts])
    tap.awaitTermination()
    split_topic_export(small_dir, f"{scratch}/in", parts=5, first=3)
    app.run_together(spark, app.start_tracking_app(lambda: _stream(spark, f"{scratch}/in"), users, folders, ONCE))
    con = duck_connection(small_dir)
    assert_same(storage.read_snapshot(spark, folders.counts), con, COUNTS_SQL)
    assert_same(event_log.read_accepted(spark, folders.log), con, registration.ACCEPTED_EVENTS_SQL)


def test_running_views_equal_batch(spark, small_dir, scratch):
    split_topic_export(small_dir, f"{scratch}/in", parts=3)
    q1 = app.start_running_top3(_stream(spark, f"{scratch}/in"), lambda: tables.products(spark, small_dir),
                                f"{scratch}/top3", f"{scratch}/cp/top3", ONCE)
    q2 = app.start_running_last_interaction(_stream(spark, f"{scratch}/in"), f"{scratch}/last",
                                            f"{scratch}/cp/last", ONCE)
    q3 = app.start_message_dedup(_stream(spark, f"{scratch}/in"), f"{scratch}/dedup", f"{scratch}/cp/dedup", ONCE)
    app.run_together(spark, [q1, q2, q3])
    con = duck_connection(small_dir)
    assert_same(storage.read_snapshot(spark, f"{scratch}/top3"), con, trending.TRENDING_PRODUCTS_SQL)
    last_sql = with_decoded("""
        SELECT lower(rtrim(email)) AS email, product_id, max(event_ts) AS last_ts
        FROM decoded WHERE email IS NOT NULL GROUP BY 1, 2""")
    assert_same(read_max_table(spark, f"{scratch}/last", ["email", "product_id"], "last_ts"), con, last_sql)
    dedup = spark.read.parquet(f"{scratch}/dedup").select("topic_partition", "msg_offset", "publish_ts", "value")
    assert_same(dedup, con, "SELECT DISTINCT topic_partition, msg_offset, publish_ts, value FROM tracking_messages")


def test_registered_stream_jobs(spark, small_dir):
    con = duck_connection(small_dir)
    assert_same(streams.tracking_stream_app(spark, small_dir), con, COUNTS_SQL)
    assert_same(streams.stream_count_snapshot(spark, small_dir), con, COUNTS_SQL)
    assert_same(streams.stream_log_append(spark, small_dir), con, registration.ACCEPTED_EVENTS_SQL)
    assert_same(streams.running_trending_top3(spark, small_dir), con, trending.TRENDING_PRODUCTS_SQL)
    tap = streams.event_tap_stream(spark, small_dir)
    want = reports.decoded_records(spark, small_dir).select(
        F.col("event_ts").alias("parsed_timestamp"), "product_id", "email")
    assert normalise(spark_rows(tap)) == normalise(spark_rows(want))


def test_windowed_counts_sum_to_on_time_events(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(streams, "run_dir", lambda *_: scratch)
    windows = streams.windowed_product_counts_stream(spark, small_dir)
    rows = windows.collect()
    assert rows, "no window emitted"
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in rows)
    total = sum(r.event_count for r in rows)
    timed = reports.decoded_records(spark, small_dir).where(F.col("event_ts").isNotNull()).count()
    assert 0 < total <= timed
    key = ["topic_partition", "msg_offset"]
    records = spark.read.parquet(f"{small_dir}/tracking_messages.parquet")
    decoded = decode_messages(records, keep=[*key, "publish_ts"]).dropDuplicates(key)
    assert total == decoded.where(~app.misdated()).count()
    misdated = spark.read.parquet(f"{scratch}/tables/misdated_events").select(*key).distinct()
    assert misdated.count() == decoded.where(app.misdated()).count()


def test_windowed_counts_drop_events_behind_the_watermark(spark, scratch):
    import datetime as dt
    import json
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up cart events, one file per micro-batch, with a two-hour lateness bound.
    # Late rows are judged against the watermark of the previous micro-batch,
    # so the 10:15 event in the last file is behind it (12:00) and dropped.
    day = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

    def at(h, m):
        return int((day + dt.timedelta(hours=h, minutes=m)).timestamp())

    files = [
        [(1, at(10, 5)), (1, at(10, 20)), (2, at(10, 40)), (5, at(24 * 365 * 13, 0))],  # the last from a wrong clock
        [(1, at(14, 0))],
        [(2, at(13, 30))],
        [(1, at(10, 15)), (3, at(17, 0))],
    ]
    os.makedirs(f"{scratch}/in")
    offset = 0
    for i, events in enumerate(files):
        rows = []
        for product, ts in events:
            body = json.dumps({"action": "add_to_cart", "productId": product, "email": None, "timestamp": ts})
            rows.append({"topic_partition": 0, "msg_offset": offset, "publish_ts": day + dt.timedelta(hours=20),
                         "topic": "cart", "msg_key": None, "value": body.encode()})
            offset += 1
        table = pa.Table.from_pylist(rows, schema=pa.schema([
            ("topic_partition", pa.int32()), ("msg_offset", pa.int64()), ("publish_ts", pa.timestamp("us", "UTC")),
            ("topic", pa.string()), ("msg_key", pa.binary()), ("value", pa.binary())]))
        path = f"{scratch}/in/part-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
    q = app.start_windowed_counts(_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp", ONCE,
                                  lateness="2 hours", partitions=2)
    app.run_together(spark, [q])
    got = sorted((r["window_start"].hour, r["product_id"], r["event_count"])
                 for r in read_max_table(spark, f"{scratch}/out", app.WINDOW_KEYS, "event_count").collect())
    assert got == [(10, 1, 2), (10, 2, 1), (13, 2, 1), (14, 1, 1), (17, 3, 1)]


def test_last_interaction_survives_restart_and_replay(spark, small_dir, scratch):
    split_topic_export(small_dir, f"{scratch}/in", parts=6, last=4)
    table, checkpoint = f"{scratch}/last", f"{scratch}/cp"
    run_to_failure([app.start_running_last_interaction(_stream(spark, f"{scratch}/in"), table, checkpoint, ONCE,
                                                       on_stored=fail_after(3))])
    split_topic_export(small_dir, f"{scratch}/in", parts=6, first=4)
    app.run_together(spark, [app.start_running_last_interaction(_stream(spark, f"{scratch}/in"), table, checkpoint, ONCE)])
    last_sql = with_decoded("""
        SELECT lower(rtrim(email)) AS email, product_id, max(event_ts) AS last_ts
        FROM decoded WHERE email IS NOT NULL GROUP BY 1, 2""")
    assert_same(read_max_table(spark, table, ["email", "product_id"], "last_ts"), duck_connection(small_dir), last_sql)


def test_one_failing_query_stops_the_others(spark, small_dir, scratch):
    split_topic_export(small_dir, f"{scratch}/in", parts=3)

    def failing(batch, batch_id):
        raise RuntimeError("sink unavailable")

    bad = (_stream(spark, f"{scratch}/in").writeStream.foreachBatch(failing)
           .option("checkpointLocation", f"{scratch}/cp/bad").start())
    good = (_stream(spark, f"{scratch}/in").writeStream.format("noop")
            .option("checkpointLocation", f"{scratch}/cp/good").trigger(processingTime="1 second").start())
    with pytest.raises(Exception):
        app.run_together(spark, [bad, good])
    assert not good.isActive and not bad.isActive


def test_stream_jobs_read_a_folder_export(spark, small_dir, scratch):
    import shutil

    tables_dir = f"{scratch}/tables"
    split_topic_export(small_dir, f"{tables_dir}/tracking_messages.parquet", parts=3)
    for name in ("products", "users"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{tables_dir}/{name}.parquet")
    assert_same(streams.stream_count_snapshot(spark, tables_dir), duck_connection(small_dir), COUNTS_SQL)


def test_new_checkpoint_over_an_old_log_adds_what_is_missing(spark, small_dir, scratch):
    folders, users = app.AppFolders(f"{scratch}/out"), lambda: tables.users(spark, small_dir)
    split_topic_export(small_dir, f"{scratch}/in", parts=4, last=2)
    app.run_together(spark, [app.start_log_append(_stream(spark, f"{scratch}/in"), users, folders, ONCE)])
    split_topic_export(small_dir, f"{scratch}/in", parts=4, first=2)
    anew = NewCheckpoints(folders.root)  # the stream starts again from the first record
    app.run_together(spark, [app.start_log_append(_stream(spark, f"{scratch}/in"), users, anew, ONCE)])
    maintenance.backfill_event_log(tables.tracking_messages(spark, small_dir), users(), folders.log)
    con = duck_connection(small_dir)
    assert_same(event_log.read_accepted(spark, folders.log), con, registration.ACCEPTED_EVENTS_SQL)
    assert_same(event_log.read_rejected(spark, folders.log), con, registration.REJECTED_EVENTS_SQL)


def test_kafka_rows_map_to_topic_records(spark):
    import datetime as dt

    from cartlens.schemas import TOPIC_RECORD_SCHEMA
    from cartlens.streaming.source import from_kafka_records

    # A made-up row shaped like Kafka source output.
    raw = spark.createDataFrame(
        [(None, b'{"productId":1}', "cart", 2, 41, dt.datetime(2026, 10, 1, 12, 0), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    records = from_kafka_records(raw)
    assert records.schema == TOPIC_RECORD_SCHEMA
    row = records.first()
    assert (row.topic_partition, row.msg_offset, row.topic, row.msg_key) == (2, 41, "cart", None)


class CompactedLog(app.AppFolders):
    @property
    def log(self):
        return f"{self.root}/compacted_log"


def test_compacted_log_keeps_its_rows_and_knows_its_records(spark, small_dir, scratch):
    split_topic_export(small_dir, f"{scratch}/in", parts=4)
    old, new = app.AppFolders(f"{scratch}/out"), CompactedLog(f"{scratch}/out")
    maintenance.seed_event_log(tables.tracking_log(spark, small_dir), old.log)

    def stream(folders, on_stored=None):
        return [app.start_log_append(_stream(spark, f"{scratch}/in"), lambda: tables.users(spark, small_dir), folders,
                                     ONCE, on_stored=on_stored)]

    def rows(folders):
        return normalise(spark_rows(event_log.read_records(spark, folders.log)))

    run_to_failure(stream(old, fail_after(3)))
    before, files = rows(old), len(event_log.read_records(spark, old.log).inputFiles())
    event_log.compact(spark, old.log, new.log, rows_per_file=len(before) // 2 + 1)
    compacted = event_log.read_records(spark, new.log)
    assert rows(new) == before and len(compacted.inputFiles()) == 2 < files
    app.run_together(spark, stream(new))  # replays the last micro-batch
    maintenance.backfill_event_log(tables.tracking_messages(spark, small_dir), tables.users(spark, small_dir), new.log)
    assert rows(new) == before == rows(old)


def test_database_log_rows_are_accepted_and_known_by_stream_and_batch(spark):
    batch = spark.sql("""SELECT timestamp_seconds(5) event_ts, 1L product_id, email
                         FROM VALUES (null), ('A@b.example '), ('nobody@b.example') t(email)""")
    users = spark.sql("SELECT 'a@B.example' email")
    rows = jdbc.accepted_rows(batch, users, "s1", 0).collect()
    assert {(r.email, r.stream_id, r.batch_id) for r in rows} == {(None, "s1", 0), ("A@b.example ", "s1", 0)}
    (delete, values), (insert, _) = jdbc.append_statements("log", "staged", "s1", 0)
    assert "stream_id = ? AND batch_id = ?" in delete and values == ["s1", 0] and insert.startswith("INSERT INTO log")


def test_a_source_without_copies_keeps_no_keys(spark, small_dir):
    records = tables.tracking_messages(spark, small_dir)
    plan = lambda frame: frame._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan(record_stream(records))
    assert "Deduplicate" not in plan(record_stream(records, has_copies=False))


# Made-up messages: action, email, product, hour of the event, hour of its arrival.
CART_EVENTS = [
    ("add_to_cart", "Ann@b.example ", 1, 0, 0), ("purchase", "ann@b.example", 1, 30, 30),  # bought too late
    ("add_to_cart", "ann@b.example", 2, 1, 1), ("purchase", "ann@b.example", 2, 25, 60),  # bought in time, known late
    ("add_to_cart", "ann@b.example", 3, 2, 2), ("add_to_cart", "ann@b.example", 3, 10, 10),  # only the second add counts
    ("add_to_cart", "bob@b.example", 1, 50, 50),  # the day isn't over
    ("add_to_cart", "bob@b.example", 2, 9, 8),  # dated after its arrival
    ("look", None, None, 61, 61),
]


def test_reminders_stand_only_while_nothing_was_bought(spark, scratch):
    rows = [(0, i, arrived, f'{{"action":"{a}","email":{json.dumps(e)},"productId":{json.dumps(p)},"timestamp":{3600 * at}}}')
            for i, (a, e, p, at, arrived) in enumerate(CART_EVENTS)]
    frame = spark.createDataFrame(rows, "topic_partition int, msg_offset long, hour long, value string").select(
        "topic_partition", "msg_offset", F.timestamp_seconds(F.col("hour") * 3600).alias("publish_ts"),
        F.lit("t").alias("topic"), F.lit(None).cast("binary").alias("msg_key"), F.col("value").cast("binary").alias("value"))
    seen = []
    for last in (40, 61):
        frame.where(F.unix_seconds("publish_ts") <= last * 3600).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/in")
        app.run_together(spark, [app.start_abandoned_carts(_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/c", ONCE)])
        found = storage.read_snapshot(spark, f"{scratch}/out")
        seen.append({(r.email, r.product_id, r.at // 3600) for r in found.withColumn("at", F.unix_seconds("added_ts")).collect()})
    ann = "ann@b.example"
    # At first the latest arrival is hour 30, so the day after hour 10 isn't over.
    assert seen == [{(ann, 1, 0), (ann, 2, 1)}, {(ann, 1, 0), (ann, 3, 10)}]


def test_reminders_equal_the_reference(spark, mid_dir):
    assert_same(streams.abandoned_cart_alerts(spark, mid_dir), duck_connection(mid_dir), reminders.ABANDONED_CARTS_SQL)
