"""Write jobs: results equal reference SQL, and reruns change nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cartlens.functions.decode import decode_messages
from cartlens.functions.encode import encode_events
from cartlens.operators import catalog, personal, trending
from cartlens.plans import maintenance
from cartlens.sources import event_log, storage, tables
from tests.compare import assert_same, duck_connection, normalise, spark_rows


def test_backfill_and_rerun(spark, small_dir):
    con = duck_connection(small_dir)
    assert_same(maintenance.backfill_tracking_log(spark, small_dir), con, maintenance.BACKFILL_TRACKING_LOG_SQL)
    root = tempfile.mkdtemp(prefix="cartlens-backfill-")
    log_dir = f"{root}/log"
    maintenance.seed_event_log(tables.tracking_log(spark, small_dir), log_dir)
    for _ in range(2):
        maintenance.backfill_event_log(tables.tracking_messages(spark, small_dir),
                                       tables.users(spark, small_dir), log_dir)
    assert_same(event_log.read_accepted(spark, log_dir), con, maintenance.BACKFILL_TRACKING_LOG_SQL)


def test_archive_by_day_replaces_only_present_dates(spark, small_dir):
    con = duck_connection(small_dir)
    assert_same(maintenance.log_archive_by_day(spark, small_dir), con, maintenance.LOG_ARCHIVE_BY_DAY_SQL)
    root = tempfile.mkdtemp(prefix="cartlens-archive-")
    log = tables.tracking_log(spark, small_dir)
    maintenance.archive_by_day(log, root)
    first_day = log.where(F.col("event_ts").isNotNull()).agg(F.min("event_ts")).first()[0]
    one_day = log.where(F.to_date(F.col("event_ts")) == F.to_date(F.lit(first_day)))
    maintenance.archive_by_day(one_day, root)
    back = spark.read.parquet(root).drop("event_date")
    assert normalise(spark_rows(back)) == normalise(spark_rows(log))


def test_publish_round_trip(spark, small_dir, odd_dir):
    con = duck_connection(small_dir)
    assert_same(maintenance.publish_tracking_events(spark, small_dir), con, maintenance.PUBLISH_TRACKING_EVENTS_SQL)
    for folder in (small_dir, odd_dir):
        log = tables.tracking_log(spark, folder)
        encoded = encode_events(log)
        decoded = decode_messages(encoded, keep=[])
        assert decoded.where("is_malformed").count() == 0
        back = decoded.select("event_ts", "product_id", "email")
        assert normalise(spark_rows(back)) == normalise(spark_rows(log))


def test_catalog_load_and_merge(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        con = duck_connection(folder)
        assert_same(maintenance.load_catalog(spark, folder), con, catalog.LOAD_CATALOG_SQL)
        assert_same(maintenance.catalog_merge(spark, folder), con, catalog.CATALOG_MERGE_SQL)


def test_merge_rerun_changes_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="cartlens-merge-")
    storage.write_snapshot(tables.products(spark, odd_dir), f"{root}/catalog")
    feed = tables.product_feed(spark, odd_dir)
    once = maintenance.merge_feed_into_catalog(spark, feed, f"{root}/catalog", f"{root}/q")
    once_rows = normalise(spark_rows(once))
    twice = maintenance.merge_feed_into_catalog(spark, feed, f"{root}/catalog", f"{root}/q")
    assert normalise(spark_rows(twice)) == once_rows


def test_serving_tables(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        con = duck_connection(folder)
        assert_same(maintenance.recent_products_all_users(spark, folder), con,
                    personal.RECENT_PRODUCTS_ALL_USERS_SQL)
        assert_same(maintenance.counts_from_log(spark, folder), con, trending.COUNTS_FROM_LOG_SQL)


def test_serving_lookup_equals_one_shopper_query_and_pushes_the_filter(spark, small_dir):
    from cartlens.plans import reports

    root = tempfile.mkdtemp(prefix="cartlens-serving-")
    log, products = tables.tracking_log(spark, small_dir), tables.products(spark, small_dir)
    maintenance.write_recent_products_serving(personal.recent_products_all_users(log, products), root, 4)
    busiest = reports.most_active_shopper(spark, small_dir)
    for email in (busiest, busiest.upper() + "  ", "nobody@example.invalid"):
        got = maintenance.lookup_recent_products(spark, root, email)
        want = personal.recent_products(log, products, email)
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    jvm = spark.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = maintenance.lookup_recent_products(spark, root, busiest)._jdf.queryExecution().explainString(mode)
    assert f"EqualTo(email,{busiest})" in plan
