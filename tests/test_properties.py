"""Properties: decoding inverts encoding; the quarantine split partitions its input."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.functions.decode import decode_messages
from cartlens.functions.encode import encode_events
from cartlens.operators import registration, trending
from cartlens.plans import reports
from cartlens.sources import tables

# Generated log rows: emails with quotes, backslashes, blanks and non-ASCII letters.
emails = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab.@ "\\éß\u00e5Z9\t')), max_size=12))
product_ids = st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1))
seconds = st.one_of(st.none(), st.integers(min_value=0, max_value=253402300799))
rows = st.lists(st.tuples(seconds, product_ids, emails), min_size=1, max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_decode_inverts_encode(spark, data):
    log = spark.createDataFrame(data, "s long, product_id long, email string").select(
        F.timestamp_seconds("s").alias("event_ts"), "product_id", "email")
    back = decode_messages(encode_events(log), keep=[])
    assert back.where("is_malformed").count() == 0
    got = sorted((r["event_ts"] or dt.datetime.min, r["product_id"] or 0, r["email"] or "", r["product_id"] is None,
                  r["email"] is None) for r in back.collect())
    want = sorted((r["event_ts"] or dt.datetime.min, r["product_id"] or 0, r["email"] or "", r["product_id"] is None,
                   r["email"] is None) for r in log.collect())
    assert got == want


def test_counts_sum_to_records_and_split_partitions(spark, odd_dir):
    records = reports.decoded_records(spark, odd_dir)
    total = records.count()
    assert trending.product_counts(records).agg(F.sum("event_count")).first()[0] == total
    accepted, rejected = registration.split_by_registration(records, tables.users(spark, odd_dir))
    keys = ["topic_partition", "msg_offset"]
    assert accepted.count() + rejected.count() == total
    assert accepted.select(*keys).intersect(rejected.select(*keys)).count() == 0


def test_all_shoppers_view_restricted_to_one_equals_single_shopper(spark, odd_dir):
    from cartlens.operators import personal

    log = tables.tracking_log(spark, odd_dir)
    products = tables.products(spark, odd_dir)
    every = personal.recent_products_all_users(log, products)
    shoppers = [r["email"] for r in every.select("email").distinct().orderBy("email").limit(5).collect()]
    busiest = reports.most_active_shopper(spark, odd_dir)
    for email in shoppers + [busiest]:
        one = personal.recent_products(log, products, email)
        want = sorted(tuple(r) for r in every.where(F.col("email") == email).drop("email").collect())
        assert sorted(tuple(r) for r in one.collect()) == want
