"""Made-up message bodies and feed lines that look almost valid."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlens.functions.decode import decode_messages
from cartlens.functions.encode import encode_events
from cartlens.functions.feed import parsed_id, rounded_price
from cartlens.operators.topic_reports import json_key_report, with_malformed_reason
from cartlens.plans import reports

GOOD = '{"action":"add_to_cart","productId":3,"email":null,"timestamp":1790000000}'
BODIES = [
    (GOOD, False, None),
    (GOOD + " trailing", True, "not_object"),
    (GOOD + "}", True, "not_object"),
    (GOOD.replace('"', "'"), True, "not_object"),
    (GOOD.replace("add_to", "add\tto"), True, "not_object"),
    (GOOD.replace("1790000000", "99999999999999999999"), True, "time_out_of_range"),
    (GOOD.replace(":3", ':"3"'), True, "bad_type"),
    ("[1]", True, "not_object"),
    ('{"productId":3},"x"] junk', True, "not_object"),
]


@pytest.fixture(scope="module")
def bodies(spark):
    rows = [(0, i, body.encode()) for i, (body, _, _) in enumerate(BODIES)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset long, value binary")


def test_only_whole_json_objects_decode(bodies):
    got = {r.msg_offset: (r.is_malformed, r.product_id) for r in decode_messages(bodies).collect()}
    assert [got[i][0] for i in range(len(BODIES))] == [malformed for _, malformed, _ in BODIES]
    assert got[0] == (False, 3) and got[1] == (True, None)


def test_reasons_and_keys_need_valid_json(bodies):
    got = {r.msg_offset: r.reason for r in with_malformed_reason(bodies).collect()}
    assert [got[i] for i in range(len(BODIES))] == [reason for _, _, reason in BODIES]
    assert {r.json_key: r.records for r in json_key_report(bodies).collect()} == {
        "action": 3, "productId": 3, "email": 3, "timestamp": 3}


def test_numbers_keep_their_spelling(spark):
    rows = [('{"email":1.50,"action":-2.0}', "1.50", "-2.0"), ('{"email":1e3,"note":"\\"email\\":1000.0"}', "1e3", None),
            ('{"email":"1.50","note":{"email":7.0}}', "1.50", None), ('{"email":42,"action":true}', "42", "true")]
    got = decode_messages(spark.createDataFrame([r[:1] for r in rows], "value string")).collect()
    assert [(r.email, r.action) for r in got] == [r[1:] for r in rows]


@pytest.mark.parametrize("job", ["decode_messages", "malformed_message_summary", "trending_products", "late_event_report"])
def test_each_message_is_parsed_once(spark, small_dir, job):
    plan = getattr(reports, job)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2  # the fields, and whether the body is whole


def test_feed_ids_and_prices(spark):
    rows = [("12", "0.004999999999999999999"), ("12\n", "-1.005"), ("'12'", "7.5"), ("1x", "7.5\n")]
    got = spark.createDataFrame(rows, "id string, price string").select(
        parsed_id(F.col("id")), rounded_price(F.col("price"))).collect()
    assert [tuple(r) for r in got] == [(12, Decimal("0.00")), (None, Decimal("-1.01")), (12, Decimal("7.50")), (None, None)]


def test_each_row_keeps_its_action(spark):
    log = spark.sql("SELECT timestamp_seconds(5) event_ts, 1L product_id, 'a@b.example' email, 'purchase' act")
    assert decode_messages(encode_events(log, F.col("act"))).first().action == "purchase"
