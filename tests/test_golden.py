"""A hand-built shop scenario with known answers, and a table of wire messages.

All emails, products and messages below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlens.functions.decode import decode_messages
from cartlens.functions.encode import encode_events
from cartlens.operators import catalog, personal, registration, trending

T0 = 1700000000

# (n, action, product_id, email, seconds after T0), in arrival order.
EVENTS = [
    (1, "add_to_cart", 1, "a@example.com", 0),
    (2, "add_to_cart", 1, "a@example.com", 0),
    (3, "add_to_cart", 2, "a@example.com", 10),
    (4, "add_to_cart", 3, "a@example.com", 20),
    (5, "add_to_cart", 99, "a@example.com", 30),
    (6, "add_to_cart", 1, "A@Example.com", 40),
    (7, "add_to_cart", 2, None, 50),
    (8, "add_to_cart", 99, None, 51),
    (9, "add_to_cart", 99, None, 52),
    (10, "add_to_cart", 99, None, 53),
    (11, "add_to_cart", 2, "b@example.com", 55),
    (12, "purchase", 2, "b@example.com", 58),
    (13, "add_to_cart", 4, "b@example.com", 60),
    (14, "add_to_cart", 3, "b@example.com", 60),
    (15, "add_to_cart", None, None, 70),
    (16, "add_to_cart", 4, "ghost@example.com", 80),
    (17, "add_to_cart", 2, "a@example.com", 5),
]
PRODUCTS = [
    (1, "Wool coat", "Navy", "449.00", "img/1.png"),
    (2, "Rain jacket", None, "129.99", "img/2.png"),
    (3, "Button", "White", "0.50", None),
    (4, "Leather bag", "Tan", "1234.50", "img/4.png"),
    (5, "Scarf", "Grey", "25.00", "img/5.png"),
]
USERS = ["a@example.com", "b@example.com", "c@example.com"]


@pytest.fixture(scope="module")
def shop(spark):
    events = spark.createDataFrame(
        [(n, a, p, e, T0 + t) for n, a, p, e, t in EVENTS],
        "n int, action string, product_id long, email string, epoch_s long",
    ).withColumn("event_ts", F.timestamp_seconds("epoch_s"))
    products = spark.createDataFrame(PRODUCTS, "product_id long, name string, description string, price string, "
                                               "image_url string").withColumn("price", F.col("price").cast("decimal(10,2)"))
    users = spark.createDataFrame([(u, "x" * 60) for u in USERS], "email string, password_hash string")
    return events, products, users


def test_counts_and_trending(shop):
    events, products, _ = shop
    counts = trending.product_counts(events)
    ranked = [(r["product_id"], r["event_count"]) for r in trending.popularity_ranking(counts).orderBy("rank").collect()]
    assert ranked == [(2, 5), (99, 4), (1, 3), (3, 2), (4, 2), (None, 1)]
    top = trending.trending_products(counts, products).collect()
    assert [(r["rank"], r["product_id"]) for r in top] == [(1, 2), (2, 1), (3, 3)]


def test_recent_products(shop):
    events, products, _ = shop
    a = personal.recent_products(events, products, "a@example.com").collect()
    assert [(r["rank"], r["product_id"]) for r in a] == [(1, 1), (3, 3)]
    b = personal.recent_products(events, products, "B@example.com ").collect()
    assert [(r["rank"], r["product_id"]) for r in b] == [(1, 3), (2, 4), (3, 2)]
    assert personal.recent_products(events, products, "c@example.com").count() == 0
    every = {(r["email"], r["rank"], r["product_id"])
             for r in personal.recent_products_all_users(events, products).collect()}
    assert every == {("a@example.com", 1, 1), ("a@example.com", 3, 3), ("b@example.com", 1, 3),
                     ("b@example.com", 2, 4), ("b@example.com", 3, 2), ("ghost@example.com", 1, 4)}


def test_quarantine_and_open_carts(shop):
    events, products, users = shop
    accepted, rejected = registration.split_by_registration(events, users)
    assert [r["n"] for r in rejected.collect()] == [16]
    assert accepted.count() == 16
    open_carts = {(r["email"], r["product_id"]) for r in personal.open_cart_products(events, products).collect()}
    assert open_carts == {("a@example.com", 1), ("a@example.com", 2), ("a@example.com", 3),
                          ("b@example.com", 3), ("b@example.com", 4), ("ghost@example.com", 4)}


def test_price_labels(shop):
    _, products, _ = shop
    labels = {r["product_id"]: r["price_label"] for r in catalog.catalog_page(products).collect()}
    assert labels == {1: "$449.00", 2: "$129.99", 3: "$0.50", 4: "$1234.50", 5: "$25.00"}


# (value, action, product_id, email, epoch_s, is_malformed)
WIRE = [
    ('{"action":"add_to_cart","productId":1,"email":"a@example.com","timestamp":1700000000}',
     "add_to_cart", 1, "a@example.com", 1700000000, False),
    ('{"action":"add_to_cart","productId":2,"email":null,"timestamp":1700000001}',
     "add_to_cart", 2, None, 1700000001, False),
    ('{"timestamp":1700000002}', None, None, None, 1700000002, False),
    ('{"ProductID":1,"email":"a@example.com","timestamp":1700000003}', None, None, "a@example.com", 1700000003, False),
    ('{"productId":3,"extra":true,"timestamp":1700000004}', None, 3, None, 1700000004, False),
    ('{"productId":"3","email":"a@example.com","timestamp":1700000005}', None, None, "a@example.com", 1700000005,
     True),
    ('{"productId":3.5,"timestamp":1700000006}', None, None, None, 1700000006, True),
    ('{"productId":3,"email":42,"timestamp":1700000007}', None, 3, "42", 1700000007, False),
    ('{"productId":3,"timestamp":2147483648}', None, 3, None, 2147483648, False),
    ('{"productId":3,"timestamp":1700000000000}', None, 3, None, None, True),
    ('{"productId":3,', None, None, None, None, True),
    ('[{"productId":3}]', None, None, None, None, True),
    ("not json", None, None, None, None, True),
    ("", None, None, None, None, True),
    (None, None, None, None, None, True),
    ('{"productId":2147483648,"timestamp":1}', None, None, None, 1, True),
    ('{"productId":-1,"timestamp":-1}', None, -1, None, None, True),
]


def test_wire_messages(spark):
    df = spark.createDataFrame([(i, w[0]) for i, w in enumerate(WIRE)], "i int, value string")
    got = {r["i"]: (r["action"], r["product_id"], r["email"], r["epoch_s"], r["is_malformed"])
           for r in decode_messages(df).collect()}
    for i, (_, *want) in enumerate(WIRE):
        assert got[i] == tuple(want), WIRE[i][0]


def test_encode_then_decode(shop, spark):
    events, _, _ = shop
    log = events.select("event_ts", "product_id", "email")
    back = decode_messages(encode_events(log), keep=[]).select("event_ts", "product_id", "email", "is_malformed")
    rows = sorted((r["event_ts"], r["product_id"] or -1, r["email"] or "", r["is_malformed"]) for r in back.collect())
    want = sorted((r["event_ts"], r["product_id"] or -1, r["email"] or "", False) for r in log.collect())
    assert rows == want
    first = encode_events(log.limit(1)).first()["value"]
    assert first.startswith('{"action":"add_to_cart","productId":') and " " not in first.replace("add_to_cart", "")
    assert isinstance(log.first()["event_ts"], dt.datetime)


def test_sessions_with_equal_times_and_exact_gaps(spark):
    from cartlens.operators.sessions import activity_sessions

    # Made-up rows for one shopper: a lone event, three at the same second,
    # one exactly 1800 s later (same session), one 1801 s after that (new).
    t = [0, 5000, 5000, 5000, 6800, 8601]
    rows = [(T0 + s, p, "Shopper@Example.com " if i % 2 else "shopper@example.com")
            for i, (s, p) in enumerate(zip(t, [1, 2, 3, 2, None, 4]))]
    log = spark.createDataFrame(rows, "s long, product_id long, email string").select(
        F.timestamp_seconds("s").alias("event_ts"), "product_id", "email")
    for slice_seconds in (86400, 3600, 60):
        got = sorted((r["session_start"], r["session_end"], r["events"], r["distinct_products"])
                     for r in activity_sessions(log, slice_seconds=slice_seconds).collect())
        stamps = [dt.datetime.fromtimestamp(T0 + s, dt.timezone.utc).replace(tzinfo=None) for s in (0, 5000, 6800, 8601)]
        assert got == [(stamps[0], stamps[0], 1, 1), (stamps[1], stamps[2], 4, 2), (stamps[3], stamps[3], 1, 1)]
