"""Catalog feed rules on hand-made lines, checked against the reference SQL."""

from __future__ import annotations

import duckdb
import pandas as pd

from cartlens.operators import catalog, quality
from tests.compare import normalise, spark_rows

# Made-up feed lines covering each rule and its edges.
FEED = [
    (1, "101", "Wool coat", "Navy", "449.00", "img/1.png"),
    (2, "'102'", "Rain jacket", None, "129.99", None),
    (3, "  103  ", "Button", "White", " 0.50 ", "img/3.png"),
    (4, "abc", "Scarf", "Grey", "25.00", "img/4.png"),
    (5, "", "Hat", None, "10", None),
    (6, None, "Belt", None, "15.00", None),
    (7, "104", None, None, "5.00", None),
    (8, "105", "N" * 31, None, "5.00", None),
    (9, "106", "Sock", "d" * 5001, "5.00", None),
    (10, "107", "Shoe", None, "5.00", "u" * 256),
    (11, "108", "Glove", None, None, None),
    (12, "109", "Glove", None, "   ", None),
    (13, "110", "Glove", None, "$12.00", None),
    (14, "111", "Glove", None, "1,234.56", None),
    (15, "112", "Glove", None, "n/a", None),
    (16, "113", "Glove", None, "123456789.00", None),
    (17, "114", "Glove", None, "99999999.995", None),
    (18, "115", "Glove", None, "99999999.994", None),
    (19, "116", "Glove", None, "-3.505", None),
    (20, "117", "Glove", None, "12.345", None),
    (21, "101", "Wool coat v2", "Navy", "459.00", "img/1b.png"),
    (22, "'118", "Lamp", None, "5.00", None),
    (23, "0119", "Lamp", None, "5.00", None),
    (24, "119", "Lamp two", None, "6.00", None),
    (25, "1234567890123456789", "Lamp", None, "5.00", None),
    (26, "''", "Lamp", None, "5.00", None),
    (27, "120", "Ünïcödé näme", None, "1.00", None),
]
PRODUCTS = [(101, "Wool coat", "Navy", "449.00", "img/1.png"), (200, "Mug", None, "3.00", None)]


def _frames(spark):
    feed = spark.createDataFrame(FEED, "feed_line long, product_id string, name string, description string, "
                                       "price string, image_url string")
    products = spark.createDataFrame(PRODUCTS, "product_id long, name string, description string, "
                                               "price string, image_url string")
    products = products.withColumn("price", products["price"].cast("decimal(10,2)"))
    return feed, products


def _duck():
    con = duckdb.connect()
    feed = pd.DataFrame(FEED, columns=["feed_line", "product_id", "name", "description", "price", "image_url"])
    products = pd.DataFrame(PRODUCTS, columns=["product_id", "name", "description", "price", "image_url"])
    con.register("feed_df", feed)
    con.register("products_df", products)
    con.execute("CREATE VIEW product_feed AS SELECT CAST(feed_line AS BIGINT) AS feed_line, product_id, name, "
                "description, price, image_url FROM feed_df")
    con.execute("CREATE VIEW products AS SELECT CAST(product_id AS BIGINT) AS product_id, name, description, "
                "CAST(price AS DECIMAL(10,2)) AS price, image_url FROM products_df")
    return con


def _same(df, con, sql):
    assert normalise(spark_rows(df)) == normalise(con.execute(sql).fetchall())


def test_constraint_report(spark):
    feed, _ = _frames(spark)
    _same(quality.catalog_constraint_report(feed), _duck(), quality.CATALOG_CONSTRAINT_REPORT_SQL)
    counts = {r["rule"]: r["violations"] for r in quality.catalog_constraint_report(feed).collect()}
    assert counts["price_out_of_range"] == 2
    assert counts["product_id_duplicate"] == 4


def test_load_and_merge(spark):
    feed, products = _frames(spark)
    con = _duck()
    accepted, rejected = catalog.load_catalog(feed, products)
    _same(accepted, con, catalog.LOAD_CATALOG_SQL)
    assert accepted.count() + rejected.count() == len(FEED)
    reasons = {r["feed_line"]: r["reason"] for r in rejected.collect()}
    assert reasons[1] == "product_id_exists"
    assert reasons[24] == "product_id_repeated"
    assert reasons[16] == "price_out_of_range"
    merged, _ = catalog.merge_catalog(feed, products)
    _same(merged, con, catalog.CATALOG_MERGE_SQL)
    prices = {r["product_id"]: str(r["price"]) for r in merged.collect()}
    assert prices[115] == "99999999.99"
    assert prices[116] == "-3.51"
    assert prices[101] == "459.00"
