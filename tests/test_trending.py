from cartlens.functions.decode import DECODE_MESSAGES_SQL
from cartlens.operators import trending
from cartlens.plans import reports
from tests.compare import assert_same, duck_connection


def test_decode_matches_reference(spark, mid_dir):
    assert_same(reports.decode_messages(spark, mid_dir), duck_connection(mid_dir), DECODE_MESSAGES_SQL)


def test_decode_odd_tables(spark, odd_dir):
    assert_same(reports.decode_messages(spark, odd_dir), duck_connection(odd_dir), DECODE_MESSAGES_SQL)


def test_trending_products(spark, mid_dir):
    df = reports.trending_products(spark, mid_dir)
    assert_same(df, duck_connection(mid_dir), trending.TRENDING_PRODUCTS_SQL)
    ranks = [r["rank"] for r in df.collect()]
    assert ranks == [1, 2, 3]


def test_product_count_ranking(spark, mid_dir):
    assert_same(reports.product_count_ranking(spark, mid_dir), duck_connection(mid_dir),
                trending.PRODUCT_COUNT_RANKING_SQL)


def test_counts_and_daily_trending(spark, small_dir):
    con = duck_connection(small_dir)
    assert_same(reports.counts_from_log(spark, small_dir), con, trending.COUNTS_FROM_LOG_SQL)
    assert_same(reports.daily_trending(spark, small_dir), con, trending.DAILY_TRENDING_SQL)


def test_trending_by_decay(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same(reports.trending_by_decay(spark, folder), duck_connection(folder), trending.TRENDING_BY_DECAY_SQL)


def test_a_week_old_record_counts_half(spark):
    records = spark.sql("""
        SELECT * FROM VALUES (1, timestamp'2024-01-08 00:00:00Z'), (1, timestamp'2024-01-01 00:00:00Z'),
        (2, timestamp'2024-01-08 00:00:00Z'), (null, timestamp'2024-01-08 00:00:00Z') AS t(product_id, publish_ts)""")
    products = spark.sql("""
        SELECT id AS product_id, 'x' AS name, 'x' AS description, 1.00BD AS price, 'x' AS image_url FROM range(5)""")
    got = trending.trending_by_decay(records, products, 1_704_672_000_000_000).collect()
    assert [(r["rank"], r["product_id"], r["decayed_count"]) for r in got] == [(1, 1, 1.5), (2, 2, 1.0)]
