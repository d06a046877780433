"""Physical plans: pruned scans, partial top-k, no Python in the hot path."""

from __future__ import annotations

import pytest

from cartlens.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", [
    "trending_products", "daily_trending", "open_cart_products", "login_lookup", "user_activity_summary",
    "product_activity_summary", "log_constraint_report", "catalog_constraint_report", "malformed_message_summary",
    "cart_activity_sessions", "approx_daily_active_users", "unknown_product_report",
])
def test_no_python_in_plan(spark, small_dir, name):
    text = formatted(getattr(reports, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_trending_plans_partial_top_k(spark, small_dir):
    text = formatted(reports.trending_products(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text


def test_per_group_top_k_limits_before_shuffle(spark, small_dir):
    from cartlens.operators import personal
    from cartlens.sources import tables
    df = personal.recent_products_all_users(tables.tracking_log(spark, small_dir), tables.products(spark, small_dir))
    assert "WindowGroupLimit" in formatted(df)


def test_scans_read_only_needed_columns(spark, small_dir):
    text = formatted(reports.counts_from_log(spark, small_dir))
    assert "ReadSchema: struct<product_id:bigint>" in text
    text = formatted(reports.unknown_product_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(product_id)]" in text
    text = formatted(reports.trending_products(spark, small_dir))
    assert "ReadSchema: struct<topic_partition:int,msg_offset:bigint,value:binary>" in text
