"""Approximate reports stay within their error bounds; sessions and affinities are exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartlens.operators import affinity, sessions, sketches
from cartlens.operators.recommend import interactions, recommend, train
from cartlens.plans import maintenance, reports
from cartlens.sources import tables
from tests.compare import assert_same, duck_connection


def _exact(con, sql):
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


def test_distinct_users_per_product(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        got = {r[0]: r[1] for r in reports.approx_distinct_users_per_product(spark, folder).collect()}
        want = _exact(duck_connection(folder), sketches.EXACT_DISTINCT_USERS_PER_PRODUCT_SQL)
        assert set(got) == set(want)
        ok = sum(1 for p, n in want.items() if (n == 0 and got[p] == 0) or (n > 0 and abs(got[p] - n) <= 0.05 * n))
        assert ok >= 0.99 * len(want)
        assert all(got[p] == 0 for p, n in want.items() if n == 0)


def test_daily_active_users(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        got = {r[0]: r[1] for r in reports.approx_daily_active_users(spark, folder).collect()}
        want = _exact(duck_connection(folder), sketches.EXACT_DAILY_ACTIVE_USERS_SQL)
        assert set(got) == set(want)
        ok = sum(1 for d, n in want.items() if abs(got[d] - n) <= 0.02 * n)
        assert ok >= 0.99 * len(want)


def test_rolling_active_users(spark, tmp_path, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        seen = {}
        for day, email in duck_connection(folder).execute("""
                SELECT DISTINCT CAST(timezone('UTC', event_ts) AS DATE), lower(rtrim(email)) FROM tracking_log
                WHERE event_ts IS NOT NULL""").fetchall():
            seen.setdefault(day, set()).update({email} - {None})
        got = {r.event_date: (r.users_7d, r.users_28d) for r in maintenance.rolling_active_users(spark, folder).collect()}
        assert set(got) == set(seen)
        for day, estimates in got.items():
            for length, estimate in zip((7, 28), estimates):
                exact = len(set().union(*(seen.get(day - dt.timedelta(n), set()) for n in range(length))))
                assert abs(estimate - exact) <= 0.05 * exact


def test_a_new_day_is_added_without_the_old_events(spark, tmp_path, mid_dir):
    log = tables.tracking_log(spark, mid_dir)
    last = log.agg(F.date_trunc("day", F.max("event_ts"))).first()[0]
    for days in (log.where(F.col("event_ts") < last), log.where(F.col("event_ts") >= last)):
        maintenance.add_shopper_days(days, f"{tmp_path}/days")
    in_steps = sketches.rolling_active_users(spark.read.parquet(f"{tmp_path}/days")).collect()
    assert sorted(in_steps) == sorted(maintenance.rolling_active_users(spark, mid_dir).collect())


def test_heavy_products(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        exact = _exact(duck_connection(folder), sketches.EXACT_PRODUCT_COUNTS_SQL)
        n = sum(exact.values())
        got = {r[0]: r[1] for r in reports.approx_heavy_products(spark, folder).collect()}
        assert all(p in got for p, c in exact.items() if c >= 0.01 * n)
        assert not any(exact[p] < 0.005 * n for p in got)
        assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_heavy_products_with_a_small_sketch(spark, mid_dir):
    log = tables.tracking_log(spark, mid_dir)
    exact = _exact(duck_connection(mid_dir), sketches.EXACT_PRODUCT_COUNTS_SQL)
    n = sum(exact.values())
    got = {r[0]: r[1] for r in sketches.approx_heavy_products(log.repartition(4), share=0.05, tracked=400).collect()}
    assert {p for p, c in exact.items() if c >= 0.05 * n} <= set(got)
    assert all(exact[p] >= 0.025 * n and abs(got[p] - exact[p]) <= n / 51 for p in got)


def test_heavy_products_run_in_one_scan_without_python(spark, mid_dir):
    plan = reports.approx_heavy_products(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Pandas" not in plan


def test_sessions(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same(reports.cart_activity_sessions(spark, folder), duck_connection(folder),
                    sessions.CART_ACTIVITY_SESSIONS_SQL)
    # Hourly slices: many sessions cross slice boundaries and must be stitched.
    log = tables.tracking_log(spark, mid_dir)
    assert_same(sessions.activity_sessions(log, slice_seconds=3600), duck_connection(mid_dir),
                sessions.CART_ACTIVITY_SESSIONS_SQL)


def test_sessions_are_found_in_tasks_of_bounded_size(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(sessions, "TASK_ROWS", 2000, raising=False)
    log = tables.tracking_log(spark, mid_dir)
    got = sessions.activity_sessions(log)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert f"{1 + log.count() // 2000}), REPARTITION_BY_NUM" in plan
    assert_same(got, duck_connection(mid_dir), sessions.CART_ACTIVITY_SESSIONS_SQL)


def test_co_touched_products(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        con = duck_connection(folder)
        assert_same(reports.co_touched_products(spark, folder), con, affinity.CO_TOUCHED_PRODUCTS_SQL)
        few_heavy = affinity.co_touched_products(tables.tracking_log(spark, folder), heavy_users=4,
                                                 light_limit=2, block_size=64)
        assert_same(few_heavy, con, affinity.CO_TOUCHED_PRODUCTS_SQL)


def test_co_touched_products_are_dealt_into_few_blocks(spark):
    rows = [(f"{u}@shop.example", p) for u in range(2) for p in range(3000)]
    rows += [(f"{u}@shop.example", p) for u in range(2, 300) for p in (7, 9)]
    got = affinity.co_touched_products(spark.createDataFrame(rows, "email string, product_id long"), block_size=1)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert f"{affinity.BLOCKS ** 2}), REPARTITION_BY_NUM" in plan
    got = {(r.product_id, r.rank): (r.other_product_id, r.shared_users) for r in got.collect()}
    assert len(got) == 9000
    assert got[7, 1] == (9, 300) and got[9, 1] == (7, 300)
    assert [got[2999, r] for r in (1, 2, 3)] == [(0, 2), (1, 2), (2, 2)]


def test_recommendations_beat_chance_on_held_out_products(spark, mid_dir):
    log = tables.tracking_log(spark, mid_dir)
    products = tables.products(spark, mid_dir)
    touches = interactions(log, products)
    # Hold out each shopper's most touched product (shoppers with at least 4 products).
    from pyspark.sql import Window
    w = Window.partitionBy("email").orderBy(F.col("touches").desc(), F.col("product_id"))
    ranked = touches.withColumn("pos", F.row_number().over(w)).withColumn("n", F.count("*").over(
        Window.partitionBy("email")))
    held = ranked.where((F.col("pos") == 1) & (F.col("n") >= 4)).select("email", "product_id")
    train_set = ranked.join(held, ["email", "product_id"], "left_anti").select("email", "product_id", "touches")
    model, users, items, indexed = train(train_set, max_iter=8)
    recs = recommend(model, users, items, indexed, k=10)
    hits = recs.join(held, ["email", "product_id"]).count()
    shoppers = held.count()
    catalogue = touches.select("product_id").distinct().count()
    assert shoppers > 0
    assert hits / shoppers > 3 * 10 / catalogue
    touched = recs.join(train_set, ["email", "product_id"]).count()
    assert touched == 0
    assert recs.groupBy("email").agg(F.max("rank").alias("m")).where("m > 10").count() == 0


def test_lag_quantiles_within_rank_bounds(spark, mid_dir, odd_dir):
    import math
    from collections import defaultdict

    from cartlens.operators import topic_reports

    def exact(sorted_lags, q):
        n = len(sorted_lags)
        need = max(1, math.ceil(q * n - 1e-9))
        return sorted_lags[min(need, n) - 1]

    for folder in (mid_dir, odd_dir):
        lags = defaultdict(list)
        for day, lag in duck_connection(folder).execute(topic_reports.RECORD_LAGS_SQL).fetchall():
            lags[day].append(float(lag))
        got = {r["publish_day"]: r for r in reports.event_lag_quantiles(spark, folder).collect()}
        assert set(got) == set(lags)
        for day, values in lags.items():
            values.sort()
            for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
                lo, hi = exact(values, max(q - 0.01, 0.0)), exact(values, min(q + 0.01, 1.0))
                assert lo - 1e-6 <= got[day][col] <= hi + 1e-6, (day, q)


def test_recommendations_equal_brute_force_scoring(spark, small_dir):
    import numpy as np

    touches = interactions(tables.tracking_log(spark, small_dir), tables.products(spark, small_dir))
    model, users, items, indexed = train(touches, max_iter=5)
    got = {(r["email"], r["rank"]): r["product_id"]
           for r in recommend(model, users, items, indexed, k=4, block_size=16).collect()}
    uf = {r["id"]: np.array(r["features"], np.float32) for r in model.userFactors.collect()}
    itf = {r["id"]: np.array(r["features"], np.float32) for r in model.itemFactors.collect()}
    seen = {(r["uid"], r["iid"]) for r in indexed.select("uid", "iid").collect()}
    email = {r["uid"]: r["email"] for r in users.collect()}
    product = {r["iid"]: r["product_id"] for r in items.collect()}
    want = {}
    for u, vec in uf.items():
        scored = sorted(((-float(vec @ f), i) for i, f in itf.items() if (u, i) not in seen))
        for rank, (_, i) in enumerate(scored[:4], start=1):
            want[(email[u], rank)] = product[i]
    assert got == want


def test_a_shopper_with_few_untouched_products_gets_each_once(spark):
    from types import SimpleNamespace

    model = SimpleNamespace(userFactors=spark.createDataFrame([(0, [1.0])], "id int, features array<float>"),
                            itemFactors=spark.createDataFrame([(i, [float(i)]) for i in range(300)],
                                                              "id int, features array<float>"))
    users = spark.createDataFrame([("a@shop.example", 0)], "email string, uid int")
    items = spark.range(300).selectExpr("id AS product_id", "int(id) AS iid")
    touched = spark.range(300).where("id NOT IN (5, 9)").selectExpr("0 AS uid", "int(id) AS iid")
    got = recommend(model, users, items, touched, k=5).orderBy("rank").collect()
    assert [(r["rank"], r["product_id"], r["score"]) for r in got] == [(1, 9, 9.0), (2, 5, 5.0)]
