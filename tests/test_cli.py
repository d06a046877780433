import os
import tempfile

from cartlens.__main__ import jobs, main


def test_every_plan_job_is_listed():
    names = jobs()
    for name in ("trending_products", "catalog_merge", "tracking_stream_app", "co_touched_products"):
        assert name in names


def test_run_writes_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cartlens-cli-"), "trending")
    assert main(["trending_products", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
