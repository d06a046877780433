"""Tables replaced whole or by date keep readers from half-written rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cartlens.sources import storage


def _rows(spark, n, offset=0):
    return spark.range(offset, offset + n).select(F.col("id").alias("product_id"), (F.col("id") * 2).alias("n"))


def test_snapshots_keep_versions_and_readers_take_the_newest_committed(spark):
    root = tempfile.mkdtemp(prefix="cartlens-snap-")
    assert storage.read_snapshot(spark, root) is None
    assert storage.write_snapshot(_rows(spark, 3), root) == 0
    assert storage.write_snapshot(_rows(spark, 5), root) == 1
    assert storage.read_snapshot(spark, root).count() == 5
    # A version whose write never ended has no marker: readers and writers pass it over.
    os.makedirs(f"{root}/version=2")
    assert storage.latest_version(spark, root) == 1 and storage.read_snapshot(spark, root).count() == 5
    assert storage.write_snapshot(_rows(spark, 7), root) == 3
    storage.prune_snapshots(spark, root, [0, 1, 3], keep=1)
    assert storage.versions(spark, root) == [2, 3]  # only what the writer made itself goes
    assert storage.read_snapshot(spark, root).count() == 7


def test_write_by_date_replaces_only_present_dates(spark):
    root = tempfile.mkdtemp(prefix="cartlens-dates-")
    df = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 2), (None, 3)], "d string, v long").select(
        F.to_date("d").alias("d"), "v")
    storage.write_by_date(df, root, "d")
    storage.write_by_date(spark.createDataFrame([("2026-01-02", 9)], "d string, v long").select(
        F.to_date("d").alias("d"), "v"), root, "d")
    got = sorted((str(r["d"]), r["v"]) for r in spark.read.parquet(root).collect())
    assert got == [("2026-01-01", 1), ("2026-01-02", 9), ("None", 3)]
