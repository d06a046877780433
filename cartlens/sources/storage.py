"""Parquet tables that are replaced whole, on any Hadoop-compatible file system.

Each version of such a table is a new folder ``version=<n>``, and readers take
the newest one that Spark has marked as complete, so they never see a missing or
half-written table. The archive by date replaces only the dates in its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def _marked(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this package wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in child_names(spark, table_dir):
        if name.startswith("version="):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The newest complete version of a table, if any."""
    return next((v for v in reversed(versions(spark, table_dir)) if _marked(spark, f"{table_dir}/version={v}")), None)


def write_snapshot(df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as the table's next version and return its number; what a failed write left is passed over."""
    version = max(versions(df.sparkSession, table_dir), default=-1) + 1
    df.write.parquet(f"{table_dir}/version={version}")
    return version


def read_snapshot(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest complete version of a table, or None."""
    v = latest_version(spark, table_dir)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table_dir}/version={v}")


def prune_snapshots(spark: SparkSession, table_dir: str, written: list[int], keep: int = 2) -> None:
    """Drop versions this writer made in this run, keeping the newest ``keep``; ``written`` loses them too."""
    while len(written) > keep:
        delete(spark, f"{table_dir}/version={written.pop(0)}")


def write_by_date(df: DataFrame, table_dir: str, date_col: str) -> None:
    """Write ``df`` partitioned by ``date_col``, replacing only the dates present.

    Rows with a null date go to the folder Spark reserves for null partition
    values.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col)
       .parquet(table_dir))
