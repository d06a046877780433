"""Reading the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a tables
folder. Reads are lazy; Catalyst prunes columns and pushes filters into the
scan, so a report that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.schemas import TOPIC_RECORD_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tracking_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic records: topic_partition, msg_offset, publish_ts, topic, msg_key, value.

    Archived records are read with the fixed record schema, never the one a
    file happens to carry.
    """
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table_path(tables_dir, "tracking_messages"))


def tracking_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event log: event_ts, product_id, email."""
    return read_table(spark, tables_dir, "tracking_log")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog: product_id, name, description, price, image_url."""
    return read_table(spark, tables_dir, "products")


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered shoppers: email, password_hash."""
    return read_table(spark, tables_dir, "users")


def product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalog feed lines, all fields text."""
    return read_table(spark, tables_dir, "product_feed")
