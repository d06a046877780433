"""JDBC connectors: parallel table scans and exactly-once table writers.

Scans split a numeric key range into ``num_partitions`` parallel queries.
Writers stage rows through Spark's JDBC writer and make them visible in one
database transaction, using a connection opened on the driver (classic
PySpark sessions only).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.registration import split_by_registration
from cartlens.streaming.sinks import stream_id


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a whole table; with a partition column, in parallel key ranges."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """The smallest and largest key, read with one aggregate query in the database."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).first()
    return int(bounds["lo"] or 0), int(bounds["hi"] or 0)


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[tuple[str, list]]) -> None:
    """Run statements in one transaction on a driver-side connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        for sql, params in statements:
            stmt = conn.prepareStatement(sql)
            try:
                for i, p in enumerate(params, start=1):
                    stmt.setObject(i, p)
                stmt.executeUpdate()
            finally:
                stmt.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def append_statements(table: str, staging: str, stream: str, batch_id: int) -> list[tuple[str, list]]:
    """Statements that put a staged micro-batch in place of what an earlier attempt of it left.

    Batch numbers begin at 0 again under a new checkpoint, so a batch is known
    by its stream's id and its number.
    """
    return [
        (f"DELETE FROM {table} WHERE stream_id = ? AND batch_id = ?", [stream, batch_id]),
        (f"INSERT INTO {table} (event_ts, product_id, email, stream_id, batch_id) "
         f"SELECT event_ts, product_id, email, stream_id, batch_id FROM {staging}", []),
    ]


def accepted_rows(batch: DataFrame, users: DataFrame, stream: str, batch_id: int) -> DataFrame:
    """Log rows of the records whose email is empty or registered, marked with their stream and batch."""
    accepted, _ = split_by_registration(batch, users)
    return accepted.select("event_ts", "product_id", "email", F.lit(stream).alias("stream_id"),
                           F.lit(batch_id).cast("long").alias("batch_id"))


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a table's rows whole; readers see the old rows or the new ones, never a mix."""
    staging = f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    _execute(df.sparkSession, url, properties, [
        (f"DELETE FROM {table}", []),
        (f"INSERT INTO {table} SELECT * FROM {staging}", []),
    ])


class JdbcLogSink:
    """``foreachBatch`` writer appending accepted events to a database event log, each micro-batch once.

    ``users`` returns the users table, read for every micro-batch, and
    ``checkpoint`` is the stream's checkpoint folder, which holds its id. The
    table has the columns event_ts, product_id, email, stream_id and batch_id.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str], users: Callable[[], DataFrame], checkpoint: str):
        self.url, self.table, self.properties = url, table, properties
        self.users, self.checkpoint = users, checkpoint

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = stream_id(spark, self.checkpoint)
        staging = f"{self.table}_staging_{stream.replace('-', '_')}"
        accepted_rows(batch, self.users(), stream, batch_id).write.jdbc(
            self.url, staging, mode="overwrite", properties=self.properties)
        _execute(spark, self.url, self.properties, append_statements(self.table, staging, stream, batch_id))


class JdbcSnapshotSink:
    """``foreachBatch`` writer replacing a database table after each micro-batch."""

    def __init__(self, url: str, table: str, properties: dict[str, str]):
        self.url, self.table, self.properties = url, table, properties

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, self.url, self.table, self.properties)
