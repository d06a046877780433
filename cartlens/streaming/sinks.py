"""``foreachBatch`` writers that make micro-batch output exactly once.

Spark replays a micro-batch after a failure with the same input and the same
state. The event log leaves out records that it holds, the tap's copies are
dropped when it is read, and whole tables and maxima can be written again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartlens.sources import event_log, storage


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a checkpoint folder gives its stream; a new folder has a new one."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


class LogAppendSink:
    """Appends decoded records to the event log, each record at most once.

    ``users`` returns the users table; it is read for every micro-batch, so a
    new registration counts at once. A stream that starts anew over an existing
    log adds what is missing.
    """

    def __init__(self, users: Callable[[], DataFrame], log_dir: str, checkpoint: str):
        self.users = users
        self.log_dir = log_dir
        self.checkpoint = checkpoint

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        writer = stream_id(batch.sparkSession, self.checkpoint)
        event_log.append_records(batch, self.users(), self.log_dir, writer)


class SnapshotSink:
    """Replaces a table whole after each micro-batch with a new version.

    ``transform`` turns the batch (for a complete-mode aggregate: the whole
    result) into the table's rows. A replayed micro-batch writes the same rows
    again as the next version, and so does a stream with a new checkpoint.
    Versions written in this run are pruned to the newest ``keep``.
    """

    def __init__(self, table_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None, keep: int = 3):
        self.table_dir = table_dir
        self.transform = transform or (lambda df: df)
        self.keep = keep
        self.written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.written.append(storage.write_snapshot(self.transform(batch), self.table_dir))
        storage.prune_snapshots(batch.sparkSession, self.table_dir, self.written, self.keep)


def _print_rows(rows: Iterator[Row]) -> None:
    for row in rows:
        print(row.parsed_timestamp, row.product_id, row.email, sep=" | ")


class TapSink:
    """Shows every parsed event: each task prints its own rows.

    With ``capture_dir`` the shown rows are also kept with their topic keys, so
    what the tap displayed can be checked afterwards (:func:`read_tap`).
    """

    def __init__(self, capture_dir: str | None = None):
        self.capture_dir = capture_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        shown = batch.select(*event_log.KEYS, F.col("event_ts").alias("parsed_timestamp"), "product_id", "email").persist()
        try:
            shown.foreachPartition(_print_rows)
            if self.capture_dir:
                shown.write.mode("append").parquet(self.capture_dir)
        finally:
            shown.unpersist()


def read_tap(spark: SparkSession, capture_dir: str, schema) -> DataFrame:
    """Every record that the tap has shown, once, though a replayed micro-batch was shown twice."""
    if not storage.exists(spark, capture_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(capture_dir).dropDuplicates(event_log.KEYS).select(*schema.fieldNames())


class ChangesSink:
    """Appends the rows that each micro-batch changed, for values that only grow.

    Readers take the largest value of each key (:func:`read_max_table`), so a
    newer row replaces older ones and a replay changes nothing. Work per
    micro-batch follows the batch, not the table.
    """

    def __init__(self, table_dir: str):
        self.table_dir = table_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(self.table_dir)


def read_max_table(spark: SparkSession, table_dir: str, keys: list[str], value: str) -> DataFrame | None:
    """The table behind the changes of :class:`ChangesSink`: one row per key with its largest value.

    To shorten a long row of changes, write this table to a new folder between
    two runs of the stream and let it go on there.
    """
    if not storage.exists(spark, table_dir):
        return None
    return spark.read.parquet(table_dir).groupBy(*keys).agg(F.max(value).alias(value))
