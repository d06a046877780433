"""The event log: one row for each topic record, accepted or rejected.

Every row keeps its topic partition and offset. Before records are appended,
those that the log holds already are left out by a join on these keys, so a
replayed micro-batch, a stream that starts anew and a repeated backfill add only
what is missing. Accepted and rejected records are appended in one write.

Each writer appends Parquet files to a folder of its own, ``writer=<id>``, as
Spark can't commit two writes to one folder at the same time. Writers that run at
the same time don't see each other's new rows: don't backfill records that a
stream is just reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.dates import utc_date
from cartlens.operators.registration import tag_registration
from cartlens.schemas import EVENT_LOG_SCHEMA
from cartlens.sources import storage

KEYS = ["topic_partition", "msg_offset"]
RECORD_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    *EVENT_LOG_SCHEMA.fields,
    T.StructField("accepted", T.BooleanType()),
])
REJECTED_COLUMNS = [*KEYS, *EVENT_LOG_SCHEMA.fieldNames()]
ROWS_PER_FILE = 5_000_000


def read_records(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every record of the log, from all writers."""
    if not storage.exists(spark, log_dir):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(log_dir).select(*RECORD_SCHEMA.fieldNames())


def compact(spark: SparkSession, log_dir: str, compacted_dir: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Copy the log to a new one in files of about ``rows_per_file`` rows, sorted by UTC date and topic key.

    No row changes. Run it while nothing is appended; readers, streams and
    backfills then go on with ``compacted_dir``. The old log stays as it is.
    """
    records = read_records(spark, log_dir)
    files = -(-records.count() // rows_per_file) or 1
    order = [utc_date("event_ts"), *map(F.col, KEYS)]
    # The hash splits what shares one date and has no topic key, as history does.
    laid_out = records.repartitionByRange(files, *order, F.xxhash64(*EVENT_LOG_SCHEMA.fieldNames()))
    laid_out.sortWithinPartitions(*order).write.parquet(f"{compacted_dir}/writer=compaction")


def read_accepted(spark: SparkSession, log_dir: str) -> DataFrame:
    """Events of anonymous and registered shoppers: event_ts, product_id, email."""
    return read_records(spark, log_dir).where("accepted").select(*EVENT_LOG_SCHEMA.fieldNames())


def read_rejected(spark: SparkSession, log_dir: str) -> DataFrame:
    """Events of unknown shoppers, with their topic keys."""
    return read_records(spark, log_dir).where("not accepted").select(*REJECTED_COLUMNS)


def _in_ranges(records: DataFrame):
    """A filter for the offsets that ``records`` covers, one range for each topic partition."""
    ranges = records.groupBy("topic_partition").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
    found = F.lit(False)
    for r in ranges.collect():
        found = found | (F.col("topic_partition").eqNullSafe(F.lit(r["topic_partition"]))
                         & F.col("msg_offset").between(r["lo"], r["hi"]))
    return found


def append_records(records: DataFrame, users: DataFrame, log_dir: str, writer: str) -> None:
    """Append the decoded ``records`` that the log lacks to the files of ``writer``.

    Copies of a record count once. A record is accepted when its email is null
    or belongs to a registered user.
    """
    fresh = records.select(*KEYS, *EVENT_LOG_SCHEMA.fieldNames()).dropDuplicates(KEYS).persist()
    try:
        # The range filter reaches the Parquet scan, so only files with these offsets are read.
        held = read_records(records.sparkSession, log_dir).where(_in_ranges(fresh)).select(*KEYS)
        new = tag_registration(fresh.join(held, KEYS, "left_anti"), users)
        accepted = F.col("email").isNull() | F.coalesce("is_registered", F.lit(False))
        rows = new.withColumn("accepted", accepted).select(*RECORD_SCHEMA.fieldNames())
        rows.sortWithinPartitions(*KEYS).write.mode("append").parquet(f"{log_dir}/writer={writer}")
    finally:
        fresh.unpersist()
