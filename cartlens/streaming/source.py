"""The cart-event topic as a stream of records.

In production the topic is read from Kafka from the earliest offset. The same
record layout can be streamed from a folder of Parquet files (exports of the
topic), which is how the jobs run offline. Both give the columns
topic_partition, msg_offset, publish_ts, topic, msg_key, value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.decode import decode_messages
from cartlens.schemas import TOPIC_RECORD_SCHEMA


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                       extra_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic``; needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return from_kafka_records(reader.load())


def from_kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (key, value, topic, partition, offset, timestamp, ...) as topic records."""
    return raw.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("publish_ts"),
        "topic",
        F.col("key").alias("msg_key"),
        "value",
    )


def file_topic_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream exported topic records from Parquet files in ``folder``, oldest file first.

    The record schema is fixed, never inferred.
    """
    reader = (
        spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def record_stream(records: DataFrame, has_copies: bool = True) -> DataFrame:
    """Decoded records, each (topic_partition, msg_offset) once.

    Exports of a topic can overlap. Every key seen is then kept in the state
    store (use the RocksDB provider for large topics), so the result is exact
    however late or out of order records arrive. A topic read from Kafka with a
    checkpoint has no copies: pass ``has_copies=False``, and no key is kept.
    """
    decoded = decode_messages(records, keep=["topic_partition", "msg_offset", "publish_ts"])
    return decoded.dropDuplicates(["topic_partition", "msg_offset"]) if has_copies else decoded
