"""Publishing wire messages as keyless topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish the ``value`` column as keyless records; needs the Kafka connector."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Append the ``value`` column as text lines, one message per line."""
    messages.select("value").write.mode("append").text(folder)
