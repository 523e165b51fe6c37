"""Publishing key-value messages: to a Kafka topic or to a message folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Send (key, value[, partition]) rows to a Kafka topic; the writer picks partitions when absent."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def write_topic_folder(messages: DataFrame, folder: str) -> None:
    """Append (key, value, ...) rows to a message folder that stands in for a topic."""
    messages.write.mode("append").parquet(folder)
