"""Reading a partitioned message topic from Kafka with the message log's shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def _log_columns():
    return (F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            "topic", "partition", "offset", "timestamp")


def kafka_log_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                     min_partitions: int | None = None) -> DataFrame:
    """The topic as a stream of (key, value, topic, partition, offset, timestamp).

    ``starting`` is 'earliest', 'latest' or a JSON map of offsets per
    partition (as saved in an offset ledger). ``min_partitions`` splits
    large partitions over more tasks.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(*_log_columns())


def kafka_partitions(spark: SparkSession, servers: str, topic: str, partitions: Sequence[int]) -> DataFrame:
    """A batch read of the listed partitions of a topic, every record from the earliest offset."""
    assign = "{" + f'"{topic}":[' + ",".join(str(int(p)) for p in partitions) + "]}"
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("assign", assign)
            .option("startingOffsets", "earliest").load().select(*_log_columns()))


def starting_offsets_json(saved: DataFrame, topic: str, partitions: Sequence[int] = (), reset: str = "earliest") -> str:
    """The ``startingOffsets`` JSON for the (prt, offset) rows of one topic's saved positions.

    Kafka needs every partition of the topic: those of ``partitions`` without a
    saved position start by ``reset``, 'earliest' or 'latest'. Of repeated
    positions the greatest counts. The table has a row per partition, so it is small.
    """
    offsets = dict.fromkeys(partitions, {"earliest": -2, "latest": -1}[reset])
    offsets |= {r.prt: r.offset for r in saved.groupBy("prt").agg(F.max("offset").alias("offset")).collect()}
    pairs = ",".join(f'"{prt}":{offset}' for prt, offset in sorted(offsets.items()))
    return "{" + f'"{topic}":' + "{" + pairs + "}}"
