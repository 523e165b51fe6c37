"""Positions in the partitioned message log and the consumer offset ledger.

The log has one row per captured record ``(key, value, topic, partition,
offset, timestamp)``; a record captured twice appears as identical rows.
The ledger holds ``(topic, groupid, prt, offset)``: the next offset a
consumer group reads in a partition. Keys may repeat in the ledger; the
greatest offset of a key is its saved position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.orders import POSITION, distinct_records

LEDGER_KEY = ("topic", "groupid", "prt")


def read_partitions(log: DataFrame, partitions: Sequence[int] | None = None) -> DataFrame:
    """Distinct records of the listed partitions (all when None): partition, offset, key, value."""
    rows = log if partitions is None else log.where(F.col("partition").isin(list(partitions)))
    return distinct_records(rows.select(*POSITION, "key", "value")).select("partition", "offset", "key", "value")


def console_lines(log: DataFrame) -> DataFrame:
    """``offset:value`` per distinct record; a null value prints as 'null'."""
    rows = distinct_records(log.select(*POSITION, "value"))
    line = F.concat(F.col("offset").cast("string"), F.lit(":"), F.coalesce(F.col("value"), F.lit("null")))
    return rows.select("partition", "offset", line.alias("line"))


def offset_ranges(log: DataFrame) -> DataFrame:
    """Per (topic, partition): least offset, greatest offset + 1, and distinct record count."""
    rows = distinct_records(log.select(*POSITION))
    return rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))


def batch_start(ts_col: str, interval_ms: int):
    """Start of the fixed batch holding ``ts_col``: epoch millis rounded down to the interval."""
    ms = F.unix_millis(F.col(ts_col))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(int(interval_ms))))


def batch_counts(log: DataFrame, interval_ms: int = 5000) -> DataFrame:
    """Distinct records per arrival batch of ``interval_ms``; empty batches give no row."""
    rows = distinct_records(log.select(*POSITION, "timestamp"))
    return rows.groupBy(batch_start("timestamp", interval_ms).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("records"))


def saved_offsets(ledger: DataFrame) -> DataFrame:
    """One row per ledger key with its greatest saved offset."""
    return ledger.groupBy(*LEDGER_KEY).agg(F.max("offset").alias("offset"))


def read_offset_ledger(ledger: DataFrame, topic: str = "orders_raw", groupid: str = "sales_live") -> DataFrame:
    """(prt, offset): the saved next offsets of one topic and group."""
    rows = ledger.where((F.col("topic") == topic) & (F.col("groupid") == groupid))
    return rows.groupBy("prt").agg(F.max("offset").alias("offset"))


def next_offsets(records: DataFrame, groupid: str) -> DataFrame:
    """Ledger rows a group saves after reading ``records``: greatest offset + 1 per partition."""
    return records.groupBy("topic", F.col("partition").alias("prt")).agg(
        (F.max("offset") + 1).alias("offset")).select("topic", F.lit(groupid).alias("groupid"), "prt", "offset")


def replace_entries(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """The whole ledger with ``updates`` replacing entries by (topic, groupid, prt)."""
    current = saved_offsets(ledger)
    kept = current.join(updates.select(*LEDGER_KEY), list(LEDGER_KEY), "left_anti")
    return kept.unionByName(updates.select(*LEDGER_KEY, "offset"))


def update_offset_ledger(ledger: DataFrame, log: DataFrame, groupid: str = "order_clean") -> DataFrame:
    """The ledger after ``groupid`` consumed every record of the log."""
    return replace_entries(ledger, next_offsets(log.select(*POSITION), groupid))


def resume_from_ledger(ledger: DataFrame, log: DataFrame, groupid: str = "sales_live",
                       topic: str = "orders_raw", reset: str = "earliest") -> DataFrame:
    """Records of ``topic`` from the group's saved offsets; ``reset`` elsewhere.

    With 'earliest' a partition without a saved offset is read whole; with
    'latest' it gives nothing.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    saved = read_offset_ledger(ledger, topic, groupid).select(F.col("prt").alias("partition"),
                                                             F.col("offset").alias("_saved"))
    rows = distinct_records(log.where(F.col("topic") == topic).select(*POSITION, "key", "value"))
    joined = rows.join(saved, "partition", "left")
    keep = F.when(F.col("_saved").isNotNull(), F.col("offset") >= F.col("_saved")) \
        .otherwise(F.lit(reset == "earliest"))
    return joined.where(keep).select(*POSITION, "key", "value")


def starting_offsets(ledger: DataFrame, log: DataFrame, groupid: str, topic: str = "orders_raw", reset: str = "earliest") -> DataFrame:
    """(topic, prt, offset): where a resuming group starts in every partition that has records of ``topic``.

    A partition without a saved offset starts at the log's mark for its start
    (-2, 'earliest') or its end (-1, 'latest').
    :func:`saleslake.sources.topic.starting_offsets_json` gives the same positions as the topic reader takes them.
    """
    mark = {"earliest": -2, "latest": -1}[reset]
    partitions = log.where(F.col("topic") == topic).select("topic", F.col("partition").alias("prt")).distinct()
    return partitions.join(read_offset_ledger(ledger, topic, groupid), "prt", "left").select(
        "topic", "prt", F.coalesce("offset", F.lit(mark)).cast("bigint").alias("offset"))


def consumer_lag(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """How far each saved position is behind the end of the log."""
    saved = saved_offsets(ledger).withColumnRenamed("offset", "saved_offset")
    ends = log.groupBy("topic", F.col("partition").alias("prt")).agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))
    # One row per log partition: bounded by the topic layout, so it is broadcast
    # without a counting pass over the log.
    joined = saved.join(F.broadcast(ends), ["topic", "prt"], "left")
    return joined.select(*LEDGER_KEY, "saved_offset", "start_offset", "end_offset",
                         (F.col("end_offset") - F.col("saved_offset")).alias("lag"))


def sliding_arrival_window(log: DataFrame, length_ms: int = 180_000, slide_ms: int = 60_000) -> DataFrame:
    """Each distinct record once per sliding arrival window containing it.

    Windows are ``[s, s + length_ms)`` for every ``s`` that is a multiple of
    ``slide_ms`` since the epoch.
    """
    if length_ms % slide_ms:
        raise ValueError("length_ms must be a multiple of slide_ms")
    rows = distinct_records(log.select(*POSITION, "timestamp"))
    w = F.window("timestamp", f"{int(length_ms)} milliseconds", f"{int(slide_ms)} milliseconds")
    return rows.select(w.alias("w"), *POSITION).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *POSITION)


def arrival_window_counts(log: DataFrame, length_ms: int = 180_000, slide_ms: int = 60_000) -> DataFrame:
    """Distinct records per sliding arrival window; windows without records give no row."""
    rows = distinct_records(log.select(*POSITION, "timestamp"))
    w = F.window("timestamp", f"{int(length_ms)} milliseconds", f"{int(slide_ms)} milliseconds")
    counts = rows.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("records"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
