"""Streaming consumers of the order log: printing readers, offset commits and arrival windows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import session as S
from saleslake.operators import log as L
from saleslake.operators.orders import POSITION
from saleslake.sources.tables import LEDGER_SCHEMA, read_table
from saleslake.sinks.files import print_lines
from saleslake.streaming import runner as R
from saleslake.streaming.records import batch_without_copies, first_captures, stored_without_copies
from saleslake.streaming.orders import log_stream


def _console_line() -> F.Column:
    return F.concat(F.col("offset").cast("string"), F.lit(":"), F.coalesce(F.col("value"), F.lit("null")))


# ---------------------------------------------------------------- committed reader

def start_committed_reader(stream: DataFrame, target: str, checkpoint: str, echo: bool = True,
                           available_now: bool = True, every: str | None = None):
    """Print every record, then record the batch's committed positions.

    Commits are written after the batch's output; the checkpoint makes a
    restarted reader continue after the last committed batch.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch_without_copies(batch).persist()
        if echo:
            print_lines(batch.select(_console_line().alias("line")))
        R.write_batch(batch.select(*POSITION), os.path.join(target, "positions"), batch_id)
        commits = batch.groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("committed_offset"), F.count(F.lit(1)).alias("records"))
        R.write_batch(commits, os.path.join(target, "commits"), batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return R.start(writer, available_now, every)


def committed_log_reader(spark: SparkSession, folder: str, target: str | None = None,
                         echo: bool = True) -> DataFrame:
    """A new group reads the whole log; returns its committed position and records per partition."""
    target = target or S.work_dir(spark, "committed_log_reader")
    stream = log_stream(spark, folder)
    R.run_available(lambda: start_committed_reader(stream, target, os.path.join(target, "checkpoint"), echo))
    read = R.read_batches(spark, os.path.join(target, "positions"), "topic STRING, partition INT, offset BIGINT")
    return stored_without_copies(read.select(*POSITION)).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("committed_offset"), F.count("*").alias("records"))


# ---------------------------------------------------------------- ledger reader

def start_ledger_reader(stream: DataFrame, ledger: DataFrame, target: str, checkpoint: str,
                        groupid: str = "sales_live", topic: str = "orders_raw", reset: str = "earliest",
                        echo: bool = True, available_now: bool = True, every: str | None = None):
    """Resume ``groupid`` from its saved ledger positions and save new ones after every batch.

    The saved positions are read once, before the start, and applied as a
    stream-static join. Each batch prints ``offset:value`` lines, prints its
    record count when it is not empty, and then writes the group's next
    offsets as ledger rows tagged with the batch id.
    """
    saved = L.read_offset_ledger(ledger, topic, groupid).select(F.col("prt").alias("partition"),
                                                              F.col("offset").alias("_saved"))
    rows = stream.where(F.col("topic") == topic)
    joined = rows.join(saved, "partition", "left")
    keep = F.when(F.col("_saved").isNotNull(), F.col("offset") >= F.col("_saved")) \
        .otherwise(F.lit(reset == "earliest"))
    selected = joined.where(keep).drop("_saved")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch_without_copies(batch).persist()
        count = batch.count()
        if count:
            if echo:
                print_lines(batch.select(_console_line().alias("line")))
            print(f"batch {batch_id}: {count} records")
        R.write_batch(L.next_offsets(batch, groupid), os.path.join(target, "ledger_updates"), batch_id)
        batch.unpersist()

    writer = selected.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return R.start(writer, available_now, every)


def current_ledger(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """The ledger with the greatest saved update per key replacing older entries, whatever order batches came in."""
    return L.replace_entries(ledger, updates.groupBy(*L.LEDGER_KEY).agg(F.max("offset").alias("offset")))


def ledger_offset_reader(spark: SparkSession, folder: str, groupid: str = "sales_live",
                         topic: str = "orders_raw", reset: str = "earliest", target: str | None = None,
                         echo: bool = True) -> DataFrame:
    """Run the ledger reader over the whole log; returns the group's ledger rows for the topic."""
    target = target or S.work_dir(spark, "ledger_offset_reader")
    ledger = read_table(spark, folder, "offset_ledger")
    updates_dir = os.path.join(target, "ledger_updates")
    # Positions saved by earlier runs into the same target take precedence.
    saved = current_ledger(ledger, R.read_batches(spark, updates_dir, LEDGER_SCHEMA))
    stream = log_stream(spark, folder)
    R.run_available(lambda: start_ledger_reader(stream, saved, target, os.path.join(target, "checkpoint"),
                                                groupid, topic, reset, echo))
    result = current_ledger(ledger, R.read_batches(spark, updates_dir, LEDGER_SCHEMA))
    return result.where((F.col("groupid") == groupid) & (F.col("topic") == topic))


# ---------------------------------------------------------------- arrival windows

def start_arrival_counts(stream: DataFrame, target: str, checkpoint: str, length_ms: int = 180_000,
                         slide_ms: int = 60_000, echo: bool = True, available_now: bool = True, every: str | None = None):
    """Count distinct records per sliding arrival window; updated counts are printed and saved.

    Each batch adds the records that are new to the counts of the windows they
    fall in, and reads back only the days of those windows. Copies count once and
    late records still count.
    """
    window = F.window(F.timestamp_millis("arrival_ms"), f"{int(length_ms)} milliseconds", f"{int(slide_ms)} milliseconds")
    counts_dir = os.path.join(target, "counts")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.groupBy(window.alias("w")).agg(F.count("*").alias("records")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records").persist()
        keys = ["window_start", "window_end"]
        totals = R.add_changes(changes, os.path.join(target, "changes"), batch_id, "window_start", keys, ["records"])
        if totals is not None:
            R.write_batch(totals.join(changes.select(*keys), keys, "left_semi"), counts_dir, batch_id)
            if echo:
                print_lines(R.read_batch(batch.sparkSession, counts_dir, batch_id).select(
                    F.format_string("%s %d", F.col("window_start").cast("string"), F.col("records")).alias("line")))
        changes.unpersist()

    records = first_captures(stream.select(*POSITION, F.unix_millis("timestamp").alias("arrival_ms")))
    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return R.start(writer, available_now, every)


def arrival_window_counts(spark: SparkSession, folder: str, length_ms: int = 180_000,
                          slide_ms: int = 60_000, target: str | None = None, echo: bool = True) -> DataFrame:
    """Run the sliding arrival-window count over the whole log; returns the final counts."""
    target = target or S.work_dir(spark, "arrival_window_counts")
    stream = log_stream(spark, folder)
    R.run_available(lambda: start_arrival_counts(stream, target, os.path.join(target, "checkpoint"),
                                                 length_ms, slide_ms, echo))
    counts = R.read_batches(spark, os.path.join(target, "counts"),
                            "window_start TIMESTAMP, window_end TIMESTAMP, records BIGINT")
    return R.latest_per_key(counts, ["window_start"], ["window_end", "records"])
