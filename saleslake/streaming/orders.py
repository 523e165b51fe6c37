"""Streaming jobs over the order message log.

The log is read as a file stream with its fixed schema. Each job keeps its
position and state in a checkpoint folder and writes idempotent per-batch
output, so a job stopped at any point (even mid-batch) and started again
from the same checkpoint neither loses nor repeats records.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake import session as S
from saleslake.functions.messages import ORDER_FIELDS
from saleslake.operators import cells as C
from saleslake.operators import orders as O
from saleslake.sources.tables import (CELL_SCHEMA, LOG_SCHEMA, read_stream_folder, read_stream_table,
                                      read_table)
from saleslake.streaming import runner as R
from saleslake.streaming.records import batch_without_copies, first_captures, stored_without_copies

# An hour's total stops changing this long after the greatest event time seen.
SALES_LATENESS_MINUTES = 70
HOUR_MS, DAY_MS = 3_600_000, 86_400_000
SALES_FAMILY, SALES_QUALIFIER = "cf", "sumAmount"


def log_stream(spark: SparkSession, folder: str, staged: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The order log as a stream: the table in ``folder``, or a staged replay folder."""
    S.prepare(spark)
    if staged:
        return read_stream_folder(spark, folder, LOG_SCHEMA, "*.parquet", max_files_per_trigger)
    return read_stream_table(spark, folder, "order_log", LOG_SCHEMA, max_files_per_trigger)


def stage_log(spark: SparkSession, folder: str, chunks: int, target: str | None = None, parts: int = 1) -> str:
    """Replay folder holding the recorded log in ``chunks`` arrival-ordered chunks of ``parts`` files."""
    target = target or S.work_dir(spark, "order_log_replay")
    return R.stage_replay(read_table(spark, folder, "order_log"), target, "timestamp", chunks, parts)


# ---------------------------------------------------------------- topic reader

def start_read_topic(stream: DataFrame, target: str, checkpoint: str, starting: str = "earliest",
                     available_now: bool = True, every: str | None = None):
    """Copy log records to ``target``; 'latest' skips records that arrived before the job's first start.

    Copies of a record are removed within each batch; readers of ``target``
    remove those of different batches by position, however late they arrive.

    With a Kafka source, pass ``startingOffsets`` to the reader instead
    (:func:`saleslake.sources.topic.kafka_log_stream`).
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    rows = stream
    if starting == "latest":
        started = R.first_start(stream.sparkSession, checkpoint + "-start")
        rows = rows.where(F.col("timestamp") > F.lit(started))
    writer = rows.writeStream.foreachBatch(R.batch_sink(target, lambda batch, _: batch_without_copies(batch))) \
        .option("checkpointLocation", checkpoint)
    return R.start(writer, available_now, every)


def read_topic(spark: SparkSession, folder: str, starting: str = "earliest",
               target: str | None = None) -> DataFrame:
    """Every distinct record the stream delivered, with key, value, position and arrival time."""
    target = target or S.work_dir(spark, "read_topic")
    stream = log_stream(spark, folder)
    R.run_available(lambda: start_read_topic(stream, os.path.join(target, "out"),
                                             os.path.join(target, "checkpoint"), starting))
    out = R.read_batches(spark, os.path.join(target, "out"), LOG_SCHEMA)
    return stored_without_copies(out.select("key", "value", "topic", "partition", "offset", "timestamp"))


# ---------------------------------------------------------------- cleaning

def start_clean_orders(stream: DataFrame, cells_folder: str, target: str, checkpoint: str,
                       available_now: bool = True, every: str | None = None):
    """Validate, decode and enrich orders; publish accepted ones keyed by id.

    Rejected records go to ``target/quarantine`` with their reason. The city
    dimension is reread for every batch, so name changes apply to later orders.
    """
    parsed = O.parse_orders(stream).drop("members")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch_without_copies(batch.drop("key", "value")).persist()
        spark = batch.sparkSession
        rejected = batch.where(F.col("reject_reason").isNotNull()).select(*O.POSITION, "reject_reason")
        R.write_batch(rejected, os.path.join(target, "quarantine"), batch_id)
        accepted = batch.where(F.col("reject_reason").isNull()).select(
            *O.POSITION, *ORDER_FIELDS, "amount", "event_ts")
        names = O.latest_city_names(read_table(spark, cells_folder, "city_cells"))
        enriched = O.enrich_city(accepted, names)
        published = enriched.select("*", F.col("id").alias("key"), O.encode_json(ORDER_FIELDS).alias("value"))
        R.write_batch(published, os.path.join(target, "published"), batch_id)
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return R.start(writer, available_now, every)


def clean_order_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the cleaning stream over the whole log; returns the published orders.

    The rows carry the decoded fields, the resolved city name, the amount
    rounded to cents and the event time (pay_amount and time as numbers).
    The published messages themselves (key and JSON value) are under
    ``target/published``.
    """
    target = target or S.work_dir(spark, "clean_order_stream")
    stream = log_stream(spark, folder)
    R.run_available(lambda: start_clean_orders(stream, folder, target, os.path.join(target, "checkpoint")))
    published = R.read_batches(spark, os.path.join(target, "published"))
    fields = [f for f in ORDER_FIELDS if f not in ("pay_amount", "time")]
    return stored_without_copies(published.select(*O.POSITION, *fields, "amount", "event_ts"))


def order_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the cleaning stream over the whole log; returns the rejected records with their reason."""
    target = target or S.work_dir(spark, "order_quarantine")
    stream = log_stream(spark, folder)
    R.run_available(lambda: start_clean_orders(stream, folder, target, os.path.join(target, "checkpoint")))
    rejected = R.read_batches(spark, os.path.join(target, "quarantine"),
                              "topic STRING, partition INT, offset BIGINT, reject_reason STRING")
    return stored_without_copies(rejected.select(*O.POSITION, "reject_reason"))


# ---------------------------------------------------------------- live sales

def _captured_orders(stream: DataFrame) -> DataFrame:
    """Accepted orders of the stream, each record once, in types that keep their value in Arrow.

    An amount that the sales table can't hold has -1 cents.
    """
    return first_captures(O.accepted_orders(stream).select(
        *O.POSITION, "area_code", "city_code", F.coalesce((F.col("amount") * 100).cast("bigint"), F.lit(-1)).alias("cents"),
        "event_ms", F.unix_millis("timestamp").alias("arrival_ms")))


def _hourly_changes(orders: DataFrame, *codes: str) -> DataFrame:
    """Per hour and code: the exact sum of amounts, the orders, and those whose amount is oversized."""
    rows = orders.withColumn("hour", F.date_trunc("hour", F.timestamp_millis("event_ms")))
    whole = F.when(F.col("cents") >= 0, F.col("cents")).cast("decimal(28,0)")
    return rows.groupBy("hour", *codes).agg(
        F.coalesce(F.sum(whole), F.lit(0)).cast("decimal(28,0)").alias("cents"), F.count("*").alias("orders"),
        F.count_if(F.col("cents") < 0).alias("oversized"))


def _money(cents: str, oversized: str) -> Column:
    """The sum as the sales table holds it, or null if it can't."""
    return F.when(F.col(oversized) == 0, (F.col(cents) / 100).try_cast("decimal(18,2)"))


def start_live_sales(stream: DataFrame, target: str, checkpoint: str,
                     available_now: bool = True, every: str | None = None,
                     lateness_minutes: int = SALES_LATENESS_MINUTES):
    """Keep per event hour and city the payment total, upserted as ``sumAmount`` cells.

    Each batch adds its new orders' sums to those of earlier batches and upserts
    the totals of the hours and cities it touched, with the batch id as version.
    Copies of a record count once. An hour closes ``lateness_minutes`` after the
    greatest event time of all earlier batches; later orders for it are dropped.
    An event time over a day ahead of its arrival closes no hour.

    A total that is too large for the sales table gets a null, which hides the
    key from readers until it is repaired; all other totals go on.
    """
    changes_dir, cells_dir, seen_dir = (os.path.join(target, name) for name in ("changes", "sales_cells", "greatest_event"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        # One row per batch.
        before = R.read_batch(batch.sparkSession, seen_dir, batch_id - 1)
        greatest = before.first().event_ms if before else None
        credible = F.when(F.col("event_ms") <= F.col("arrival_ms") + DAY_MS, F.col("event_ms"))
        R.write_batch(batch.agg(F.greatest(F.max(credible), F.lit(greatest).cast("bigint")).alias("event_ms")), seen_dir, batch_id)
        closed = F.lit(greatest - lateness_minutes * 60_000 if greatest is not None else None).cast("bigint")
        hour_end = (F.floor(F.col("event_ms") / HOUR_MS) + 1) * HOUR_MS
        changes = _hourly_changes(batch.where(closed.isNull() | (hour_end > closed)), "city_code").persist()
        totals = R.add_changes(changes, changes_dir, batch_id, "hour", ["hour", "city_code"], ["cents", "oversized"])
        if totals is not None:
            cells = totals.join(changes.select("hour", "city_code"), ["hour", "city_code"], "left_semi").select(
                O.hour_key(F.col("hour"), F.col("city_code")).alias("row_key"), F.lit(SALES_FAMILY).alias("family"),
                F.lit(SALES_QUALIFIER).alias("qualifier"), _money("cents", "oversized").cast("string").alias("value"),
                F.lit(batch_id).cast("bigint").alias("version"))
            R.write_batch(cells, cells_dir, batch_id)
        changes.unpersist()
        batch.unpersist()

    writer = _captured_orders(stream).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return R.start(writer, available_now, every)


def sales_table(spark: SparkSession, target: str) -> DataFrame:
    """The sales cell table as (row_key, hour, city_code, sum_amount)."""
    cells = R.read_batches(spark, os.path.join(target, "sales_cells"), CELL_SCHEMA).drop("batch_id")
    current = C.current_cells(cells.where((F.col("family") == SALES_FAMILY)
                                          & (F.col("qualifier") == SALES_QUALIFIER)))
    return current.select(
        "row_key", F.to_timestamp(F.substring("row_key", 1, 10), "yyyyMMddHH").alias("hour"),
        F.expr("substring(row_key, 12)").alias("city_code"),
        F.col("value").cast("decimal(18,2)").alias("sum_amount")).where("sum_amount is not null")


def live_hourly_sales(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the live sales stream over the whole log; returns the sales table."""
    target = target or S.work_dir(spark, "live_hourly_sales")
    stream = log_stream(spark, folder)
    R.run_available(lambda: start_live_sales(stream, target, os.path.join(target, "checkpoint")))
    return sales_table(spark, target)


def restart_hourly_sales(spark: SparkSession, folder: str, target: str | None = None,
                         chunks: int = 4, stop_after: int = 2) -> DataFrame:
    """Run live sales over an arrival-ordered replay, stop it mid-stream, restart it.

    The first run reads one chunk per batch and is stopped after
    ``stop_after`` batches; the second run resumes from the same checkpoint
    and reads the rest.
    """
    target = target or S.work_dir(spark, "restart_hourly_sales")
    parts = R.replay_parts(read_table(spark, folder, "order_log"), chunks)
    replay = stage_log(spark, folder, chunks, os.path.join(target, "replay"), parts)
    checkpoint = os.path.join(target, "checkpoint")
    first = log_stream(spark, replay, staged=True, max_files_per_trigger=parts)
    R.run_then_stop(lambda: start_live_sales(first, target, checkpoint, available_now=False), stop_after)
    second = log_stream(spark, replay, staged=True, max_files_per_trigger=parts)
    R.run_available(lambda: start_live_sales(second, target, checkpoint))
    return sales_table(spark, target)


# ---------------------------------------------------------------- area and city totals

REGION_SCHEMA = ("level STRING, code STRING, hour TIMESTAMP, hour_amount DECIMAL(18,2), orders BIGINT, "
                 "day_amount DECIMAL(18,2), day DATE")


def start_region_sales(stream: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True, every: str | None = "5 minutes"):
    """Keep for every area and every city each hour's sales and the day's running total.

    Each batch adds its new orders to the hours they belong to, however late
    they are, and upserts all hours of the days and codes it touched, as a late
    order also raises the running totals of the hours after its own. Copies of a
    record count once.
    """
    changes_dir, sales_dir = os.path.join(target, "region_changes"), os.path.join(target, "region_sales")
    day = ["level", "code", "day"]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        levels = F.array(F.struct(F.lit("area").alias("level"), F.col("area_code").alias("code")),
                         F.struct(F.lit("city").alias("level"), F.col("city_code").alias("code")))
        changes = _hourly_changes(batch.select("*", F.inline(levels)), "level", "code").persist()
        totals = R.add_changes(changes, changes_dir, batch_id, "hour", ["level", "code", "hour"], ["cents", "orders", "oversized"])
        if totals is not None:
            touched = changes.select("level", "code", F.to_date("hour").alias("day")).distinct()
            # At most 24 rows per code and day.
            until = Window.partitionBy(*day).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
            sums = totals.withColumn("day", F.to_date("hour")).join(touched, day, "left_semi") \
                .withColumns({"day_cents": F.sum("cents").over(until), "day_oversized": F.sum("oversized").over(until)})
            R.write_batch(sums.select("level", "code", "hour", _money("cents", "oversized").alias("hour_amount"), "orders",
                                      _money("day_cents", "day_oversized").alias("day_amount"), "day"), sales_dir, batch_id)
        changes.unpersist()

    writer = _captured_orders(stream).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return R.start(writer, available_now, every)


def region_table(spark: SparkSession, target: str) -> DataFrame:
    """The newest sales of every area and city, by hour. Sums that the columns can't hold are null."""
    rows = R.read_batches(spark, os.path.join(target, "region_sales"), REGION_SCHEMA)
    return R.latest_per_key(rows, ["level", "code", "hour"], ["hour_amount", "orders", "day_amount"])


def live_region_sales(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the area and city totals over the whole log; returns the sales table."""
    target = target or S.work_dir(spark, "live_region_sales")
    stream = log_stream(spark, folder)
    R.run_available(lambda: start_region_sales(stream, target, os.path.join(target, "checkpoint")))
    return region_table(spark, target)
