"""Batch jobs over the order message log and the city cell table.

Each job takes a session and the folder holding the shop's tables and
returns the result as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from saleslake import session as S
from saleslake.functions.messages import REQUIRED_FIELDS
from saleslake.operators import orders as O
from saleslake.sources.tables import read_table

# Default "now" of the current-hour views: 2024-03-15 12:30 UTC.
DEFAULT_AS_OF = dt.datetime(2024, 3, 15, 12, 30, tzinfo=dt.timezone.utc)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    S.prepare(spark)
    return read_table(spark, folder, "order_log")


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_cells")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The first failing validation check of every distinct logged order, or null."""
    return O.clean_orders(_log(spark, folder))


def is_json_object(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each logged message is one standard JSON object."""
    return O.is_json_object(_log(spark, folder))


def has_required_keys(spark: SparkSession, folder: str, fields=REQUIRED_FIELDS) -> DataFrame:
    """Whether each logged message carries every required member."""
    return O.has_required_keys(_log(spark, folder), fields)


def has_required_values(spark: SparkSession, folder: str, fields=REQUIRED_FIELDS) -> DataFrame:
    """Whether each logged message holds usable values in every required member."""
    return O.has_required_values(_log(spark, folder), fields)


def meets_min_amount(spark: SparkSession, folder: str) -> DataFrame:
    """The payment amount text of each object message and whether it is at least 10."""
    return O.meets_min_amount(_log(spark, folder))


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve member texts of every message that is a JSON object."""
    return O.decode_records(_log(spark, folder))


def encode_records(spark: SparkSession, folder: str, pretty: bool = False) -> DataFrame:
    """Accepted orders written back as JSON with sorted member names."""
    return O.encode_records(_log(spark, folder), pretty)


def hour_city_key(spark: SparkSession, folder: str) -> DataFrame:
    """The event time and sales key of every accepted order."""
    return O.hour_city_key(_log(spark, folder))


def in_current_hour(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accepted orders whose event time falls in the clock hour of ``as_of``."""
    return O.in_current_hour(_log(spark, folder), as_of)


def enrich_city(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders named from the city dimension, with whether the dimension knew the code."""
    enriched = O.enriched_orders(_log(spark, folder), _cells(spark, folder), ("id", "city_code", "city_name"))
    return enriched.select(*O.POSITION, "id", "city_code", "city_name", "dim_hit")


def write_topic(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish enriched accepted orders keyed by id to a message folder; returns what was written."""
    from pyspark.sql import functions as F
    from saleslake.functions.messages import ORDER_FIELDS
    from saleslake.sinks.topic import write_topic_folder
    enriched = O.enriched_orders(_log(spark, folder), _cells(spark, folder))
    messages = enriched.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                               F.col("id").alias("key"), O.encode_json(ORDER_FIELDS).alias("value"))
    target = target or S.work_dir(spark, "result_topic")
    write_topic_folder(messages, target)
    return spark.read.parquet(target)


def city_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """City codes of accepted orders that the dimension cannot name, with order counts."""
    return O.city_lookup_misses(_log(spark, folder), _cells(spark, folder))


def hourly_city_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Exact payment total per event hour and city over all accepted orders."""
    return O.hourly_city_sales(_log(spark, folder))


def oversized_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Hours and cities whose total is too large for the sales table and missing from all sales jobs."""
    return O.oversized_sales(_log(spark, folder))


def top_goods_by_area(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The best-selling goods of each sales area and day."""
    return O.top_goods_by_area(_log(spark, folder), k)


def area_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Exact payment total and order count per event hour and sales area."""
    return O.area_hourly_sales(_log(spark, folder))


def daily_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Running payment total per city within each UTC day, hour by hour."""
    return O.daily_running_sales(O.hourly_totals(_log(spark, folder)))


def quarterly_city_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Exact payment total and order count per city and calendar quarter."""
    return O.quarterly_city_sales(_log(spark, folder))


def hourly_sales_snapshot(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                          window_minutes: int = 70) -> DataFrame:
    """Current-hour totals per city of the orders that arrived in the window before ``as_of``."""
    return O.hourly_sales_snapshot(_log(spark, folder), as_of, window_minutes)


def late_order_report(spark: SparkSession, folder: str, max_delay_ms: int = 4_200_000) -> DataFrame:
    """Accepted orders that arrived more than ``max_delay_ms`` after their event time."""
    return O.late_order_report(_log(spark, folder), max_delay_ms)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per validation outcome."""
    return O.reject_summary(_log(spark, folder))


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids found in two or more records, with their arrival span."""
    return O.duplicate_orders(_log(spark, folder))
