"""Batch jobs over log positions and the consumer offset ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake import session as S
from saleslake.operators import log as L
from saleslake.sinks.files import print_lines
from saleslake.sources.tables import read_table


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    S.prepare(spark)
    return read_table(spark, folder, name)


def read_partitions(spark: SparkSession, folder: str, partitions=None) -> DataFrame:
    """Distinct records of the listed log partitions (all by default)."""
    return L.read_partitions(_read(spark, folder, "order_log"), partitions)


def write_console(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    """``offset:value`` lines of every record, printed by the tasks that hold them."""
    lines = L.console_lines(_read(spark, folder, "order_log"))
    if echo:
        print_lines(lines)
    return lines


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The offset range and record count of every log partition."""
    return L.offset_ranges(_read(spark, folder, "order_log"))


def batch_counts(spark: SparkSession, folder: str, interval_ms: int = 5000) -> DataFrame:
    """Distinct records per fixed arrival batch of ``interval_ms``."""
    return L.batch_counts(_read(spark, folder, "order_log"), interval_ms)


def read_offset_ledger(spark: SparkSession, folder: str, topic: str = "orders_raw",
                       groupid: str = "sales_live") -> DataFrame:
    """The saved next offsets of one topic and consumer group."""
    return L.read_offset_ledger(_read(spark, folder, "offset_ledger"), topic, groupid)


def update_offset_ledger(spark: SparkSession, folder: str, groupid: str = "order_clean",
                         target: str | None = None) -> DataFrame:
    """The ledger after ``groupid`` read the whole log, written to ``target`` and read back."""
    updated = L.update_offset_ledger(_read(spark, folder, "offset_ledger"), _read(spark, folder, "order_log"),
                                     groupid)
    target = target or S.work_dir(spark, "offset_ledger")
    updated.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def resume_from_ledger(spark: SparkSession, folder: str, groupid: str = "sales_live",
                       topic: str = "orders_raw", reset: str = "earliest") -> DataFrame:
    """The records a group reads when it resumes from its saved offsets."""
    return L.resume_from_ledger(_read(spark, folder, "offset_ledger"), _read(spark, folder, "order_log"),
                                groupid, topic, reset)


def starting_offsets(spark: SparkSession, folder: str, groupid: str = "grp_000_00000",
                     topic: str = "orders_raw", reset: str = "earliest") -> DataFrame:
    """The position from which a resuming group must start in every partition, saved or not."""
    return L.starting_offsets(_read(spark, folder, "offset_ledger"), _read(spark, folder, "order_log"), groupid, topic, reset)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far every saved position is behind the end of its log partition."""
    return L.consumer_lag(_read(spark, folder, "offset_ledger"), _read(spark, folder, "order_log"))


def sliding_arrival_window(spark: SparkSession, folder: str, length_ms: int = 180_000,
                           slide_ms: int = 60_000) -> DataFrame:
    """Every distinct record once per sliding arrival window that contains it."""
    return L.sliding_arrival_window(_read(spark, folder, "order_log"), length_ms, slide_ms)


# Reference SQL over the same tables (views named after them), in DuckDB's dialect.
OFFSET_RANGES_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS records
FROM order_log GROUP BY topic, partition
"""

READ_PARTITIONS_SQL = """
SELECT DISTINCT partition, "offset", key, value FROM order_log
"""

CONSOLE_LINES_SQL = """
SELECT DISTINCT partition, "offset", CAST("offset" AS VARCHAR) || ':' || coalesce(value, 'null') AS line
FROM order_log
"""

SAVED_OFFSETS_SQL = """
SELECT prt, max("offset") AS "offset" FROM offset_ledger
WHERE topic = 'orders_raw' AND groupid = 'sales_live' GROUP BY prt
"""

UPDATED_LEDGER_SQL = """
WITH current AS (SELECT topic, groupid, prt, max("offset") AS "offset" FROM offset_ledger GROUP BY ALL),
     consumed AS (SELECT topic, 'order_clean' AS groupid, partition AS prt, max("offset") + 1 AS "offset"
                  FROM order_log GROUP BY topic, partition)
SELECT topic, groupid, prt, "offset" FROM consumed
UNION ALL
SELECT c.topic, c.groupid, c.prt, c."offset" FROM current c
WHERE NOT EXISTS (SELECT 1 FROM consumed n WHERE n.topic = c.topic AND n.groupid = c.groupid AND n.prt = c.prt)
"""

RESUMED_RECORDS_SQL = """
WITH saved AS (SELECT prt, max("offset") AS saved FROM offset_ledger
               WHERE topic = 'orders_raw' AND groupid = 'sales_live' GROUP BY prt)
SELECT DISTINCT l.topic, l.partition, l."offset", l.key, l.value
FROM order_log l LEFT JOIN saved s ON l.partition = s.prt
WHERE l.topic = 'orders_raw' AND (s.saved IS NULL OR l."offset" >= s.saved)
"""

STARTING_OFFSETS_SQL = """
WITH saved AS (SELECT prt, max("offset") AS saved FROM offset_ledger
               WHERE topic = 'orders_raw' AND groupid = 'grp_000_00000' GROUP BY prt)
SELECT DISTINCT l.topic, l.partition AS prt, coalesce(s.saved, -2) AS "offset"
FROM order_log l LEFT JOIN saved s ON l.partition = s.prt WHERE l.topic = 'orders_raw'
"""

CONSUMER_LAG_SQL = """
WITH saved AS (SELECT topic, groupid, prt, max("offset") AS saved_offset FROM offset_ledger GROUP BY ALL),
     ends AS (SELECT topic, partition AS prt, min("offset") AS start_offset, max("offset") + 1 AS end_offset
              FROM order_log GROUP BY ALL)
SELECT s.topic, s.groupid, s.prt, s.saved_offset, e.start_offset, e.end_offset,
       e.end_offset - s.saved_offset AS lag
FROM saved s LEFT JOIN ends e ON s.topic = e.topic AND s.prt = e.prt
"""

ARRIVAL_BATCHES_SQL = """
SELECT make_timestamp(epoch_ms(timestamp) // 5000 * 5000 * 1000) AS batch_start, count(*) AS records
FROM (SELECT DISTINCT topic, partition, "offset", timestamp FROM order_log) GROUP BY 1
"""

SLIDING_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", epoch_ms(timestamp) AS ms FROM order_log)
SELECT make_timestamp((ms // 60000 - k) * 60000 * 1000) AS window_start,
       make_timestamp(((ms // 60000 - k) * 60000 + 180000) * 1000) AS window_end, topic, partition, "offset"
FROM r, unnest([0, 1, 2]) AS w(k)
"""

ARRIVAL_WINDOW_COUNTS_SQL = """
SELECT window_start, window_end, count(*) AS records FROM (""" + SLIDING_WINDOWS_SQL + """) GROUP BY ALL
"""

TOPIC_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timezone('UTC', timestamp) AS timestamp FROM order_log
"""
