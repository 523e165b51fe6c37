"""Reading the shop's stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Column selection and filters applied later reach the Parquet scan, so a job
that needs two columns of the order log reads only those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of the message log as captured from the order topic.
LOG_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
LOG_SCHEMA = ("key STRING, value STRING, topic STRING, partition INT, "
              "offset BIGINT, timestamp TIMESTAMP")
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT"
LEDGER_SCHEMA = "topic STRING, groupid STRING, prt INT, offset BIGINT"
EVENT_LINE_SCHEMA = "seq BIGINT, arrival_ts TIMESTAMP, line STRING"
WORD_LINE_SCHEMA = "line_id BIGINT, line STRING"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream.

    The table may be one file or a folder of part files; the pattern in the
    path makes the file source accept both. The schema is fixed, never inferred.
    """
    return read_stream_folder(spark, os.path.join(folder, f"{name}.parque[t]"), schema, "*.parquet", max_files_per_trigger)


def read_stream_folder(spark: SparkSession, folder: str, schema: str, glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files landing in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
