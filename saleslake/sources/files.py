"""Reading plain files: text lines, number files and tab-separated order sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: (file, line_order, line).

    ``line_order`` orders the lines of a file (block start, then position in
    the split) without numbering them in one task.
    """
    lines = spark.read.text(path)
    order = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return lines.select(F.col("_metadata.file_path").alias("file"), order.alias("line_order"),
                        F.col("value").alias("line"))


def read_number_file(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a number file as (line), ready for :func:`saleslake.operators.numbers.read_numbers`."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_tsv_files(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated files with a header line, every field a string.

    No quoting or escaping; an empty or missing field reads as ''.
    """
    raw = spark.read.option("sep", "\t").option("header", True).option("quote", "").option("escape", "") \
        .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw.columns])
