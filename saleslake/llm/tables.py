"""Intermediate tables of the text operators, written to the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from saleslake.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written rows, so a lost executor repeats only
    the step it was working on.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, column: str, purpose: str) -> DataFrame:
    """Like ``stored``, but bucketed, so that joins on ``column`` move only the other side.

    The table is listed in the catalog just while it is opened.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    name = os.path.basename(path).replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(name, format="parquet")
    table = spark.table(name)
    table.schema
    spark.sql(f"DROP TABLE {name}")
    return table
