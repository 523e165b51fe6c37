"""Reading relational tables (the offset ledger, audit rows) over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read ``table``; each of ``predicates`` (SQL conditions) becomes one parallel read."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def read_ledger_jdbc(spark: SparkSession, url: str, topic: str, groupid: str,
                     properties: dict | None = None, table: str = "offsets") -> DataFrame:
    """The saved offsets of one topic and group from a relational offset table.

    The filters are pushed into the database query.
    """
    rows = read_jdbc(spark, url, table, properties)
    return rows.where((F.col("topic") == topic) & (F.col("groupid") == groupid)) \
        .select("topic", "groupid", F.col("prt").cast("int"), F.col("offset").cast("bigint"))
