"""Writing results out: text files, relational tables and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(lines: DataFrame, target: str) -> None:
    """Write one text line per row of the single string column to the new folder ``target``."""
    lines.write.mode("errorifexists").text(target)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append ``rows`` to ``table`` over JDBC; rows already there stay.

    String columns are declared VARCHAR so the table can be created by any
    database that lacks Spark's default TEXT type.
    """
    types = ", ".join(f"{c} VARCHAR(4000)" for c, t in rows.dtypes if t == "string")
    writer = rows.write.mode("append").option("createTableColumnTypes", types)
    writer.jdbc(url, table, properties=properties or {})


def print_lines(rows: DataFrame, column: str = "line") -> None:
    """Print every value of ``column`` from the tasks that hold it, as a console sink does.

    Nothing is collected to the driver; on a cluster the lines go to the
    executors' standard output.
    """
    def emit(partition):
        for row in partition:
            print(row[0])
    rows.select(column).foreachPartition(emit)
