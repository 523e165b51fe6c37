"""Batch jobs over the city cell table and its incoming writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import session as S
from saleslake.operators import cells as C
from saleslake.operators import orders as O
from saleslake.sources.tables import read_table


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    S.prepare(spark)
    return read_table(spark, folder, name)


def _order_city_codes(spark: SparkSession, folder: str) -> DataFrame:
    rows = O.distinct_records(O.accepted_orders(_read(spark, folder, "order_log")).select(*O.POSITION, "city_code"))
    return rows.select("city_code").distinct()


def get_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells of the cities that receive writes."""
    keys = _read(spark, folder, "city_puts").select("row_key")
    return C.get_rows(_read(spark, folder, "city_cells"), keys)


def scan_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every current cell of the city table with its position in byte order of the key."""
    return C.scan_cells(_read(spark, folder, "city_cells"))


def cell_versions(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The newest ``n`` versions of every cell of the city table."""
    return C.cell_versions(_read(spark, folder, "city_cells"), n)


def row_map(spark: SparkSession, folder: str) -> DataFrame:
    """Family colFmly of every city row the accepted orders use, as a map."""
    return C.row_maps(_read(spark, folder, "city_cells"), _order_city_codes(spark, folder))


def row_map_columns(spark: SparkSession, folder: str, qualifiers=("city_cd", "city_nm")) -> DataFrame:
    """Like :func:`row_map`, keeping only the listed qualifiers."""
    return C.row_maps(_read(spark, folder, "city_cells"), _order_city_codes(spark, folder),
                      qualifiers=list(qualifiers))


def ensure_table(spark: SparkSession, folder: str, names: Sequence[str] = ("city", "sale_statistic")) -> DataFrame:
    """Load the city cells into a new store as table ``city``, then create the tables that jobs write to and it lacks.

    The store is a database of its own in the work folder; created tables stay there for later writes.
    """
    cells = _read(spark, folder, "city_cells")
    store = f"cells_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {store} LOCATION '{S.work_dir(spark, store)}'")
    cells.write.saveAsTable(f"{store}.city")
    report = C.ensure_tables(spark, [f"{store}.{name}" for name in names])
    return report.withColumn("table_name", F.substring_index("table_name", ".", -1))


def upsert_cells(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply city_puts to city_cells and write the updated table to ``target``.

    The written table is read back, so later steps start from stored data.
    """
    updated = C.upsert_cells(_read(spark, folder, "city_cells"), _read(spark, folder, "city_puts"))
    target = target or S.work_dir(spark, "city_cells")
    updated.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def city_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each city code carried a name, from the stored cells and the incoming writes."""
    periods = C.value_periods(_read(spark, folder, "city_cells"), _read(spark, folder, "city_puts"), O.CITY_FAMILY, O.CITY_NAME_QUALIFIER)
    return periods.select(F.col("row_key").alias("city_code"), "valid_from", "valid_to", F.col("value").alias("city_name"))


def enrich_with_refreshed_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders named from the city dimension after the incoming writes."""
    refreshed = C.upsert_cells(_read(spark, folder, "city_cells"), _read(spark, folder, "city_puts"))
    rows = O.distinct_records(O.accepted_orders(_read(spark, folder, "order_log")).select(
        *O.POSITION, "id", "city_code", "city_name"))
    enriched = O.enrich_city(rows, O.latest_city_names(refreshed))
    return enriched.select(*O.POSITION, "id", "city_code", "city_name", "dim_hit")


# Reference SQL over the same tables (views named after them), in DuckDB's dialect.
CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM city_cells GROUP BY row_key, family, qualifier
"""

SCANNED_CELLS_SQL = """
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS pos, row_key, family, qualifier, value, version
FROM (""" + CURRENT_CELLS_SQL + """)
"""

WRITTEN_KEY_CELLS_SQL = """
SELECT * FROM (""" + CURRENT_CELLS_SQL + """) WHERE row_key IN (SELECT row_key FROM city_puts)
"""

NEWEST_VERSIONS_SQL = """
SELECT row_key, family, qualifier, CAST(1 AS INTEGER) AS rank, max(version) AS version,
       arg_max(value, version) AS value
FROM city_cells GROUP BY row_key, family, qualifier
"""

UPSERTED_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version
FROM (SELECT row_key, family, qualifier, value, version, 0 AS src FROM city_cells
      UNION ALL SELECT row_key, family, qualifier, value, version, 1 AS src FROM city_puts)
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                           ORDER BY version DESC, src DESC, value DESC) = 1
"""

CITY_NAME_PERIODS_SQL = """
WITH writes AS (SELECT row_key, version, value, 0 AS src FROM city_cells WHERE family = 'colFmly' AND qualifier = 'city_nm'
                UNION ALL
                SELECT row_key, version, value, 1 AS src FROM city_puts WHERE family = 'colFmly' AND qualifier = 'city_nm'),
     chosen AS (SELECT * FROM writes
                QUALIFY row_number() OVER (PARTITION BY row_key, version ORDER BY src DESC, value DESC) = 1),
     changes AS (SELECT * FROM chosen QUALIFY lag(value) OVER (PARTITION BY row_key ORDER BY version) IS DISTINCT FROM value)
SELECT row_key AS city_code, version AS valid_from, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to,
       value AS city_name
FROM changes
"""
