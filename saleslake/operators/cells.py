"""A keyed cell table kept as a long DataFrame.

Rows are ``(row_key, family, qualifier, value, version)``; a cell is
``(row_key, family, qualifier)`` and its current value is the one with the
greatest version. Writes are appended as new versions and resolved on
read, so every operation is a set-at-a-time shuffle on the cell key rather
than a lookup per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.positions import with_positions

CELL = ("row_key", "family", "qualifier")
CELL_COLUMNS = (*CELL, "value", "version")


def table_exists(spark, name: str) -> bool:
    """True when the catalog has table ``name``."""
    return spark.catalog.tableExists(name)


def ensure_table(spark, name: str, location: str | None = None) -> None:
    """Create the cell table ``name`` only if it is absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (row_key STRING, family STRING, qualifier STRING, "
              f"value STRING, version BIGINT) USING parquet{where}")


def ensure_tables(spark, names: Sequence[str]) -> DataFrame:
    """Create those of the cell tables that are absent.

    Returns one row per distinct name: table_name, created (by this call) and
    records, the table's number of rows. Existing tables stay as they are.
    """
    report = []
    for name in dict.fromkeys(names):
        created = not table_exists(spark, name)
        ensure_table(spark, name)
        report.append((name, created, spark.table(name).count()))
    return spark.createDataFrame(report, "table_name STRING, created BOOLEAN, records BIGINT")


def current_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell; exact repeats collapse to one row."""
    latest = cells.groupBy(*CELL).agg(F.max_by(F.struct("value", "version"), "version").alias("_c"))
    return latest.select(*CELL, "_c.value", "_c.version")


def upsert_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply cell writes: each written cell takes its newest write, other cells survive.

    On equal versions a write beats the stored value, and among writes the
    greater value (by code point) wins, so applying the same writes twice
    gives the same table.
    """
    stored = cells.select(*CELL_COLUMNS, F.lit(0).alias("_src"))
    written = puts.select(*CELL_COLUMNS, F.lit(1).alias("_src"))
    both = stored.unionByName(written)
    best = both.groupBy(*CELL).agg(
        F.max_by(F.struct("value", "version"), F.struct("version", "_src", "value")).alias("_c"))
    return best.select(*CELL, "_c.value", "_c.version")


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Current cells of every row whose key is in ``keys`` (one column ``row_key``)."""
    return current_cells(cells).join(keys.select("row_key").distinct(), "row_key", "left_semi")


def scan_cells(cells: DataFrame) -> DataFrame:
    """Current cells with their 1-based position in byte order of (row_key, family, qualifier)."""
    ordered = with_positions(current_cells(cells), list(CELL), "pos")
    return ordered.select("pos", *CELL_COLUMNS)


def cell_versions(cells: DataFrame, n: int = 1) -> DataFrame:
    """The newest ``n`` distinct versions of every cell, ranked from 1 (newest).

    A version holds one value, so a repeated version is an exact copy and
    whole-row distinct removes it. The ``rank <= n`` filter lets Spark keep
    only ``n`` rows per cell in each task before the shuffle, so a cell with
    very many versions is never sorted in one task.
    """
    versions = cells.select(*CELL, "version", "value").distinct()
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    ranked = versions.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(*CELL, "rank", "version", "value")


def value_periods(cells: DataFrame, puts: DataFrame, family: str, qualifier: str) -> DataFrame:
    """(row_key, valid_from, valid_to, value): which value each row's cell held from when to when.

    Periods follow from the versions of stored cells and writes, chosen as in
    :func:`upsert_cells` where versions are equal. Consecutive writes of one
    value make one period, which ends where the next begins; the last has no end.

    Repeated values are dropped within each day first, so that a cell written
    very often brings only its changes to the window over all its versions.
    """
    chosen = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    writes = cells.where(chosen).select("row_key", "version", "value", F.lit(0).alias("_src")).unionByName(
        puts.where(chosen).select("row_key", "version", "value", F.lit(1).alias("_src")))
    values = writes.groupBy("row_key", "version").agg(F.max(F.struct("_src", "value"))["value"].alias("value"))

    def changes(rows: DataFrame, window: Window) -> DataFrame:
        before = F.lag(F.struct("value")).over(window)
        return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct("value"))).drop("_before")
    by_day = Window.partitionBy("row_key", F.floor(F.col("version") / 86_400_000)).orderBy("version")
    by_row = Window.partitionBy("row_key").orderBy("version")
    return changes(changes(values, by_day), by_row).select(
        "row_key", F.col("version").alias("valid_from"), F.lead("version").over(by_row).alias("valid_to"), "value")


def row_maps(cells: DataFrame, keys: DataFrame, family: str = "colFmly",
             qualifiers: Sequence[str] | None = None, key_col: str = "city_code") -> DataFrame:
    """One row per key: a map from qualifier to current value within ``family``.

    Only ``qualifiers`` are kept when given. A key without cells gets an
    empty map, never null.
    """
    chosen = cells.where(F.col("family") == family)
    if qualifiers is not None:
        chosen = chosen.where(F.col("qualifier").isin(list(qualifiers)))
    current = current_cells(chosen)
    maps = current.groupBy(F.col("row_key").alias(key_col)).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("qualifier", "value")))).alias("_m"))
    joined = keys.select(key_col).distinct().join(maps, key_col, "left")
    empty = F.create_map().cast("map<string,string>")
    return joined.select(key_col, F.coalesce(F.col("_m"), empty).alias("cells"))


def put_lines(dimension: DataFrame, table: str = "city", family: str = "colFmly") -> DataFrame:
    """Shell ``put`` lines loading a (city_code, city_name) dimension into a cell table.

    Two lines per city, for qualifiers ``city_cd`` and ``city_nm``; code and
    name are inserted as they are.
    """
    pairs = dimension.select("city_code", F.inline(F.array(
        F.struct(F.lit("city_cd").alias("qualifier"), F.col("city_code").alias("_v")),
        F.struct(F.lit("city_nm").alias("qualifier"), F.col("city_name").alias("_v")))))
    line = F.concat(F.lit(f"put '{table}','"), F.col("city_code"), F.lit(f"','{family}:"),
                    F.col("qualifier"), F.lit("','"), F.col("_v"), F.lit("'"))
    return pairs.select("city_code", "qualifier", line.alias("line"))


def dimension_cells(dimension: DataFrame, version: int, family: str = "colFmly") -> DataFrame:
    """The ``city_cd`` and ``city_nm`` cells a dimension load writes, at ``version``."""
    pairs = dimension.select("city_code", F.inline(F.array(
        F.struct(F.lit("city_cd").alias("qualifier"), F.col("city_code").alias("value")),
        F.struct(F.lit("city_nm").alias("qualifier"), F.col("city_name").alias("value")))))
    return pairs.select(F.col("city_code").alias("row_key"), F.lit(family).alias("family"),
                        "qualifier", "value", F.lit(version).cast("bigint").alias("version"))


def compact_versions(rows: DataFrame, key: list[str], value_cols: list[str],
                     version_col: str = "version") -> DataFrame:
    """The newest version of every key of an append-only versioned table.

    Long-running upsert streams append one version per write; writing this
    result to a new folder and reading from there keeps reads proportional
    to the number of keys instead of the number of writes.
    """
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*value_cols, version_col), version_col).alias("_v"))
    return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in (*value_cols, version_col)])
