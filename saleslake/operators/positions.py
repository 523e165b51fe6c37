"""Global order statistics (dense positions, running maxima) without one big task.

A window ``row_number() OVER (ORDER BY ...)`` moves every row into a single
partition. Instead the rows are range-partitioned on the sort key plus a
unique tie-breaker (so even a key holding a third of the rows is split
across partitions), sorted within partitions, and numbered locally. The
per-partition row counts form a table with one row per partition, whose
running sum gives each partition's first position; it is broadcast back.

The locally numbered rows are checkpointed once, so the counts and the
positions are derived from the same physical partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.session import work_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _numbered_ranges(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted by ``keys`` (plus a tie-breaker), tagged and checkpointed.

    ``_mid`` holds the partition index (high bits) and the row's number
    within its sorted partition (low bits).
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tagged.repartitionByRange(n, *keys, F.col("_tie")).sortWithinPartitions(*keys, F.col("_tie"))
    local = ranged.withColumn("_mid", F.monotonically_increasing_id()).drop("_tie").checkpoint(eager=True)
    return local.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))


def _keys(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_positions(df: DataFrame, order: Sequence[Column | str], pos_col: str = "pos",
                   partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row when sorted by ``order``.

    Rows equal in ``order`` take consecutive positions in an unspecified order.
    """
    local = _numbered_ranges(df, _keys(order), partitions)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # One row per partition: its size is bounded by the partition count.
    numbered = local.join(F.broadcast(starts), "_part")
    return numbered.withColumn(pos_col, F.col("_start") + index + F.lit(1)).drop("_part", "_start", "_mid")


def with_running_max_before(df: DataFrame, order: Sequence[Column | str], value_col: str, out_col: str,
                            seed: Column, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` of all rows before this one in ``order``, at least ``seed``.

    ``order`` must be unique per row. Within each range partition a window
    gives the maximum of earlier rows; a running maximum over the table of
    per-partition maxima (one row per partition) adds all earlier partitions.
    """
    local = _numbered_ranges(df, _keys(order), partitions)
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = local.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_part.select("_part", F.max("_pmax").over(earlier).alias("_prior"))
    # One row per partition: its size is bounded by the partition count.
    joined = local.join(F.broadcast(prior), "_part")
    running = F.greatest(seed, F.coalesce(F.col("_prior"), seed), F.coalesce(F.max(value_col).over(within), seed))
    return joined.withColumn(out_col, running).drop("_part", "_prior", "_mid")
