"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored


def _hook(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every id (only the larger ones if asked, else the smaller ones) at its smallest neighbour."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else pairs
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    kept = moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return kept.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """For each linked id the smallest id it reaches, as (id, component).

    ``links`` has long columns a and b. Ids without a link to another id are
    left out. Each round joins neighbours to their smallest common neighbour,
    which needs a number of rounds in the logarithm of the longest chain;
    every round's pairs are written, so none is repeated after a failure.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        pairs = stored(_hook(_hook(pairs, True), False), "links")
