"""Mix sources to target weights by hash thresholds.

Each document has a fixed hash. A source is cut at a hash threshold so that the
documents below it add up to the source's budget. The threshold is found from
sums per hash bucket; only the bucket in which the budget runs out is split
into finer buckets. Documents are filtered by comparing hashes, never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.tables import stored

# Each level splits a bucket into this many (a power of two).
BUCKET_BITS = 10
LEVELS = 3
WHITE_SPACE = r"[ \t-\r]+"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    separators = F.regexp_count(text, F.lit(WHITE_SPACE))
    outer = F.when(text.rlike(r"^[ \t-\r]"), 1).otherwise(0) + F.when(text.rlike(r"[ \t-\r]\z"), 1).otherwise(0)
    words = separators + 1 - outer
    return F.when(text.isNull() | ~text.rlike(r"[^ \t-\r]"), 0).otherwise(words).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int) -> DataFrame:
    """Target size of each source (source, source_size, target).

    Sources in code-point order, null last, get the weights in turn and share
    ``share`` times all sizes by weight. No target exceeds ``most_repeats``
    times its source's size; the excess goes to the others by weight. With the
    sources ordered by size per weight, those up to some rank are at their limit
    and the rest split what is left, so two running sums settle all targets. The
    table has one row per source.
    """
    listed = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(listed) - 1) % len(weights) + 1).cast("int"))
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight.cast("double")) \
        .withColumn("limit", (F.col("source_size") * most_repeats).cast("double"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    table = table.withColumn("rate", left / F.sum("weight").over(onward))
    # The first source that its rate does not fill sets the rate of all later ones.
    open_rate = F.min(F.when(F.col("rate") * F.col("weight") < F.col("limit"), F.struct(
        (F.col("limit") / F.col("weight")).alias("ratio"), F.col("source").isNull().alias("last"), "source", "rate"))).over(everything)
    return table.withColumn("open_rate", open_rate["rate"]).select(
        "source", "source_size",
        F.coalesce(F.least("limit", F.col("open_rate") * F.col("weight")), F.col("limit")).alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the number of full repeats and the hash below which a document is taken once more."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    state = targets.withColumn("repeats", repeats).select(
        "*", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("next_size"))
    for level in range(1, LEVELS + 1):
        bucket = F.shiftright("place", BUCKET_BITS * (LEVELS - level))
        inside = rows.join(state.select("source_key", "prefix"), "source_key") \
            .where(F.shiftright(bucket, BUCKET_BITS) == F.col("prefix"))
        sums = inside.groupBy("source_key", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("source_key").orderBy("bucket"))
        # The boundary is the first bucket that does not fit whole into what is left of the budget.
        boundary = sums.withColumn("running", running).join(state.select("source_key", "left"), "source_key") \
            .where(F.col("running") > F.col("left")).groupBy("source_key") \
            .agg(F.min(F.struct("bucket", "size", (F.col("running") - F.col("size")).alias("spent"))).alias("boundary"))
        state = stored(state.join(boundary, "source_key", "left").select(
            "source_key", "source_size", "target", "repeats",
            (F.col("left") - F.coalesce("boundary.spent", F.lit(0))).alias("left"),
            F.coalesce("boundary.bucket", F.lit(0)).cast("long").alias("prefix"),
            F.coalesce("boundary.size", F.lit(0)).cast("long").alias("next_size")), "thresholds")
    # The last boundary bucket is taken if that brings the sum closer to the target.
    closer = (F.col("next_size") < 2 * F.col("left")).cast("long")
    return state.select("source_key", "source_size", "target", "repeats", (F.col("prefix") + closer).alias("threshold"))


def _placed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with source_key, which is never null, and place, the leading bits of the document's hash."""
    key = F.struct(F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"))
    places = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - BUCKET_BITS * LEVELS)
    return docs.select("*", key.alias("source_key"), places.alias("place"))


def _cut_sources(sized: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The stored sizes with their places, and the repeats and threshold of each source."""
    size = F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long")).alias("size")
    rows = stored(_placed(sized.select("doc_id", "source", size), seed), "sizes")
    targets = source_targets(rows, weights, share, most_repeats).select(
        F.struct(F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed")).alias("source_key"),
        "source_size", "target")
    return rows, _thresholds(rows, stored(targets, "targets"))


def _times(most_repeats: int) -> Column:
    """How often a document is taken, from its place and its source's repeats and threshold."""
    return F.least(F.col("repeats") + F.when(F.col("place") < F.col("threshold"), 1).otherwise(0), F.lit(most_repeats))


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most_repeats: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Reads doc_id, source and size (its words or tokens). Returns doc_id, size,
    source_size, target (its source's) and times, the number of repeats, from 0
    to ``most_repeats``. A document's hash depends on its doc_id and the seed
    alone, so reruns agree and a larger budget only adds documents.

    A null source is a source of its own. A null size counts as 0. Rows that
    repeat a doc_id share one hash and are taken alike within a source.
    """
    rows, cut = _cut_sources(sized, weights, share, most_repeats, seed)
    return rows.join(cut, "source_key").select(
        "doc_id", "size", "source_size", "target", _times(most_repeats).cast("long").alias("times"))


def repeat_by_mix(docs: DataFrame, size: Column, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                  most_repeats: int = 2, seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes a document of that ``size``.

    Every row is compared with its source's threshold by its own hash, so rows
    without a doc_id and rows that repeat one are taken like all others.
    """
    _, cut = _cut_sources(docs.select("doc_id", "source", size.alias("size")), weights, share, most_repeats, seed)
    rows = _placed(docs.select("doc_id", "source", F.struct(*docs.columns).alias("doc")), seed)
    return rows.join(cut, "source_key") \
        .select("doc", F.explode(F.array_repeat(F.lit(1), _times(most_repeats).cast("int")))).select("doc.*")
