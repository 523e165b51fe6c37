"""Exact duplicate documents by a tree merge of sorted digest runs.

Every partition starts with a sorted run of text digests. In each round the
partitions form groups of ``FAN_IN``; the members of a group split their runs
by one digit of the digest, swap the parts and merge what they get. After the
last round each partition holds one slice of the digest space, merged over all
input. Each merge keeps one row per text, so copies shrink from round to round
and no partition ever receives all rows of a frequent text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored
from saleslake.llm.words import slices

FAN_IN = 8
RUN_SCHEMA = "holder int, digest string, n_bytes long, keep_id long, group_size long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 and length of each text with A-Z lower-cased; a null text counts as empty."""
    for batch in slices(batches):
        texts = pc.ascii_lower(batch.column("text").fill_null("")).cast(pa.large_binary()).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
             pa.array([len(t) for t in texts], pa.int64())], ["doc_id", "digest", "n_bytes"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted runs: of neighbouring rows of the same text keep the largest id and the summed size.

    Rows are the same text only if both the digest and the length agree.
    """
    names = ["holder", "digest", "n_bytes", "keep_id", "group_size"]
    last = None
    for batch in batches:
        merged = []
        for row in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            if last and row[:3] == last[:3]:
                ids = [i for i in (last[3], row[3]) if i is not None]
                last = (*last[:3], max(ids, default=None), last[4] + row[4])
            else:
                if last:
                    merged.append(last)
                last = row
        yield _run_batch(merged)
    if last:
        yield _run_batch([last])


def _run_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"holder": pa.int32(), "digest": pa.string(), "n_bytes": pa.int64(), "keep_id": pa.int64(),
             "group_size": pa.int64()}
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def merged_runs(digests: DataFrame, partitions: int) -> DataFrame:
    """One row per text (digest, n_bytes, keep_id, group_size), merged in log(partitions) rounds."""
    rounds = 1
    while FAN_IN ** rounds < partitions:
        rounds += 1
    holders = FAN_IN ** rounds
    runs = digests.select((F.spark_partition_id() % holders).alias("holder"), "digest", "n_bytes",
                          F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    runs = runs.sortWithinPartitions("holder", "digest", "n_bytes").mapInArrow(_merge, RUN_SCHEMA)
    # The digest's own place in the digest space, one digit of which is settled per round.
    place = F.conv(F.substring("digest", 1, 12), 16, 10).cast("long") % holders
    for turn in range(rounds):
        unit = FAN_IN ** turn
        digit = (F.floor(F.col("holder") / unit) % FAN_IN) * unit
        wanted = (F.floor(place / unit) % FAN_IN) * unit
        runs = runs.withColumn("holder", (F.col("holder") - digit + wanted).cast("int")) \
            .repartition(partitions, "holder").sortWithinPartitions("holder", "digest", "n_bytes") \
            .mapInArrow(_merge, RUN_SCHEMA)
    return runs.drop("holder")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays of those with equal texts, where A-Z equal a-z.

    Reads doc_id and text. Returns one row per input row: doc_id, keep_id (the
    largest doc_id of the equal texts), group_size, kept and text_sha256 (of the
    lower-cased text). A null text counts as empty. Rows without a doc_id are
    kept only if no equal text has one. Rows that repeat the kept doc_id with
    the same text are all kept.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                     .mapInArrow(_digests, "doc_id long, digest string, n_bytes long"), "digests")
    groups = merged_runs(digests, partitions).where("group_size > 1")
    return digests.join(groups, ["digest", "n_bytes"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
