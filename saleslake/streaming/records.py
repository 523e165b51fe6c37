"""Taking each log record once, however often and however late it is captured.

Positions are kept as one bit each, in blocks of consecutive offsets of a
partition. The blocks are the stream's state, so a batch touches only those its
own records fall in, and a replayed batch starts from the bits it began with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from saleslake.operators.orders import POSITION

BLOCK_OFFSETS = 1 << 16
# Tasks that look for copies, for each task that reads a batch: compressed rows take several times their size when they are sorted.
TASKS_PER_READER = 4
# Stored records in which one task looks for copies, on average.
TASK_RECORDS = 250_000


def _one_per_position(records: DataFrame, tasks: int) -> DataFrame:
    """One row of each (topic, partition, offset), found by ``tasks`` tasks if that is more than Spark's usual number."""
    usual = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (records.repartition(tasks, *POSITION) if tasks > usual else records).dropDuplicates(POSITION)


def batch_without_copies(batch: DataFrame) -> DataFrame:
    """A micro-batch with one row per position. A larger batch has more tasks, not larger ones."""
    return _one_per_position(batch, TASKS_PER_READER * batch.rdd.getNumPartitions())


def stored_without_copies(records: DataFrame) -> DataFrame:
    """Stored records with one row per position. More records have more tasks, not larger ones."""
    return _one_per_position(records, records.count() // TASK_RECORDS)


def _unseen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows at offsets whose bit isn't set yet; sets the bits of all."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(BLOCK_OFFSETS, np.uint8)
    for rows in parts:
        places = rows["offset"].to_numpy() % BLOCK_OFFSETS
        new = (seen[places] == 0) & ~pd.Series(places).duplicated().to_numpy()
        seen[places] = 1
        yield rows[new].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))


def first_captures(records: DataFrame) -> DataFrame:
    """The streamed ``records`` without those whose (topic, partition, offset) came before.

    No record is too late. Other columns must be numbers that are never null, or strings.
    """
    blocks = records.withColumn("block", F.floor(F.col("offset") / BLOCK_OFFSETS))
    return blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        _unseen, records.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
