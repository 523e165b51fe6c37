"""Pack tokenized documents into sequences of a fixed length by best fit.

Pieces and gaps are sorted by length and swept from long to short: every piece
length is matched with its successor, the smallest gap that holds it. If more
pieces want a gap length than there are gaps, the lower ranks get them and the
others sweep on; then the gaps are updated. Pieces of one length are alike, so
the sweeps work on the number of pieces and gaps of each length, a table bounded
by the sequence length. The placement is then carried out in parallel: each
piece looks up the place of its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.tables import stored
from saleslake.llm.vocabulary import id_memory
from saleslake.llm.words import slices

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"
END_ID = 0


def _cut(path: str, capacity: int):
    """A task that tokenizes documents, ends each with ``END_ID`` and cuts those longer than ``capacity``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = id_memory(path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in slices(batches):
            texts = [t.encode().split() for t in batch.column("text").fill_null("").to_pylist()]
            memory.learn(texts)
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = b"".join(map(memory.__getitem__, text)) + end
                rows.extend((doc_id, k, k * capacity, len(part) // 4, zlib.crc32(part)) for k, part in enumerate(
                    ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Tokenized documents in pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids_crc32."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(_cut(tokenizer_path, capacity), PIECE_SCHEMA)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, as runs (length, first rank, number, first sequence, offset).

    The pieces of a run have consecutive ranks and go to consecutive
    sequences, all at the same offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids: runs of sequences (first, number)
    sizes: list[int] = []  # of gaps, ascending
    runs, opened = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, number = gaps[size].pop()
                if number > left:
                    gaps[size].append((first + left, number - left))
                    number = left
                if not gaps[size]:
                    sizes.pop(at)
            else:
                # Sequences that take only pieces of this length are opened together.
                size, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            runs.append((length, rank, number, first, capacity - size))
            leave(size - length, first, number)
            rank, left = rank + number, left - number
    return runs


def _place(runs: list[tuple[int, int, int, int, int]]):
    """A task that gives ranked pieces their sequence and offset."""
    length, first_rank, _, first_sequence, offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    lengths, begins = np.unique(length, return_index=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.zeros(len(own), np.int64)
            for value in np.unique(own):
                k = np.searchsorted(lengths, value)
                ranks = first_rank[begins[k]:begins[k + 1] if k + 1 < len(begins) else None]
                rows = own == value
                at[rows] = begins[k] + np.searchsorted(ranks, rank[rows], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first_sequence[at] + rank - first_rank[at]), pa.array(offset[at])],
                [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Places of all documents in sequences of at most ``capacity`` token ids.

    Reads doc_id and text. Returns one row per piece: doc_id, piece, start (ids
    of the document before it), length, ids_crc32, sequence_id and offset (its
    place there, without gaps from 0). Each document ends with id 0; only longer
    documents than ``capacity`` are cut. A null text is empty and has that id
    alone. Rows that repeat a doc_id, or have none, are packed like any other.
    The tokenizer file must be at the same path on every executor.
    """
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by row number, so that equal pieces are spread over the shares too.
    share = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(shares))
    pieces = stored(token_pieces(docs, tokenizer_path, capacity).withColumn("share", share), "pieces")
    # Pieces of one length are ranked in shares: within each, then by the sizes of the shares before it.
    counts = stored(pieces.groupBy("length", "share").agg(F.count("*").alias("n")), "lengths")
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    # The pieces are already dealt and sorted by these keys; the bases grow with the shares and are never broadcast.
    ranked = pieces.withColumn("place", F.row_number().over(within)).join(bases.hint("merge"), ["length", "share"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("place") - 1).alias("rank"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    return ranked.mapInArrow(_place(best_fit_plan(totals, capacity)), PLACED_SCHEMA)
