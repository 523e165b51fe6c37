"""Remove passages that already occur in an earlier document.

The corpus is cut into blocks of documents. Each block is an index of its own
text and is matched against all other blocks in two exchanges of hashed keys.
First the blocks swap anchors, the least four-word run of each window, which
show where a document can continue text of another block. Only windows at
shared anchors are then swapped themselves with the smallest document that
holds them. Runs of repeated windows are the factors that a document copies
from earlier text, and every window of a factor is confirmed, so factors end at
the exact word.

Keys travel packed by block and key range, once per block however many of its
documents hold them, so a passage in a third of all documents stays small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored
from saleslake.llm.words import distinct, hash_words, row_numbers, shingles, slices

ANCHOR_WORDS = 4
# Keys that one task compares at a time, on average.
RANGE_KEYS = 400_000
LAST = np.iinfo(np.int64).max

BLOCK_SCHEMA = "block long, docs binary, n_words long"
CELL_SCHEMA = "block long, range int, keys binary, owners binary"
FOUND_SCHEMA = "block long, range int, found binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn runs of documents into one compressed row each."""
    first = TaskContext.get().partitionId() << 32
    for k, batch in enumerate(slices(batches)):
        _, counts = hash_words(batch.column("text"))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array([first + k]), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([counts.sum()])],
            ["block", "docs", "n_words"])


class Block:
    """Windows of a block's documents, their anchors, and the documents' ids."""

    def __init__(self, docs: bytes, window: int):
        self.batch = pa.ipc.open_stream(docs).read_next_batch()
        self.ids = self.batch.column("doc_id").fill_null(LAST).to_numpy()
        hashes, self.counts = hash_words(self.batch.column("text"))
        self.windows, self.window_counts = shingles(hashes, self.counts, window)
        size = min(ANCHOR_WORDS, window)
        runs, run_counts = shingles(hashes, self.counts, size)
        self.rows = row_numbers(self.window_counts)
        begins = (np.cumsum(run_counts) - run_counts) - (np.cumsum(self.window_counts) - self.window_counts)
        at = np.arange(len(self.windows)) + begins[self.rows]
        self.anchors = runs[at]
        for k in range(1, window - size + 1):
            np.minimum(self.anchors, runs[at + k], out=self.anchors)

    def shared_windows(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct windows at anchors that other blocks have too, and the smallest document of each."""
        anchors = distinct(self.anchors)[0][found]
        shared = np.isin(self.anchors, anchors)
        keys, place = np.unique(self.windows[shared], return_inverse=True)
        owners = np.full(len(keys), LAST)
        np.minimum.at(owners, place, self.ids[self.rows[shared]])
        return keys, owners

    def repeated(self, found_anchors: np.ndarray, found_windows: np.ndarray) -> np.ndarray:
        """Whether each window also starts in a document with a smaller id."""
        keys, _ = self.shared_windows(found_anchors)
        values, place = np.unique(self.windows, return_inverse=True)
        first = np.full(len(values), LAST)
        np.minimum.at(first, place, self.ids[self.rows])
        elsewhere = np.isin(values, keys[found_windows])
        return elsewhere[place] | (first[place] < self.ids[self.rows])


def _cells(block: int, keys: np.ndarray, owners: np.ndarray, bits: int) -> pa.RecordBatch:
    """Ascending keys of a block, packed by key range."""
    ranges = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    own, begins = np.unique(ranges, return_index=True)
    parts = list(zip(begins, [*begins[1:], len(keys)], strict=True)) if len(keys) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(own), block)), pa.array(own.astype(np.int32)),
         pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
         pa.array([owners[a:b].tobytes() for a, b in parts], pa.binary())], ["block", "range", "keys", "owners"])


def _compare(cells: pa.Table) -> pa.Table:
    """For each block's keys of one range, whether another block has the key with a smaller owner.

    Keys without owners are found if any other block has them.
    """
    cells = cells.combine_chunks()
    parts = [np.frombuffer(k, np.uint64) for k in cells.column("keys").to_pylist()]
    keys = np.concatenate(parts)
    owners = np.frombuffer(b"".join(cells.column("owners").to_pylist()), np.int64)
    values, place, number = np.unique(keys, return_inverse=True, return_counts=True)
    if len(owners):
        first = np.full(len(values), LAST)
        np.minimum.at(first, place, owners)
        found = first[place] < owners
    else:
        found = number[place] > 1
    ends = np.cumsum([len(p) for p in parts])
    packed = [np.packbits(found[b - len(p):b]).tobytes() for p, b in zip(parts, ends, strict=True)]
    return pa.table({"block": cells.column("block"), "range": cells.column("range"), "found": pa.array(packed, pa.binary())})


def _found(cells: list[dict] | None, keys: np.ndarray, bits: int) -> np.ndarray:
    """The answers of ``_compare`` in the order of the block's ascending keys."""
    if not len(keys):
        return np.zeros(0, bool)
    ranges = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    sizes = np.unique(ranges, return_counts=True)[1]
    return np.concatenate([np.unpackbits(np.frombuffer(c["found"], np.uint8), count=n).astype(bool)
                           for c, n in zip(sorted(cells, key=lambda c: c["range"]), sizes, strict=True)])


def _exchange(blocks: DataFrame, emit: Callable, purpose: str) -> DataFrame:
    """Send each block's keys to the tasks of their ranges and return the answers per block."""
    answers = blocks.mapInArrow(emit, CELL_SCHEMA).groupBy("range").applyInArrow(_compare, FOUND_SCHEMA)
    return stored(answers.groupBy("block").agg(F.collect_list(F.struct("range", "found")).alias(purpose)), purpose)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Texts without the words of ``window``-word passages that start in a document with a smaller doc_id.

    Reads doc_id and text. Returns one row per input row: doc_id, n_words,
    n_removed and text, the kept words joined by single spaces. Windows are
    judged on the input. Words are separated by ASCII white space and compared
    exactly. A null text has no words. Rows that repeat a doc_id don't affect
    each other; rows without a doc_id come after all others.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = stored(texts.mapInArrow(_pack, BLOCK_SCHEMA), "blocks")
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, total / 4 / RANGE_KEYS))))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, _ = distinct(Block(row["docs"], window).anchors)
                yield _cells(row["block"], keys, np.zeros(0, np.int64), bits)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["docs"], window)
                found = _found(row["anchors"], distinct(block.anchors)[0], bits)
                yield _cells(row["block"], *block.shared_windows(found), bits)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["docs"], window)
                found = _found(row["anchors"], distinct(block.anchors)[0], bits)
                keys, _ = block.shared_windows(found)
                repeated = block.repeated(found, _found(row["windows"], keys, bits))
                yield _kept_words(block, repeated, window)

    own = blocks.select("block", "docs")
    shared = _exchange(own, anchors, "anchors")
    known = own.join(shared, "block", "left")
    earlier = _exchange(known, windows, "windows")
    return known.join(earlier, "block", "left").mapInArrow(kept, "doc_id long, n_words long, n_removed long, text string")


def _kept_words(block: Block, repeated: np.ndarray, window: int) -> pa.RecordBatch:
    """The documents of a block without the words that repeated windows cover."""
    first_words = np.cumsum(block.counts) - block.counts
    starts = np.arange(len(repeated)) - (np.cumsum(block.window_counts) - block.window_counts)[block.rows]
    starts = (starts + first_words[block.rows])[repeated]
    change = np.zeros(block.counts.sum() + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    keep = np.cumsum(change[:-1]) == 0
    texts, removed = [], []
    for text, begin, n in zip(block.batch.column("text").fill_null("").to_pylist(), first_words, block.counts, strict=True):
        own = keep[begin:begin + n]
        texts.append(b" ".join(compress(text.encode().split(), own)).decode())
        removed.append(n - own.sum())
    return pa.RecordBatch.from_arrays(
        [block.batch.column("doc_id"), pa.array(block.counts), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
        ["doc_id", "n_words", "n_removed", "text"])
