"""Remove byte strings that occur more than once anywhere in the corpus.

Suffixes of the texts are put in order only through their first ``depth``
bytes, by a radix sort whose most significant digits come first. Suffixes that
are equal through that depth are the repeated strings.

A pass deals suffixes by a digit, and those that share it with no other suffix
leave. Neighbouring suffixes share most of their bytes, so the first pass
handles them in runs: its digits are the least 32-byte piece within the first
``depth`` bytes, and all bytes of the run of suffixes around that piece. Equal
runs are settled at once. Only where runs around the same piece differ, as at
the edges of a passage, does the last pass deal single suffixes, once per
different run however often it was copied.

Texts are held in blocks. Digits travel as sorted hashes, packed by block and
range of digits, and come back as one bit each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored, stored_in_buckets
from saleslake.llm.words import distinct, mix, slices, text_bytes

PIECE_BYTES = 32
# Digits that one task sorts at a time, on average.
RANGE_DIGITS = 400_000
# Suffixes whose pieces are compared at a time; bounds the temporary arrays.
STEP = 1 << 18

BLOCK_SCHEMA = "block long, docs binary, n_runs long"
DIGIT_SCHEMA = "block long, range int, digits binary, runs binary"
ANSWER_SCHEMA = "block long, range int, repeated binary, open binary, n_open long"

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, 5, np.uint64) * np.uint64(2) + np.uint64(1)
_ONE = np.uint64(1)


def _least_pieces(raw: np.ndarray, depth: int) -> np.ndarray:
    """For each string of ``depth`` bytes, where its first least piece begins."""
    found, width, low = [np.zeros(0, np.int64)], depth - PIECE_BYTES + 1, np.uint64((1 << 20) - 1)
    for begin in range(0, len(raw) - depth + 1, STEP):
        part = np.r_[raw[begin:begin + STEP + depth - 1], np.zeros(8, np.uint8)]
        eights = np.zeros(len(part) - 8, np.uint64)
        for k in range(min(8, len(eights))):
            eights[k::8] = np.frombuffer(part[k:k + (len(part) - k) // 8 * 8].tobytes(), np.uint64)[:len(eights[k::8])]
        size = len(eights) - PIECE_BYTES + 1
        order = mix(sum(eights[8 * k:8 * k + size] * _FACTORS[k] for k in range(PIECE_BYTES // 8)))
        least, step = (order & ~low) | np.arange(size, dtype=np.uint64), 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        count = size - width + 1
        found.append((np.minimum(least[:count], least[width - step:][:count]) & low).astype(np.int64) + begin)
    return np.concatenate(found)


def _hash_strings(raw: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` (at least 8) bytes from each place on."""
    hashes = np.zeros(len(begins), np.uint64)
    for at in range(0, len(begins), 1 << 15):
        rows = sliding_window_view(raw, length)[begins[at:at + (1 << 15)]]
        words = np.ascontiguousarray(rows[:, :length // 8 * 8]).view(np.uint64)
        value = np.ascontiguousarray(rows[:, -8:]).view(np.uint64)[:, 0]
        for k in range(words.shape[1]):
            value = mix(value * _FACTORS[4] + words[:, k])
        hashes[at:at + (1 << 15)] = value
    return hashes


class Block:
    """Documents of a block and the runs of suffixes around each least piece."""

    def __init__(self, docs: bytes | pa.RecordBatch, depth: int):
        self.batch = docs if isinstance(docs, pa.RecordBatch) else pa.ipc.open_stream(docs).read_next_batch()
        self.raw, self.begins = text_bytes(self.batch.column("text"))
        self.depth = depth
        long = np.flatnonzero(np.diff(self.begins) >= depth)
        inside = np.zeros(len(self.raw) + 1, np.int32)
        inside[self.begins[long]] += 1
        inside[self.begins[long + 1] - depth + 1] -= 1
        suffixes = np.flatnonzero(np.cumsum(inside))
        piece = _least_pieces(self.raw, depth)[suffixes] if len(suffixes) else suffixes
        new = np.flatnonzero(np.diff(piece, prepend=-1))
        self.first, self.last = suffixes[new], suffixes[np.r_[new[1:], len(suffixes)][:len(new)] - 1]
        self.piece = piece[new]

    def run_digits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different digits (piece, run) in ascending order, and the number of each run of suffixes among them.

        The lowest bit of a run's digit tells whether the block has it more than once.
        """
        pieces = _hash_strings(self.raw, self.piece, PIECE_BYTES)
        ends = _hash_strings(self.raw, self.first, self.depth) * _FACTORS[0] + _hash_strings(self.raw, self.last, self.depth)
        runs = mix(mix(ends) + (self.piece - self.first).astype(np.uint64) * _FACTORS[1]
                   + (self.last - self.first).astype(np.uint64)) & ~_ONE
        order = np.lexsort((runs, pieces))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(pieces[order]) != 0) | (np.diff(runs[order]) != 0)
        number = np.zeros(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        firsts = order[new]
        return pieces[firsts], runs[firsts] | (np.bincount(number, minlength=len(firsts)) > 1), number

    def open_suffixes(self, number: np.ndarray, is_open: np.ndarray) -> np.ndarray:
        """The suffixes of the open runs, each run taken once."""
        firsts = np.unique(number, return_index=True)[1][is_open]
        return _spread(self.first[firsts], self.last[firsts])


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each first to its last."""
    sizes = last - first + 1
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


def _suffix_digits(hashes: np.ndarray) -> np.ndarray:
    """Different hashes in ascending order; the lowest bit tells whether one occurs more than once."""
    values, counts = distinct(hashes & ~_ONE)
    return values | (counts > 1)


def _sort_runs(parts: pa.Table) -> pa.Table:
    """Which runs repeat, and which are open: one of each kind, where kinds around a piece differ and one is single."""
    pieces, runs = (np.concatenate([np.frombuffer(v, np.uint64) for v in parts.column(c).to_pylist()]) for c in ("digits", "runs"))
    order = np.lexsort((runs, pieces))
    new_piece = np.diff(pieces[order], prepend=~pieces[order[:1]]) != 0
    new_run = new_piece | (np.diff(runs[order] >> _ONE, prepend=_ONE) != 0)
    run, piece = np.cumsum(new_run) - 1, np.cumsum(new_piece) - 1
    repeated = np.bincount(run, 1 + (runs[order] & _ONE)) > 1
    piece_of_run = piece[new_run]
    unsettled = (np.bincount(piece_of_run) > 1) & (np.bincount(piece_of_run, ~repeated) > 0)
    answers = np.zeros((2, len(order)), bool)
    answers[0, order] = repeated[run]
    answers[1, order] = new_run & unsettled[piece]
    return _answers(parts, "digits", *answers)


def _sort_suffixes(parts: pa.Table) -> pa.Table:
    """Which suffixes repeat."""
    digits = np.concatenate([np.frombuffer(v, np.uint64) for v in parts.column("digits").to_pylist()])
    _, place = np.unique(digits >> _ONE, return_inverse=True)
    repeated = (np.bincount(place, 1 + (digits & _ONE)) > 1)[place]
    return _answers(parts, "digits", repeated, np.zeros(len(digits), bool))


def _answers(parts: pa.Table, column: str, repeated: np.ndarray, is_open: np.ndarray) -> pa.Table:
    ends = np.cumsum([len(v) // 8 for v in parts.column(column).to_pylist()])
    cuts = list(zip(np.r_[0, ends[:-1]], ends, strict=True))
    return pa.table({"block": parts.column("block"), "range": parts.column("range"),
                     "repeated": pa.array([np.packbits(repeated[a:b]).tobytes() for a, b in cuts], pa.binary()),
                     "open": pa.array([np.packbits(is_open[a:b]).tobytes() for a, b in cuts], pa.binary()),
                     "n_open": pa.array([int(is_open[a:b].sum()) for a, b in cuts], pa.int64())})


def _range_sizes(digits: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranges (leading ``bits``) that ascending digits fall in, and how many do."""
    return np.unique((digits >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(digits), np.int32), return_counts=True)


def _packed(block: int, digits: np.ndarray, runs: np.ndarray, bits: int) -> pa.RecordBatch:
    """Ascending digits of a block, one row per range."""
    ranges, sizes = _range_sizes(digits, bits)
    cuts = list(zip(np.cumsum(sizes) - sizes, np.cumsum(sizes), strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(ranges), block)), pa.array(ranges), pa.array([digits[a:b].tobytes() for a, b in cuts], pa.binary()),
         pa.array([runs[a:b].tobytes() for a, b in cuts], pa.binary())], ["block", "range", "digits", "runs"])


def _unpacked(answers: list[dict] | None, digits: np.ndarray, bits: int, name: str) -> np.ndarray:
    """The bits that came back, in the order of the block's digits."""
    if not len(digits):
        return np.zeros(0, bool)
    sizes = _range_sizes(digits, bits)[1]
    return np.concatenate([np.unpackbits(np.frombuffer(a[name], np.uint8), count=n).astype(bool)
                           for a, n in zip(sorted(answers, key=lambda a: a["range"]), sizes, strict=True)])


def _pack_documents(depth: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(slices(batches)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
            bytes_of_text = len(text_bytes(batch.column("text"))[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + k]), pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                 pa.array([2 * bytes_of_text // (depth - PIECE_BYTES + 2)])], ["block", "docs", "n_runs"])
    return pack


def _bits(total: int | None) -> int:
    return max(0, math.ceil(math.log2(max(1, (total or 0) / RANGE_DIGITS))))


def _sorted_by_range(digits: DataFrame, sort: Callable, purpose: str) -> DataFrame:
    """Sort the digits of each range and return the answers per block."""
    answers = digits.groupBy("range").applyInArrow(sort, ANSWER_SCHEMA)
    return stored(answers.groupBy("block").agg(F.collect_list(F.struct("range", "repeated", "open")).alias(purpose),
                                               F.sum("n_open").alias("n_open")), purpose)


def remove_repeated_strings(docs: DataFrame, depth: int = 200) -> DataFrame:
    """Texts without the bytes of ``depth``-byte strings that start at two or more places of the corpus.

    Reads doc_id and text. Returns one row per input row: doc_id, n_bytes,
    spans (start and length of each removed stretch, in bytes of the UTF-8
    text) and kept, the remaining bytes, which may cut a character. Both places
    may lie in one document and may overlap; strings never cross documents and
    are judged on the input. A null text is empty. Rows that repeat a document
    lose all text of at least ``depth`` bytes. ``depth`` is 32 or more.
    """
    if depth < PIECE_BYTES:
        raise ValueError(f"depth must be at least {PIECE_BYTES}")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = stored_in_buckets(texts.mapInArrow(_pack_documents(depth), BLOCK_SCHEMA), "block", "blocks")
    run_bits = _bits(blocks.agg(F.sum("n_runs")).first()[0])

    def deal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pieces, runs, _ = Block(row["docs"], depth).run_digits()
                yield _packed(row["block"], pieces, runs, run_bits)

    own = blocks.select("block", "docs")
    runs = _sorted_by_range(own.mapInArrow(deal_runs, DIGIT_SCHEMA), _sort_runs, "runs")
    # A run has about half as many suffixes as a string has places for a piece.
    suffix_bits = _bits((runs.agg(F.sum("n_open")).first()[0] or 0) * (depth - PIECE_BYTES + 2) // 2)

    def open_suffixes(row: dict) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
        """The block, its runs that repeat, its suffixes in open runs and their hashes."""
        block = Block(row["docs"], depth)
        pieces, _, number = block.run_digits()
        repeated, is_open = (_unpacked(row["runs"], pieces, run_bits, name) for name in ("repeated", "open"))
        suffixes = block.open_suffixes(number, is_open)
        return block, repeated[number], suffixes, _hash_strings(block.raw, suffixes, depth)

    def deal_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _packed(row["block"], _suffix_digits(open_suffixes(row)[3]), np.zeros(0, np.uint64), suffix_bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, settled, suffixes, hashes = open_suffixes(row)
                digits = _suffix_digits(hashes)
                repeated = _unpacked(row["suffixes"], digits, suffix_bits, "repeated")
                found = suffixes[repeated[np.searchsorted(digits >> _ONE, hashes >> _ONE)]]
                yield _without(block, np.union1d(found, _spread(block.first[settled], block.last[settled])))

    known = own.join(runs.drop("n_open"), "block", "left")
    suffixes = _sorted_by_range(known.mapInArrow(deal_suffixes, DIGIT_SCHEMA), _sort_suffixes, "suffixes")
    return known.join(suffixes.drop("n_open"), "block", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary")


def _without(block: Block, repeated: np.ndarray) -> pa.RecordBatch:
    """The documents of a block without the strings at the given places, which ascend."""
    doc = np.searchsorted(block.begins, repeated, "right")
    new = np.ones(len(repeated), bool)
    new[1:] = (np.diff(repeated) > block.depth) | (np.diff(doc) != 0)
    start, end = repeated[new], repeated[np.r_[np.flatnonzero(new)[1:], len(repeated)][:new.sum()] - 1] + block.depth
    change = np.zeros(len(block.raw) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    keep = np.cumsum(change[:-1]) == 0
    kept_begins = np.r_[0, np.cumsum(keep)][block.begins].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(block.begins) - 1,
                                 [None, pa.py_buffer(kept_begins), pa.py_buffer(block.raw[keep])])
    texts = np.searchsorted(block.begins, start, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(start - block.begins[texts]), pa.array(end - start)], ["start", "length"])
    places = np.searchsorted(texts, np.arange(len(block.begins))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [block.batch.column("doc_id"), pa.array(np.diff(block.begins)), pa.ListArray.from_arrays(pa.array(places), spans), kept],
        ["doc_id", "n_bytes", "spans", "kept"])
