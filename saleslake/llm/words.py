"""Words of a column of texts as 64-bit hashes, computed for many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Words are hashed from their bytes with numpy, so
tasks handle whole Arrow columns without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = b" \t\n\x0b\x0c\r"
# Bytes of text hashed at a time; bounds the temporary arrays.
BLOCK_BYTES = 1 << 20
# Bytes of text a task handles at a time, apart from single longer texts.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _byte_values(lower: bool) -> np.ndarray:
    """A random odd value for each byte, 0 for white space."""
    values = np.random.Generator(np.random.PCG64(20240301)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[list(WHITE)] = 0
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions up to ``length``."""
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, BLOCK_BYTES + 4096)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse, np.uint64)])
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        begin = 0
        while begin < batch.num_rows:
            base = ends[begin - 1] if begin else ends[0] * 0
            end = max(begin + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins (one entry more than texts).

    A null text takes no bytes.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[begins[0]:begins[-1]], begins - begins[0]


def _block_end(raw: np.ndarray, begins: np.ndarray, begin: int) -> int:
    """An end for the block at ``begin`` that cuts no word."""
    end = begin + BLOCK_BYTES
    while end < len(raw):
        white = np.flatnonzero(_VALUES[False][raw[end:end + 4096]] == 0)
        text = begins[min(np.searchsorted(begins, end), len(begins) - 1)]
        found = min(end + white[0] if len(white) else len(raw), text)
        if found < end + 4096:
            return int(found)
        end += 4096
    return len(raw)


def place_words(raw: np.ndarray, begins: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the byte at which each begins, for the result of ``text_bytes``."""
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(raw):
        end = _block_end(raw, begins, at)
        values = _VALUES[lower][raw[at:end]]
        filled = values != 0
        first = filled.copy()
        first[1:] &= ~filled[:-1]
        inner = begins[np.searchsorted(begins, at):np.searchsorted(begins, end)] - at
        first[inner] = filled[inner]
        starts = np.flatnonzero(first)
        if len(starts):
            powers, inverses = _power_tables(end - at)
            values *= powers[:end - at]
            hashes.append(mix(np.add.reduceat(values, starts) * inverses[starts]))
            places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.concatenate(places)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text.

    ``lower`` treats A-Z as a-z. Null and blank texts have no words.
    """
    raw, begins = text_bytes(texts)
    hashes, places = place_words(raw, begins, lower)
    return hashes, np.diff(np.searchsorted(places, begins))


def shingles(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words of one text, and their number per text."""
    total = max(0, len(hashes) - n + 1)
    runs = np.zeros(total, np.uint64)
    for k in range(n):
        runs = runs * np.uint64(_BASE) + hashes[k:k + total]
    ends = np.repeat(np.cumsum(counts), counts)[:total]
    return mix(runs[np.arange(n, total + n) <= ends]), np.maximum(counts - n + 1, 0)


def row_numbers(counts: np.ndarray) -> np.ndarray:
    """The text that each word or run belongs to, from the counts per text."""
    return np.repeat(np.arange(len(counts)), counts)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order and how often each occurs."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    firsts = np.flatnonzero(new)
    return values[firsts], np.diff(np.r_[firsts, len(values)])
