"""Find stretches of text that repeat the same words over and over, and keep each such phrase once.

The suffixes of a text are united into classes by decreasing length of their
common prefix, as Kruskal's algorithm takes edges by weight. Each class keeps
its positions in order. When two positions become neighbours in a class and are
no further apart than their common prefix is long, the text between them
repeats: they seed a run whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.words import distinct, hash_words, mix, row_numbers, shingles, slices

RUNS = "array<struct<start:long,length:long,period:long>>"


def _sorted_suffixes(words: np.ndarray, rows: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all texts in order, text by text, and the words that each shares with the next one's start.

    ``ends`` has the end of each word's text. Suffixes are sorted by prefixes of doubling length.
    """
    n = len(words)
    own = mix(words + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    # The order of words doesn't matter, but texts must not share any.
    ranks = [np.unique(own, return_inverse=True)[1]]
    size = 1
    while ranks[-1].max() + 1 < n:
        after = np.arange(n) + size
        following = np.where(after < ends, ranks[-1][np.minimum(after, n - 1)] + 1, 0)
        ranks.append(np.unique(ranks[-1] * (n + 1) + following, return_inverse=True)[1])
        size *= 2
    order = np.argsort(ranks[-1])
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for rank in reversed(ranks):
        same = (left < ends[order[:-1]]) & (right < ends[order[1:]])
        same &= rank[np.minimum(left, n - 1)] == rank[np.minimum(right, n - 1)]
        step = np.where(same, size, 0)
        left, right, common = left + step, right + step, common + step
        size //= 2
    return order, common


def _unite(edges: Iterable[tuple[int, int, int]]) -> dict[tuple[int, int], int]:
    """Unite positions along edges (position, position, common words) of descending weight.

    Returns the start of each run by its end and period.
    """
    classes: dict[int, list[int]] = {}
    runs: dict[tuple[int, int], int] = {}
    for a, b, common in edges:
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        for x in small:
            insort(large, x)
            classes[x] = large
        if len(large) == len(small) + 1:
            classes[a] = classes[b] = large
        moved = set(small)
        for x in small:
            at = bisect_left(large, x)
            for i, j in zip(large[max(at - 1, 0):at + 1], large[max(at, 1):at + 2], strict=False):
                if j - i <= common and not (i in moved and j in moved):
                    key = (j + common, j - i)
                    runs[key] = min(i, runs.get(key, i))
    return runs


def find_runs(words: np.ndarray, counts: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Runs in texts of hashed words as rows (text, start, length, period), in this order.

    ``start`` counts from the first word of all texts.
    """
    # The first two repeats of a run share at least this many words.
    shared = min(max(least_words - q, (least_repeats - 1) * q) for q in range(1, least_words + 1))
    windows, per_text = shingles(words, counts, shared)
    texts = row_numbers(per_text)
    seen, times = distinct(mix(windows + texts.astype(np.uint64)))
    again = np.isin(mix(windows + texts.astype(np.uint64)), seen[times > 1])
    # Only texts that have so many words twice can have a run.
    candidates = np.zeros(len(counts), bool)
    candidates[texts[again]] = True
    rows = row_numbers(counts)
    places = np.flatnonzero(candidates[rows])
    if not len(places):
        return np.zeros((0, 4), np.int64)
    sizes = np.where(candidates, counts, 0)
    order, common = _sorted_suffixes(words[places], rows[places], np.cumsum(sizes)[rows[places]])
    heavy = np.flatnonzero(common >= shared)
    heavy = heavy[np.argsort(-common[heavy], kind="stable")]
    runs = _unite(zip(order[heavy].tolist(), order[heavy + 1].tolist(), common[heavy].tolist(), strict=True))
    found = np.array([(start, end - start, period) for (end, period), start in runs.items()
                      if end - start >= max(least_words, least_repeats * period)], np.int64).reshape(-1, 3)
    found = np.c_[rows[places[found[:, 0]]], places[found[:, 0]], found[:, 1:]]
    return found[np.lexsort((found[:, 3], found[:, 1]))]


def collapse_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """Texts with each repeated phrase kept once.

    A run is a stretch of words that equal those a period before, for the
    smallest such period, and that no neighbouring word continues. It has at
    least ``least_words`` words and ``least_repeats`` (2 or more) periods.

    Reads doc_id and text. Returns one row per input row: doc_id, n_words, runs
    (start, length and period in words, ordered by start and period) and text,
    the words joined by single spaces without those that a run has after its
    first period. Words are separated by ASCII white space and compared
    exactly. A null or blank text has no words and no runs.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, counts = hash_words(batch.column("text"))
            runs = find_runs(words, counts, least_words, least_repeats)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 1] + runs[:, 3], 1)
            np.add.at(change, runs[:, 1] + runs[:, 2], -1)
            keep = np.cumsum(change[:-1]) == 0
            begins = np.cumsum(counts) - counts
            texts = [b" ".join(compress(text.encode().split(), keep[a:a + n])).decode()
                     for text, a, n in zip(batch.column("text").fill_null("").to_pylist(), begins, counts, strict=True)]
            spans = pa.StructArray.from_arrays([pa.array(runs[:, 1] - begins[runs[:, 0]]), pa.array(runs[:, 2]), pa.array(runs[:, 3])],
                                               ["start", "length", "period"])
            places = pa.array(np.searchsorted(runs[:, 0], np.arange(len(counts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(places, spans), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "text"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(collapse, f"doc_id long, n_words long, runs {RUNS}, text string")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most repeats, and digests of all runs and of the text left.

    Of runs with equally many repeats the first one counts, then the one with
    the shorter period. A document without runs has nulls for it.
    """
    def more_repeats(a, b):
        gap = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(gap != 0, F.signum(gap)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])) \
            .otherwise(F.signum(a["period"] - b["period"])).cast("int")

    best = F.get(F.array_sort("runs", more_repeats), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
