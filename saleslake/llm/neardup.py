"""Near-duplicate documents by one-permutation MinHash with banded buckets.

Each document is the set of its distinct word shingles. The shingle hashes are
dealt over bins, the smallest of each bin forms the signature, and empty bins
copy a filled one picked by a fixed random sequence (optimal densification).
Documents that agree in a whole band of bins share a bucket. A bucket emits
edges from one member, its centre, to the others, never all pairs, and each
edge is confirmed on the full shingle sets. Members that this leaves outside
their bucket's largest component are compared with the bucket's other members
in blocks of bounded size, so that no link is missed for lack of a common centre.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.components import component_labels
from saleslake.llm.tables import stored
from saleslake.llm.words import hash_words, mix, row_numbers, shingles, slices

BAND_ROWS = 4
BANDS = 32
BINS = BAND_ROWS * BANDS
# Documents of a bucket that one task compares at a time.
BLOCK_DOCS = 400

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's ``n``-word shingles in ascending order, and their number per text.

    A text of fewer words has its whole word sequence as its only shingle.
    """
    hashes, counts = hash_words(texts, lower=True)
    runs, run_counts = shingles(hashes, counts, n)
    rows = row_numbers(run_counts)
    for length in range(1, n):
        few = np.flatnonzero(counts == length)
        firsts = (np.cumsum(counts) - counts)[few]
        whole = np.full(len(few), length, np.uint64)
        for k in range(length):
            whole = mix(whole ^ hashes[firsts + k])
        runs, rows = np.r_[runs, whole], np.r_[rows, few]
    order = np.lexsort((runs, rows))
    runs, rows = runs[order], rows[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    return runs[new], np.bincount(rows[new], minlength=len(counts))


def signatures(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One-permutation MinHash signatures of non-empty sets, one row of ``BINS`` values each."""
    rows, bins = row_numbers(counts), (runs >> np.uint64(64 - (BINS - 1).bit_length())).astype(np.int64)
    first = np.ones(len(runs), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (bins[1:] != bins[:-1])
    values, filled = np.zeros((len(counts), BINS), np.uint64), np.zeros((len(counts), BINS), bool)
    values[rows[first], bins[first]], filled[rows[first], bins[first]] = runs[first], True
    row, empty = np.nonzero(~filled)
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mix((empty + BINS * attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, donor]
        values[row[found], empty[found]] = values[row[found], donor[found]]
        row, empty = row[~found], empty[~found]
    return values


def _signature_rows(n: int, least: int):
    """A task that turns (doc_id, text) into signature rows; sets under ``least`` shingles get no bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, counts = shingle_sets(batch.column("text"), n)
            ends = np.cumsum(counts)
            sums = [np.r_[np.uint64(0), np.cumsum(mix(runs ^ np.uint64(seed)))] for seed in (1, 2)]
            set_a, set_b = ((s[ends] - s[ends - counts]).view(np.int64) for s in sums)
            large = counts >= least
            values = signatures(runs[np.repeat(large, counts)], counts[large]).reshape(-1, BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(BAND_ROWS):
                keys = mix(keys ^ values[:, :, k])
            offsets = np.r_[0, np.cumsum(large * BANDS)].astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(keys).view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(set_a), pa.array(set_b), bands],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _similar(n: int, percent: int):
    """A task that keeps the pairs (a, b, text_a, text_b) whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in slices(batches, "text_a"):
            for batch in slices(iter([whole]), "text_b"):
                (left, n_left), (right, n_right) = (shingle_sets(batch.column(c), n) for c in ("text_a", "text_b"))
                runs = np.r_[left, right]
                rows = np.r_[row_numbers(n_left), row_numbers(n_right)]
                order = np.lexsort((runs, rows))
                runs, rows = runs[order], rows[order]
                twice = (runs[1:] == runs[:-1]) & (rows[1:] == rows[:-1])
                common = np.bincount(rows[1:][twice], minlength=len(n_left))
                keep = (common > 0) & (100 * common >= percent * (n_left + n_right - common))
                yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _star_edges(members: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) from each bucket's centre, its smallest id, to its other members."""
    centres = members.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("centre"))
    alike = 100 * F.least("n_shingles", "centre.n_shingles") >= percent * F.greatest("n_shingles", "centre.n_shingles")
    return members.join(centres, "bucket").where((F.col("node") != F.col("centre.node")) & alike) \
        .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct()


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets whose documents are still in several components, dealt over pairs of blocks.

    A document outside the bucket's largest component asks (``asks``) and
    meets every block of the bucket; all documents answer to every block that asks.
    """
    placed = members.join(labels.withColumnRenamed("id", "node"), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    # The centre has met all members, so a bucket of two documents is settled.
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"),
                                        F.count("*").alias("components")).where("components > 1 and n > 2")
    answering = F.ceil(F.col("n") / BLOCK_DOCS)
    asking = F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_DOCS)
    place = F.xxhash64("node")

    def dealt(rows: DataFrame, own: str, count: Column, other: str, others: Column, asks: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), others - 1))
        return rows.select("bucket", F.pmod(place, count).alias(own), every.alias(other),
                           F.lit(asks).alias("asks"), "node", "component")

    members = placed.join(mixed, "bucket")
    return dealt(members, "answering", answering, "asking", asking, False).unionByName(
        dealt(members.where("component != largest.component"), "asking", asking, "answering", answering, True))


def _links_in_block(n: int, percent: int):
    """A task that finds the similar pairs of different components between asking and answering documents."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        asks = block.column("asks").to_numpy()
        nodes, components = block.column("node").to_numpy(), block.column("component").to_numpy()
        found_a, found_b = [], []
        if asks.any():
            runs, counts = shingle_sets(block.column("text").combine_chunks(), n)
            ends = np.cumsum(counts)
            answering = np.flatnonzero(~asks)
            pool, sizes = runs[np.repeat(~asks, counts)], counts[~asks]
            begins = np.cumsum(sizes) - sizes
            for i in np.flatnonzero(asks):
                own = runs[ends[i] - counts[i]:ends[i]]
                same = own[np.minimum(np.searchsorted(own, pool), len(own) - 1)] == pool
                common = np.add.reduceat(same.astype(np.int64), begins)
                near = (100 * common >= percent * (counts[i] + sizes - common)) & (components[answering] != components[i])
                found_a.append(np.full(near.sum(), nodes[i]))
                found_b.append(nodes[answering[near]])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (found_a, found_b))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets that are at least ``percent`` % alike (Jaccard).

    Reads doc_id and text. Returns one row per document: doc_id, n_shingles,
    component_id (smallest doc_id reachable over links, itself included) and
    kept (whether the document stands for its component).

    A-Z equal a-z. Null and blank texts have no shingles and no links. Rows
    that repeat a doc_id are linked as one document. Rows without a doc_id are
    linked with nothing, have a null component_id and are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Two different sets of fewer shingles than this are never similar enough.
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 40
    sets = stored(texts.mapInArrow(_signature_rows(shingle_words, least), SIGNATURE_SCHEMA), "sets")
    known = sets.where("doc_id is not null and n_shingles > 0")
    # Documents with equal sets form a class, and its smallest id takes part in the search.
    classes = known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    copies = known.join(classes.where("n > 1"), ["set_a", "set_b"]).where("doc_id != node") \
        .select(F.col("doc_id").alias("b"), F.col("node").alias("a"))
    banded = known.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")) \
        .select(F.col("first.doc_id").alias("node"), "first.n_shingles", F.explode("first.bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")) \
        .where("low < high").select("bucket")
    members = stored(banded.join(shared, "bucket"), "buckets")
    involved = stored(texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
                      .select(F.col("doc_id").alias("node"), "text"), "involved")

    side = {c: involved.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"}
    pairs = _star_edges(members, percent).join(side["a"], "a").join(side["b"], "b")
    near = stored(pairs.select("a", "b", "text_a", "text_b")
                  .mapInArrow(_similar(shingle_words, percent), "a long, b long"), "near")
    rest = _unsettled(members, component_labels(near)).join(involved, "node") \
        .groupBy("bucket", "asking", "answering").applyInArrow(_links_in_block(shingle_words, percent), "a long, b long")
    labels = component_labels(near.unionByName(rest).unionByName(copies))
    return sets.join(labels, sets.doc_id == labels.id, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"))
