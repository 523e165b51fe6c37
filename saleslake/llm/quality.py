"""A quality classifier: perplexity under a character model of trusted text.

The model is an interpolated modified Kneser-Ney model of six-grams over a
small alphabet: letters, and one symbol each for capitals, digits, white space,
sentence marks, other marks, letters beyond ASCII, and a word that repeats the
one before it. Counts cover all trusted text, and their number grows with it.

The counts stay in shards. All counts that a six-gram's probability needs have
its four middle symbols, so these pick the shard. Documents travel in blocks:
each block asks the shards for its distinct six-grams, and their joined counts
answer with probabilities. The texts of a block are written once, in buckets
that answers are joined to, and are never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored, stored_in_buckets
from saleslake.llm.words import distinct, place_words, row_numbers, slices, text_bytes

ORDER = 6
CAPITAL, DIGIT, SPACE, SENTENCE, MARK, FOREIGN, REPEAT = range(26, 33)
SYMBOLS = 33
SKIP = 255
# N-grams up to this length have a full table, bounded by the alphabet; longer ones are joined.
TABLE_ORDER = 4
SHARDS = 128
# Blocks of documents whose questions one task answers at a time, and the bytes of text in a block.
ASKING_BLOCKS = 400
BLOCK_BYTES = 16 << 20
# Bytes of text in the parts of a block, which are handled one at a time.
PART_BYTES = 1 << 20
# Characters that a text's perplexity starts from, so that a few odd words don't reject a short text.
PRIOR_CHARS = 100
# One in so many trusted documents sets the limits; the others train the model, which knows their own texts too well.
HELD_OUT = 5
# Share of held-out trusted texts of a language that pass, and the margin on their perplexity: the least that spares good texts.
TRUSTED_SHARE = 0.99
MARGIN = 1.2


class Model(NamedTuple):
    """Counts of six-grams (gram, n), discounts of counts 0 to 3 and more, and the probabilities of all four-grams."""

    counts: DataFrame
    discounts: np.ndarray
    shorter_discounts: np.ndarray
    table: np.ndarray


def _alphabet() -> np.ndarray:
    """The symbol of each UTF-8 byte; bytes that continue a character are skipped."""
    symbols = np.full(256, MARK, np.uint8)
    for chars, symbol in ((string.ascii_uppercase, CAPITAL), (string.digits, DIGIT), (string.whitespace, SPACE), (".,;:?'-", SENTENCE)):
        symbols[list(chars.encode())] = symbol
    symbols[list(string.ascii_lowercase.encode())] = np.arange(26)
    symbols[0x80:0xC0], symbols[0xC0:] = SKIP, FOREIGN
    return symbols


_SYMBOL_OF = _alphabet()


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The six-gram that ends at each symbol of each text, and the number of symbols per text.

    The first symbols of a text follow white space.
    """
    raw, begins = text_bytes(texts)
    symbols = _SYMBOL_OF[raw]
    words, places = place_words(raw, begins, lower=True)
    text_of = np.searchsorted(begins, places, "right")
    again = np.flatnonzero((words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])) + 1
    until = np.minimum(np.r_[places, len(raw)][again + 1], begins[text_of[again]])
    change = np.zeros(len(raw) + 1, np.int8)
    change[places[again]] += 1
    change[until] -= 1
    symbols[np.cumsum(change[:-1], dtype=np.int8) > 0] = SKIP
    symbols[places[again]] = REPEAT

    used = symbols != SKIP
    counts = np.diff(np.r_[0, np.cumsum(used)][begins])
    padded = np.full(len(texts) * (ORDER - 1) + counts.sum(), SPACE, np.int32)
    at = np.arange(counts.sum()) + (ORDER - 1) * (row_numbers(counts) + 1)
    padded[at] = symbols[used]
    begun = max(0, len(padded) - ORDER + 1)
    grams = np.zeros(begun, np.int32)
    for k in range(ORDER):
        grams *= SYMBOLS
        grams += padded[k:k + begun]
    return grams[at - (ORDER - 1)], counts


def _pack(batches: Iterator[pa.RecordBatch], at: int, id_at: int) -> Iterator[pa.RecordBatch]:
    """Turn runs of documents into blocks of one compressed row each, with the documents' ids."""
    first, made, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for batch in held:
                writer.write_batch(batch)
        ids = pa.concat_arrays([batch.column(id_at).cast(pa.int64()) for batch in held])
        return pa.RecordBatch.from_arrays(
            [pa.array([first + made]), pa.array([sink.getvalue().to_pybytes()], pa.binary()),
             pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)], ["block", "docs", "ids"])

    for batch in slices(batches, at, PART_BYTES):
        held.append(batch)
        size += int(text_bytes(batch.column(at))[1][-1])
        if size >= BLOCK_BYTES:
            yield block()
            made, held, size = made + 1, [], 0
    if held:
        yield block()


def _blocks(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` in blocks (block, docs, ids), bucketed by block."""
    at, id_at = docs.columns.index("text"), docs.columns.index("doc_id")
    packed = docs.mapInArrow(lambda batches: _pack(batches, at, id_at), "block long, docs binary, ids array<long>")
    return stored_in_buckets(packed, "block", "blocks")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks one by one, so that a task unpacks only one at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _batches(docs: bytes) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The documents of a block in parts, each with the number of documents before it."""
    before = 0
    for batch in pa.ipc.open_stream(docs):
        yield before, batch
        before += batch.num_rows


def _marked(rows: list[int], before: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """The documents of a part whose number in the block is among ``rows``."""
    mask = np.isin(np.arange(before, before + batch.num_rows), rows)
    return batch.filter(pa.array(mask))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Six-grams of the marked documents of each block and how often they occur."""
    for row in _rows(batches):
        parts = [distinct(text_grams(_marked(row["rows"], *part).column("text"))[0])
                 for part in _batches(row["docs"])]
        grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        n = np.bincount(place, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and more, from how many n-grams occur 1 to 4 times.

    Tiny corpora lack the counts to estimate them and get half of each count.
    """
    scale = n1 / max(1, n1 + 2 * n2)
    one, two, more = (min(max(k - (k + 1) * scale * high / low, 0.1), k) if low and high else k / 2
                      for k, low, high in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return np.array([0, min(one, 0.9), two, more])


def interpolated(grams: np.ndarray, n: np.ndarray, discount: np.ndarray, asked: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of the last symbol of each asked n-gram, given that of the n-grams one symbol shorter.

    ``grams`` are ascending and complete for their contexts.
    """
    if not len(grams):
        return lower
    freed = discount[np.minimum(n, 3)]
    contexts, place = np.unique(grams // SYMBOLS, return_inverse=True)
    totals = np.bincount(place, n)

    def found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    return found(grams, (n - freed) / totals[place], asked, 0.0) \
        + found(contexts, np.bincount(place, freed) / totals, asked // SYMBOLS, 1.0) * lower


def _count_discounts(counts: DataFrame) -> np.ndarray:
    return discounts(*counts.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in range(1, 5))).first())


def _shorter(counts: DataFrame, order: int) -> DataFrame:
    """N-grams of ``order`` symbols, counted by the different symbols seen before them."""
    return counts.groupBy(F.pmod("gram", F.lit(SYMBOLS ** order)).cast("int").alias("gram")).agg(F.count("*").alias("n"))


def train_model(blocks: DataFrame, trusted: DataFrame) -> Model:
    """The character model of all documents whose id is in ``trusted`` but not held out; without any text all symbols are alike."""
    rows = blocks.select("block", F.posexplode("ids").alias("row", "doc_id")).join(trusted.where("not held_out"), "doc_id") \
        .groupBy("block").agg(F.collect_list("row").alias("rows"))
    counts = stored(blocks.select("block", "docs").join(rows.hint("merge"), "block").select("docs", "rows")
                    .mapInArrow(_count_grams, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    shorter = stored(_shorter(counts, ORDER - 1), "shorter-grams")
    # At most SYMBOLS ** TABLE_ORDER rows.
    seen = _shorter(shorter, TABLE_ORDER).orderBy("gram").toArrow()
    levels = [(seen.column("gram").to_numpy(), seen.column("n").to_numpy())]
    for order in range(TABLE_ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] % SYMBOLS ** order, return_counts=True))
    table = np.full(1, 1 / SYMBOLS)
    for order, (grams, n) in enumerate(reversed(levels), 1):
        every = np.arange(SYMBOLS ** order)
        own = discounts(*np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist())
        table = interpolated(grams, n, own, every, table[every % len(table)])
    return Model(counts, _count_discounts(counts), _count_discounts(shorter), table.astype(np.float32))


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct six-grams of each block, packed by the shard that knows them."""
    for row in _rows(batches):
        parts = [distinct(text_grams(batch.column("text"))[0])[0] for _, batch in _batches(row["docs"])]
        grams, _ = distinct(np.concatenate(parts))
        shard = grams // SYMBOLS % SYMBOLS ** TABLE_ORDER % SHARDS
        grams = grams[np.argsort(shard, kind="stable")]
        ends = np.cumsum(np.bincount(shard, minlength=SHARDS))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(SHARDS, row["block"])), pa.array(np.arange(SHARDS, dtype=np.int32)),
             pa.array([part.tobytes() for part in np.split(grams, ends[:-1])], pa.binary())], ["block", "shard", "grams"])


def _answer(model: Model):
    """A task that gives the negative log probability of all asked six-grams of a shard from its counts."""
    _, own, shorter, table = model

    def run(asked: pa.Table, counts: pa.Table) -> pa.Table:
        parts = [np.frombuffer(g, np.int32) for g in asked.column("grams").to_pylist()]
        wanted = np.concatenate([np.zeros(0, np.int32), *parts])
        grams, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy()
        order = np.argsort(grams)
        grams, n = grams[order], n[order]
        shape = SYMBOLS ** (ORDER - 1)
        chances = interpolated(*np.unique(grams % shape, return_counts=True), shorter, wanted % shape, table[wanted % len(table)])
        losses = -np.log(interpolated(grams, n, own, wanted, chances)).astype(np.float16)
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        packed = [part.tobytes() for part in np.split(losses, ends[:-1])] if parts else []
        return pa.table({"block": asked.column("block"), "grams": asked.column("grams"), "losses": pa.array(packed, pa.binary())})
    return run


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed losses and number of symbols of each document of each block."""
    for row in _rows(batches):
        grams = np.frombuffer(b"".join(a["grams"] for a in row["answers"]), np.int32)
        losses = np.frombuffer(b"".join(a["losses"] for a in row["answers"]), np.float16).astype(np.float64)
        order = np.argsort(grams)
        grams, losses = grams[order], losses[order]
        for before, batch in _batches(row["docs"]):
            own, counts = text_grams(batch.column("text"))
            # Look-ups in ascending order are several times faster than in the order of the text.
            keys = np.sort(own.astype(np.int64) << 32 | row_numbers(counts))
            found = losses[np.searchsorted(grams, (keys >> 32).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), row["block"])), pa.array(np.arange(before, before + len(counts), dtype=np.int32)),
                 batch.column("doc_id").cast(pa.int64()), batch.column("lang").cast(pa.string()),
                 pa.array(np.bincount(keys & 0xFFFFFFFF, found, len(counts))), pa.array(counts)],
                ["block", "row", "doc_id", "lang", "loss", "n"])


def perplexities(blocks: DataFrame, model: Model, trusted: DataFrame) -> DataFrame:
    """Perplexity of every document (block, row, doc_id, lang, perplexity), and ``held_out``, null for documents not trusted.

    It starts from ``PRIOR_CHARS`` characters of typical trusted text; a null or empty text has just those.
    """
    groups = -(-blocks.count() // ASKING_BLOCKS)
    asked = blocks.select("block", "docs").mapInArrow(_ask, "block long, shard int, grams binary") \
        .withColumn("part", F.pmod(F.xxhash64("block"), F.lit(groups)))
    shard = F.pmod(F.floor(F.col("gram") / SYMBOLS), F.lit(SYMBOLS ** TABLE_ORDER)) % SHARDS
    counts = model.counts.select(shard.cast("int").alias("shard"), "gram", "n",
                                 F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))
    answers = asked.groupBy("shard", "part").cogroup(counts.groupBy("shard", "part")) \
        .applyInArrow(_answer(model), "block long, grams binary, losses binary") \
        .groupBy("block").agg(F.collect_list(F.struct("grams", "losses")).alias("answers"))
    scores = blocks.select("block", "docs").join(answers.hint("merge"), "block") \
        .mapInArrow(_score, "block long, row int, doc_id long, lang string, loss double, n long")
    scores = stored(scores.join(trusted.hint("merge"), "doc_id", "left"), "losses")
    typical = scores.where("held_out").agg(F.sum("loss") / F.sum("n")).first()[0] or float(np.log(SYMBOLS))
    loss = (F.col("loss") + PRIOR_CHARS * typical) / (F.col("n") + PRIOR_CHARS)
    return scores.select("block", "row", "doc_id", "lang", F.exp(loss).alias("perplexity"), "held_out")


def _accepted(scores: DataFrame) -> DataFrame:
    """``scores`` with ``kept``: whether the perplexity is within the language's limit. A null language counts as one."""
    limit: Column = MARGIN * F.percentile_approx("perplexity", TRUSTED_SHARE, 10_000)
    limits = stored(scores.where("held_out").groupBy(F.col("lang").alias("limit_lang")).agg(limit.alias("limit")), "limits")
    # A language without trusted text has the widest limit of all; without any limit everything is kept.
    widest = limits.agg(F.max("limit")).first()[0]
    fits = F.col("perplexity") <= F.coalesce("limit", F.lit(widest).cast("double"))
    return scores.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang")), "left") \
        .withColumn("kept", F.coalesce(fits, F.lit(True)))


def _classified(docs: DataFrame, trusted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks of all documents, and each document's place, perplexity and whether it is kept."""
    blocks = _blocks(docs)
    trusted = trusted.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct() \
        .withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0)
    return blocks, _accepted(perplexities(blocks, train_model(blocks, trusted), trusted))


def classify_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity of every document and whether it reads like trusted text of its language.

    Reads doc_id, lang and text of ``docs`` and the doc_id of trusted documents.
    Returns one row per input row: doc_id, lang, perplexity, kept. Null and
    empty texts count as typical text and are kept. Without trusted text
    everything is kept.
    """
    return _classified(docs.select("doc_id", "lang", "text"), trusted)[1].select("doc_id", "lang", "perplexity", "kept")


def keep_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``classify_quality`` keeps, with all their columns."""
    blocks, scores = _classified(docs, trusted)
    rows = scores.where("kept").groupBy("block").agg(F.collect_list("row").alias("rows"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for part in _batches(row["docs"]):
                yield _marked(row["rows"], *part)
    return blocks.select("block", "docs").join(rows.hint("merge"), "block").mapInArrow(kept, docs.schema)
