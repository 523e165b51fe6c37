"""Drop lines whose template recurs across documents, such as notices, menus and licence lines.

Lines are parsed by a tree of fixed depth: first by their number of tokens, then
by their leading tokens, where tokens with digits are variable fields. Within a
leaf, lines are compared in up to ``PARTS`` stretches of tokens: a stretch that
recurs at its place belongs to the template, and all others are variable fields
too. A template recurs if enough documents have it, whatever stands next to it.

Near copies of a document must not make its text recur, or the text would go
from all of them. So a document doesn't count if it takes much of its text from
one other document and sketches of their five-word shingles are alike as well:
copies of a text count as one document, but pages that share a long notice count
each. Only hashes of lines, stretches and shingles are stored and moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.rules import WHITE_SPACE, bound
from saleslake.llm.tables import stored
from saleslake.llm.words import hash_words, shingles, slices

LEADING_TOKENS = 3
PARTS = 8
FIELD = "<*>"
TOKEN_WITH_DIGIT = r"(?<![^ \t-\r])[^ \t-\r0-9]*+[0-9][^ \t-\r]*+"
# A document is compared with the one that has this share of its lines, and is a copy of it if the sketches are so much alike.
COPIED_SHARE, ALIKE = 1 / 3, 0.7
SHINGLE_WORDS, SKETCH_SIZE = 5, 64


def _parsed_lines(text: Column) -> Column:
    """Each line with a token as a struct of its length and hashes: of the line, its masked form, its leaf and its stretches."""
    def stretches(tokens: Column) -> Column:
        width = F.ceil(F.size(tokens) / PARTS).cast("int")
        starts = F.sequence(F.lit(1), F.size(tokens), width)
        # A stretch that is only a variable field is no part of a template.
        return F.transform(starts, lambda k: F.when((width > 1) | (F.element_at(tokens, k) != FIELD), F.xxhash64(F.slice(tokens, k, width))))

    def parsed(line: Column) -> Column:
        fields = F.when(line.rlike("[0-9]"), F.regexp_replace(line, TOKEN_WITH_DIGIT, FIELD)).otherwise(line)
        spaced = F.when(fields.rlike(r"[\t-\r]|  "), F.regexp_replace(fields, WHITE_SPACE, " ")).otherwise(fields)
        return bound(F.trim(spaced), lambda masked: bound(F.split(masked, " "), lambda tokens: F.struct(
            F.xxhash64(line).alias("line"), F.xxhash64(masked).alias("form"), F.length(line).alias("size"),
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS)).alias("leaf"), stretches(tokens).alias("parts"))))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return F.transform(lines, parsed)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least ``SKETCH_SIZE`` hashes of each text's shingles."""
    for batch in slices(batches):
        hashes, counts = shingles(*hash_words(batch.column("text")), SHINGLE_WORDS)
        ends = np.cumsum(counts)
        least = [np.unique(hashes[end - n:end])[:SKETCH_SIZE] for end, n in zip(ends, counts, strict=True)]
        offsets = np.r_[0, np.cumsum([len(x) for x in least])].astype(np.int32)
        values = pa.array(np.concatenate(least).view(np.int64) if least else [], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("copy"), pa.ListArray.from_arrays(pa.array(offsets), values)], ["copy", "sketch"])


def _copies(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The texts (copy) that are near copies of another text.

    A line shared by several texts comes from the one with the least hash.
    """
    origins = lines.groupBy("form").agg(F.min("copy").alias("origin"), F.max("copy").alias("last")).where("origin != last")
    taken = lines.join(origins, "form").where("copy != origin").groupBy("copy", "origin").agg(F.sum("size").alias("taken")) \
        .groupBy("copy").agg(F.max_by("origin", "taken").alias("origin"), F.max("taken").alias("taken"))
    totals = lines.groupBy("copy").agg(F.sum("size").alias("size"))
    pairs = taken.join(totals, "copy").where(F.col("taken") >= COPIED_SHARE * F.col("size")).select("copy", "origin")

    sketches = stored(docs.select(F.xxhash64("text").alias("copy"), "text").where("text is not null")
                      .mapInArrow(_sketch, "copy long, sketch array<long>"), "sketches").dropDuplicates(["copy"])
    both = pairs.join(sketches, "copy").join(sketches.select(F.col("copy").alias("origin"), F.col("sketch").alias("other")), "origin")
    # Hashes compare as unsigned where they were chosen, so the least of both are found in the same order.
    order = F.transform(F.array_union("sketch", "other"), lambda h: F.struct((h < 0).alias("high"), h.alias("hash")))
    least = F.slice(F.array_sort(order), 1, SKETCH_SIZE)["hash"]
    shared = F.size(F.array_intersect(least, F.array_intersect("sketch", "other")))
    return both.where(shared >= ALIKE * F.size(least)).select("copy")


def recurring_lines(docs: DataFrame, least: int) -> DataFrame:
    """Hashes (line) of the lines whose template is in at least ``least`` texts that aren't copies of each other."""
    lines = stored(docs.select(F.xxhash64("text").alias("copy"), F.explode(_parsed_lines(F.col("text"))).alias("row"))
                   .select("copy", "row.*"), "lines")
    voting = lines.join(stored(_copies(docs, lines), "copies"), "copy", "left_anti")
    leaves = stored(_in_texts(voting, least, "leaf"), "leaves")
    votes = stored(voting.join(leaves, "leaf").select("leaf", "form", "parts", "copy"), "votes")
    fixed = _in_texts(votes.select("leaf", "copy", F.posexplode("parts").alias("place", "part")).where("part is not null"),
                      least, "leaf", "place", "part").withColumn("fixed", F.lit(True))
    # A line is described by its fixed stretches, which must be at least half of all.
    forms = lines.join(leaves, "leaf").select("leaf", "form", "parts").distinct() \
        .select("leaf", "form", F.posexplode("parts").alias("place", "part"))
    shapes = stored(forms.join(fixed, ["leaf", "place", "part"], "left").groupBy("leaf", "form").agg(
        F.sum(F.when(F.col("fixed"), F.xxhash64("place", "part")).otherwise(0).cast("decimal(38,0)")).alias("template"),
        F.count("fixed").alias("n_fixed"), F.count("*").alias("n_parts")).where("2 * n_fixed >= n_parts"), "templates")
    recurring = _in_texts(votes.join(shapes, ["leaf", "form"]), least, "leaf", "template")
    return lines.join(shapes.join(recurring, ["leaf", "template"]).select("form"), "form", "left_semi").select("line").distinct()


def _in_texts(rows: DataFrame, least: int, *key: str) -> DataFrame:
    """The keys that at least ``least`` different texts (copy) have."""
    return rows.select(*key, "copy").distinct().groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") >= least).select(*key)


def drop_recurring_lines(docs: DataFrame, least: int = 5) -> DataFrame:
    """``docs`` without the lines whose template is in at least ``least`` documents, however many there are in all.

    Reads doc_id and text. Returns all rows and columns, with those lines taken
    out of text. A document may lose all its lines and keep an empty text. Null
    texts stay null, and rows without a doc_id stay as they are. Exact and near copies of a document count as one, so copies keep
    the lines that only they share.
    """
    text = F.col("text").cast("string")
    texts = docs.select(text.alias("text"))
    dropped = stored(recurring_lines(texts, least), "recurring")
    own = texts.select(F.xxhash64("text").alias("copy"), F.explode(F.array_distinct(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)))).alias("line"))
    by_text = own.join(dropped, "line").groupBy("copy").agg(F.collect_set("line").alias("lines"))
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("lines", F.xxhash64(line)))
    rest = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    # Always a shuffle join: the dropped lines grow with the corpus.
    return docs.select(text.alias("text"), F.when(F.col("doc_id").isNotNull(), F.xxhash64(text)).alias("copy"), rest.alias("rest")) \
        .join(stored(by_text, "dropped-lines").hint("merge"), "copy", "left") \
        .withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))) \
        .select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])
