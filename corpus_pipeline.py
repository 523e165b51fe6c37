"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its rows are
written as Parquet and read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.linedup import drop_recurring_lines
from saleslake.llm.mixing import repeat_by_mix, word_count
from saleslake.llm.neardup import near_duplicates
from saleslake.llm.packing import pack_documents
from saleslake.llm.quality import keep_quality
from saleslake.llm.queries import trusted_documents
from saleslake.llm.tables import stored
from saleslake.llm.vocabulary import tokenizer_file
from saleslake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    return keep_quality(docs, trusted_documents(spark, folder))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across documents."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Rows are told apart by a number of their own, whatever their doc_id.
    """
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", others.alias("others")), "numbered")
    dropped = near_duplicates(rows.select("doc_id", "text"), shingle_words=5, percent=80).where("not kept").select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select(
        *[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, with sources weighed 5, 2, 1 in turn."""
    return repeat_by_mix(docs, word_count(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
