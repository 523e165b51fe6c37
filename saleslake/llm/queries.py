"""Corpus queries: each applies one operator to a whole table of a folder.

Every query takes a session and the folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.exactdup import exact_duplicates
from saleslake.llm.linedup import drop_recurring_lines
from saleslake.llm.mixing import mix_sources, word_count
from saleslake.llm.neardup import near_duplicates
from saleslake.llm.packing import pack_documents
from saleslake.llm.passages import remove_repeated_passages
from saleslake.llm.quality import classify_quality
from saleslake.llm.rules import apply_quality_rules
from saleslake.llm.suffixes import remove_repeated_strings
from saleslake.llm.tokencount import count_tokens
from saleslake.llm.vocabulary import tokenizer_file
from saleslake.sources.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and line measures of every document and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the 13-word passages that an earlier document has."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with sources weighed 5, 2, 1 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs, weights=(5, 2, 1), share=1.5, most_repeats=2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The doc_id of all documents labelled as good and not as toxic."""
    return read_table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) <> 1").select("doc_id")


def quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it is kept."""
    return classify_quality(read_table(spark, folder, "documents"), trusted_documents(spark, folder))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 2048."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the 200-byte strings that start at two or more places."""
    return remove_repeated_strings(read_table(spark, folder, "documents"), depth=200).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
