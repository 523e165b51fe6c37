"""Token counts of documents without producing the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.vocabulary import count_memory
from saleslake.llm.words import slices


def _counts(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = count_memory(path)
        for batch in slices(batches):
            texts = [t.encode().split() for t in batch.column("text").fill_null("").to_pylist()]
            memory.learn(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([sum(map(memory.__getitem__, t)) for t in texts], pa.int64())],
                ["doc_id", "n_words", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of unigram tokens of each document under the vocabulary in ``model_path``.

    Reads doc_id and text. Returns one row per input row: doc_id, n_words and
    n_tokens. Words are separated by ASCII white space and each starts with the
    vocabulary's word-start mark. Null and blank texts have 0 words and tokens.
    The file must be at the same path on every executor.
    """
    return docs.select("doc_id", F.col("text").cast("string")) \
        .mapInArrow(_counts(model_path), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
