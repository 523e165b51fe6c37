import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from saleslake.llm.mixing import mix_sources, word_count
from saleslake.llm.packing import best_fit_plan, pack_documents
from saleslake.llm.quality import _accepted, classify_quality, keep_quality
from saleslake.llm.queries import trusted_documents
from saleslake.llm.rules import apply_quality_rules
from saleslake.llm.tokencount import count_tokens
from saleslake.llm.vocabulary import id_memory, piece_counter, tokenizer_file, unigram_pieces

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_quality_rules_match_row_by_row_measures(documents, odd_texts):
    texts = [*odd_texts, "a b c a b c d", "x y\nx y\n \n", "# $5 | <b>"]
    got = apply_quality_rules(documents(texts)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: brute_measures(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in got)


def targets(sizes, weights, share, most):
    """Fill sources by weight until none is above its limit."""
    left, open_, target = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while True:
        rate = left / sum(weights[k] for k in open_) if open_ else 0
        full = {k for k in open_ if rate * weights[k] >= most * sizes[k]}
        for k in full:
            target[k] = most * sizes[k]
            left -= target[k]
        open_ -= full
        if not full:
            return [rate * weights[k] if k in open_ else target[k] for k in range(len(sizes))]


def test_mix_comes_near_its_targets(spark):
    names = ["a", "b", "", "é", None, "zero"]
    order = ["", "a", "b", "zero", "é", None]
    amounts = {"a": 3000, "b": 200, "": 900, "é": 50, None: 400, "zero": 20}
    rows = [(10_000 * k + i, s, 0 if s == "zero" else i % 17) for k, s in enumerate(names) for i in range(amounts[s])]
    df = spark.createDataFrame([*rows, (None, "a", None)], "doc_id long, source string, size long")
    mix = mix_sources(df).join(df.select("doc_id", "source"), "doc_id").collect()
    assert {(r.doc_id, r.times) for r in mix} == {(r.doc_id, r.times) for r in mix_sources(df).where("doc_id is not null").collect()}
    sizes = [sum(n for _, s, n in rows if s == name) for name in order]
    for name, size, target in zip(order, sizes, targets(sizes, [5, 2, 1, 5, 2, 1], 1.5, 2), strict=True):
        own = [r for r in mix if r.source == name]
        assert {r.source_size for r in own} == {size} and all(math.isclose(r.target, target) for r in own)
        assert abs(sum(r.size * r.times for r in own) - target) <= 17 and max(r.times for r in own) <= 2


def test_word_count(documents, odd_texts):
    got = documents(odd_texts).select("doc_id", word_count(F.col("text"))).collect()
    assert dict(map(tuple, got)) == {i: len(WORD.findall(t or "")) for i, t in enumerate(odd_texts)}


@pytest.mark.parametrize("ties", [False, True])
def test_piece_counts_match_the_unigram_tokenizer(ties):
    pieces = unigram_pieces(tokenizer_file("piece_bpe_32k.model"))
    if ties:
        pieces = [(p, float(round(s / 8000))) for p, s in pieces]
    tokenizer, count = Tokenizer(Unigram(pieces, 0, True)), piece_counter(pieces)
    draw = np.random.default_rng(3)
    for _ in range(2000):
        text = "▁" + "".join(draw.choice(list("aeinrsthéß.,'0漢🙂▁<"), draw.integers(0, 12)))
        assert count(text) == len(tokenizer.encode(text).ids), text


def test_token_counts_of_documents(documents, odd_texts):
    path = tokenizer_file("piece_bpe_32k.model")
    tokenizer = Tokenizer(Unigram(unigram_pieces(path), 0, True))
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(documents(odd_texts), path).collect()}
    words = {i: WORD.findall(t or "") for i, t in enumerate(odd_texts)}
    assert got == {i: (len(w), sum(len(tokenizer.encode("▁" + x).ids) for x in w)) for i, w in words.items()}


def test_word_ids_match_the_tokenizer():
    """Made-up words of letters, marks, digits, combining accents and letters that change length in lower case."""
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(2)
    words = ["".join(draw.choices("aBéÉ'sST.,<|>_1²\u0301ΣHß\u0331-İK日", k=draw.randint(1, 9))) for _ in range(5000)]
    words += ["<|endoftext|>", "<|ENDOFTEXT|>.", "a<|endoftext|>", "dogs'", "DOG'S!", "12.5%", "\x85", "x\x00."]
    got = id_memory(path).compute([w.encode() for w in words])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
        tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def test_packing_is_a_tight_exact_round_trip(documents, odd_texts):
    path, capacity = tokenizer_file("word_bpe_49k.json"), 128
    tokenizer = Tokenizer.from_file(path)
    texts = [*odd_texts, "a <|endoftext|>b", "it's 12 o'clock"]
    pieces = pack_documents(documents(texts), path, capacity).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    sequences = {}
    for p in pieces:
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert p.start == p.piece * capacity and p.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / capacity + 1


def test_equal_rows_without_an_id_fill_places_of_their_own(spark):
    rows = spark.range(0, 500, 1, 5).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "'one and the same text' AS text")
    pieces = pack_documents(rows, tokenizer_file("word_bpe_49k.json"), 64).collect()
    per_sequence = 64 // pieces[0].length
    places = {(p.sequence_id, p.offset) for p in pieces}
    assert len(places) == 500 and len({p.sequence_id for p in pieces}) == -(-500 // per_sequence)


def test_best_fit_plan_places_every_rank_once():
    counts = {7: 5, 5: 3, 3: 10, 1: 4, 10: 2}
    runs = best_fit_plan(counts, 10)
    placed = Counter((length, rank + k) for length, rank, n, _, _ in runs for k in range(n))
    assert placed == Counter((length, k) for length, n in counts.items() for k in range(n))


def test_classifier_separates_held_out_junk(documents, data_root, spark):
    folder = f"{data_root}/sf0.01"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    trusted = labels.where("quality = 1 and doc_id % 2 = 0").select("doc_id")
    held_out = classify_quality(docs, trusted).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    for quality, least in ((1, 0.97), (0, 0.9)):
        own = [r.kept == bool(quality) for r in held_out if r.quality == quality]
        assert sum(own) / len(own) >= least


def test_classifier_with_odd_rows(documents, odd_texts):
    docs = documents([*odd_texts, (None, "no id")])
    nobody = docs.limit(0).select("doc_id")
    assert all(r.kept for r in classify_quality(docs, nobody).collect())
    kept = keep_quality(docs, docs.where("doc_id > 6").select("doc_id"))
    assert kept.columns == docs.columns and kept.where("text is null").count() == 1


def test_toxic_documents_are_not_trusted(spark, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert {r.doc_id for r in trusted_documents(spark, str(tmp_path)).collect()} == {1, 4}


def test_limit_is_close_to_trusted_perplexities(spark):
    rows = [*((k, "en", 4.0, True) for k in range(100)), (100, "en", 4.7, None), (101, "en", 4.9, None)]
    scores = spark.createDataFrame(rows, "doc_id long, lang string, perplexity double, held_out boolean")
    assert [r.doc_id for r in _accepted(scores).where("not kept").collect()] == [101]
