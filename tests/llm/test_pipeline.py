import random
from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import drop_boilerplate_lines, keep_one_of_near_duplicates, mix_by_source
from saleslake.llm.mixing import mix_sources, word_count


def test_mix_stage_takes_rows_with_missing_and_repeated_ids(documents):
    # Made-up rows: 30 without a doc_id, 20 that share one, and 200 with their own.
    rows = [*((None, f"no id {k}") for k in range(30)), *((7, f"same id {k}") for k in range(20)),
            *((100 + k, f"own id {k}") for k in range(200))]
    docs = documents(rows)
    got = mix_by_source(None, docs, "")
    assert got.columns == docs.columns
    taken = Counter((r.doc_id, r.text) for r in got.collect())
    mix = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))).collect()
    times = {r.doc_id: r.times for r in mix}
    assert taken == Counter({row: times[row[0]] for row in rows if times[row[0]]})
    assert {i for i, _ in taken} >= {None, 7}


def made_up_article(draw, changed):
    """An article of random words in eight lines, with the last word of ``changed`` lines replaced."""
    words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(160)]
    lines = [words[k:k + 20] for k in range(0, 160, 20)]
    for k in changed:
        lines[k] = [*lines[k][:-1], f"changed{k}"]
    return "\n".join(map(" ".join, lines))


def test_one_near_copy_keeps_its_whole_text_through_both_stages(spark, documents):
    copies = [made_up_article(random.Random(1), [k]) for k in range(8)]
    other = made_up_article(random.Random(2), [])
    docs = documents([*copies, other])
    for stage in (drop_boilerplate_lines, keep_one_of_near_duplicates):
        docs = stage(spark, docs, "")
    assert sorted(r.text for r in docs.collect()) == sorted([copies[0], other])


def test_near_duplicate_stage_tells_rows_apart_whatever_their_id(spark, documents):
    article, near, other = made_up_article(random.Random(1), []), made_up_article(random.Random(1), [3]), made_up_article(random.Random(2), [])
    docs = documents([(3, article), (7, near), (7, other), (8, other), (8, other), (None, "no id"), (None, "none either"), (9, None), (9, "")])
    got = keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    texts = [r.text for r in got.collect()]
    assert len(texts) == 6 and set(texts) - {article, near} == {other, "no id", "none either", None, ""}
