import random
from collections import Counter

import pytest

from saleslake.llm.suffixes import remove_repeated_strings


def expected(rows, depth):
    """Every string of ``depth`` bytes counted in a dictionary."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + depth] for _, t in texts for k in range(len(t) - depth + 1))
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - depth + 1):
            if seen[text[k:k + depth]] > 1:
                gone[k:k + depth] = b"\1" * depth
        spans = []
        for k, g in enumerate(gone):
            if g and (not k or not gone[k - 1]):
                spans.append([k, 0])
            if g:
                spans[-1][1] += 1
        out.append((i, len(text), tuple(map(tuple, spans)), bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=repr)


def result(docs, depth):
    return sorted(((r.doc_id, r.n_bytes, tuple((s.start, s.length) for s in r.spans), bytes(r.kept))
                   for r in remove_repeated_strings(docs, depth).collect()), key=repr)


@pytest.mark.parametrize("depth", [32, 45, 200])
def test_agrees_with_counting_every_string(documents, odd_texts, depth):
    draw = random.Random(depth)
    long = "".join(draw.choice("abcdé \n") for _ in range(1500))
    copies = []
    for _ in range(25):  # near copies that differ in single letters, and parts of them
        at = draw.randrange(len(long))
        copies.append(long[:at] + draw.choice("xyz") + long[at + draw.randint(0, 2):])
        copies.append(long[draw.randrange(700):draw.randrange(700, 1500)])
    texts = [*odd_texts, *copies, "x" * 500, "ab" * 300, "x" * 199, long[:200], long[:201], "q" + long[:199]]
    rows = [*enumerate(texts), (3, long[40:400]), (None, long[90:600]), (None, None)]
    assert result(documents(rows), depth) == expected(rows, depth)


def test_strings_within_one_text_and_at_its_ends(documents):
    draw = random.Random(2)
    a, b = ("".join(draw.choice("abcdefgh") for _ in range(200)) for _ in range(2))
    rows = [(1, a + "-" + a), (2, b), (3, "." + b), (4, a[:199]), (5, "")]
    assert result(documents(rows), 200) == [
        (1, 401, ((0, 200), (201, 200)), b"-"), (2, 200, ((0, 200),), b""), (3, 201, ((1, 200),), b"."),
        (4, 199, (), a[:199].encode()), (5, 0, (), b"")]


def test_empty_table_and_short_depth(documents):
    assert remove_repeated_strings(documents(["a"]).limit(0)).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_strings(documents(["a"]), 31)
