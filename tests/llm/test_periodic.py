import random
from fractions import Fraction
from hashlib import sha256

import pytest

from saleslake.llm.periodic import collapse_runs, summarize_runs


def runs_of(words, least_words, least_repeats):
    """Every period tried at every place; a stretch counts under its smallest period only."""
    found = {}
    for q in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least_words, least_repeats * q):
                found.setdefault((start, end), q)
            start = max(end - q, start) + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def expected(rows, least_words=6, least_repeats=4):
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        runs = runs_of(words, least_words, least_repeats)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        out.append((i, len(words), runs, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def periodic_texts():
    """Made-up texts of few different words, phrases repeated with breaks, and runs within runs."""
    draw = random.Random(3)
    texts = [" ".join(draw.choice("ab") for _ in range(draw.randint(1, 60))) for _ in range(150)]
    for _ in range(60):
        phrase = [draw.choice("abcdefgh") for _ in range(draw.randint(1, 30))]
        words = phrase * draw.randint(2, 9) + phrase[:draw.randint(0, len(phrase))]
        words[draw.randrange(len(words))] = draw.choice("az")
        texts.append(" ".join([*(draw.choice("xyz") for _ in range(draw.randint(0, 9))), *words, *words]))
    return [*texts, "a " * 5, "a " * 6, "a b " * 3 + "a", "a b " * 4, ("a a a a a a b " * 5), "w " * 3000]


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_agrees_with_trying_every_period(documents, odd_texts, periodic_texts, limits):
    rows = [*enumerate([*periodic_texts, *(t for t in odd_texts if len(t or "") < 3000)]), (3, "b " * 9), (None, "c " * 9)]
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(documents(rows), *limits).collect()), key=repr)
    assert got == expected(rows, *limits)


def test_summary_names_the_run_with_most_repeats(documents, periodic_texts):
    rows = [*enumerate(periodic_texts), (None, None)]
    got = {r.doc_id: tuple(r)[1:] for r in summarize_runs(collapse_runs(documents(rows))).collect()}
    for i, _, runs, text in expected(rows):
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        digest = sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert got[i] == (len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2], digest, sha256(text.encode()).hexdigest())


def test_empty_table(documents):
    assert collapse_runs(documents(["a"]).limit(0)).collect() == []
