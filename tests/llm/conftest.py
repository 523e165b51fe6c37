import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, bucket long, node long, component long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts or (doc_id, text) pairs, with columns whose names clash with internal ones."""
    def build(texts, source="web"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", source, None, "x", 1, 2, 3) for i, t in rows], SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, blank, one word, repeats, near copies, shared passages, marks and one very long text."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 6))) for _ in range(60)]
    prose = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 90))) for _ in range(40)]
    near = [prose[0] + " more", prose[0].upper(), "new " + prose[3] + "\x0btail", prose[1] + "\n" + prose[2]]
    return [None, "", " \n\t ", "one", "One", "a\x0bb\x0cc", "é x é", *prose, *prose[:5], *near, " ".join(prose) * 20, "x" * 30000]
