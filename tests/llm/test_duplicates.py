import hashlib
import random
from collections import defaultdict

import pytest

from saleslake.llm.components import component_labels
from saleslake.llm.exactdup import exact_duplicates
from saleslake.llm.linedup import drop_recurring_lines
from saleslake.llm.neardup import near_duplicates
from saleslake.llm.passages import remove_repeated_passages


def words_of(text):
    return (text or "").encode().split()


def test_exact_duplicates_keep_the_largest_id(documents, odd_texts):
    rows = list(enumerate(odd_texts))
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").encode().lower()].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids}
    got = exact_duplicates(documents(rows)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)


def test_exact_duplicates_with_missing_and_repeated_ids(documents):
    got = exact_duplicates(documents([(None, "a"), (4, "A"), (4, "a"), (None, "b"), (7, "É"), (8, "é")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("4", "4", 3, True), ("4", "4", 3, True), ("7", "7", 1, True), ("8", "8", 1, True),
        ("None", "4", 3, False), ("None", "None", 1, True)]


def brute_components(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = [w.lower() for w in words_of(text)]
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(documents, odd_texts):
    rows = list(enumerate(odd_texts))
    for n in (2, 5):
        assert {tuple(r) for r in near_duplicates(documents(rows), n, 80).collect()} == brute_components(rows, n, 80)


def test_near_duplicates_find_links_that_miss_the_centre(documents):
    # A chain: neighbours are alike, the ends are not.
    words = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(words[6 * k:6 * k + 90])) for k in range(15)]
    got = near_duplicates(documents(rows), 2, 80).collect()
    assert {tuple(r) for r in got} == brute_components(rows, 2, 80) and {r.component_id for r in got} == {0}


def test_near_duplicates_without_ids(documents):
    got = near_duplicates(documents([(None, "a b c"), (1, "a b c"), (1, "x y z")]), 2).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("1", "1", True), ("1", "1", True), ("None", "None", True)]


def test_component_labels_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in component_labels(links).collect()}
    assert got == {**dict.fromkeys(range(2, 61), 1), 101: 100}


def brute_passages(rows, n):
    first = {}
    for i, text in rows:
        words = words_of(text)
        for k in range(len(words) - n + 1):
            key = tuple(words[k:k + n])
            first[key] = min(first.get(key, i), i)
    for i, text in rows:
        words = words_of(text)
        gone = {at for k in range(len(words) - n + 1) if first[tuple(words[k:k + n])] < i for at in range(k, k + n)}
        yield i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def test_repeated_passages_match_all_windows(documents, odd_texts):
    rows = list(enumerate(odd_texts))
    for n in (3, 13):
        got = remove_repeated_passages(documents(rows), n).collect()
        assert sorted(map(tuple, got)) == sorted(brute_passages(rows, n))


def test_recurring_lines_go_and_copied_documents_stay(documents):
    own = [f"The {w} story tells of {w}s and more {w} things" for w in "ant bee cat dog elk fox gnu hen".split()]
    notices = [f"{a}\nPosted by user{k} on day {k} of May\n{b}" for k, (a, b) in enumerate(zip(own, own[1:] + own[:1], strict=True))]
    copies = ["Once upon a time\nthere was a long copied tale\nwith three lines"] * 9
    docs = documents([*notices, *copies, None, "", (None, "Posted by user7 on day 7 of May")])
    got = drop_recurring_lines(docs, least=5)
    assert got.columns == docs.columns
    texts = [r.text for r in got.collect()]
    assert sorted(t for t in texts if t) == sorted([*(n.replace(n.split("\n")[1] + "\n", "") for n in notices), *copies,
                                                   "Posted by user7 on day 7 of May"])
    assert texts.count(None) == 1 and texts.count("") == 1


def test_recurring_lines_go_next_to_each_other_and_in_copied_documents(documents):
    # Made-up pages with a menu of three lines, one page copied often, and one page that repeats a line.
    animals = "ant bee cat dog elk fox".split()
    pages = [f"{w} news of today\nHome\nAbout us\nAll rights reserved by page {k}" for k, w in enumerate(animals)]
    lists = ["".join(f"Read more about {w} {n}\n" for n in "abcdef") + f"end of {w}" for w in animals]
    alone = "\n".join(["only here"] * 9)
    got = drop_recurring_lines(documents([*pages, *[pages[0]] * 40, *lists, alone]), least=5)
    assert sorted(r.text for r in got.collect()) == sorted(
        [*(f"{w} news of today" for w in animals), *["ant news of today"] * 40, *(f"end of {w}" for w in animals), alone])


@pytest.mark.parametrize("lines", [2, 4, 12])
def test_near_copies_keep_their_lines(documents, lines):
    # Made-up texts: one article in 60 near copies, each with one word changed, among pages that share a notice.
    draw = random.Random(lines)
    words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    article = [draw.choice(words) for _ in range(160)]
    copies = []
    for _ in range(60):
        own = list(article)
        own[draw.randrange(160)] = draw.choice(words)
        copies.append("\n".join(" ".join(own[k::lines]) for k in range(lines)))
    pages = [" ".join(draw.choice(words) for _ in range(40)) + "\nAll rights reserved by the owner of page " + str(k) for k in range(20)]
    got = {r.text for r in drop_recurring_lines(documents([*copies, *pages])).collect()}
    assert got == {*copies, *(p.split("\n")[0] for p in pages)}


def test_lines_recur_alike_in_small_and_large_corpora(documents):
    # Made-up pages that share a notice, alone and among many documents without text.
    pages = documents([f"{w} news of today\nAll rights reserved by page {k}" for k, w in enumerate("ant bee cat dog elk".split())])
    empty = pages.sparkSession.range(10, 100_110).withColumnRenamed("id", "doc_id")
    for docs in (pages, pages.unionByName(empty, allowMissingColumns=True)):
        got = drop_recurring_lines(docs, least=5).where("text is not null")
        assert sorted(r.text for r in got.collect()) == [f"{w} news of today" for w in "ant bee cat dog elk".split()]


def test_empty_tables(documents):
    empty = documents([]).limit(0)
    for result in (exact_duplicates(empty), near_duplicates(empty), remove_repeated_passages(empty), drop_recurring_lines(empty)):
        assert result.count() == 0
