from hashlib import sha256

from saleslake.llm import manifest
from saleslake.llm.manifest import build_manifest, record_digest, verify_records

SCHEMA = "part string, key long, digest string, no long, rank long, start long"


def sha(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels_of(nodes):
    """All levels of a tree, built level by level."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k:k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    out = []
    for level in levels[:-1]:
        first = at // 8 * 8
        out += [d for k, d in enumerate(level[first:first + 8], first) if k != at]
        at //= 8
    return out


def expected(rows):
    parts = {}
    for part, key, digest in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((key, digest))
    trees = [levels_of([d for _, d in own]) for own in parts.values()]
    top = levels_of([t[-1][0] for t in trees])
    return sorted(((key, digest, tree[-1][0], top[-1][0], "".join(siblings(tree, k) + siblings(top, p)), top[-1][0], True)
                   for p, (own, tree) in enumerate(zip(parts.values(), trees, strict=True)) for k, (key, digest) in enumerate(own)), key=repr)


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA).repartition(3)


def results(records, log):
    return sorted((tuple(r) for r in verify_records(records, log).collect()), key=repr)


def test_proofs_equal_a_tree_built_level_by_level(spark):
    sizes = {None: 1, "": 2, "de": 8, "en": 9, "é": 77, "z": 64}
    rows = [(part, k * 3 - 5, sha(str(part), str(k))) for part, n in sizes.items() for k in range(n)]
    rows += [(f"p{k}", k, sha(str(k))) for k in range(20)] + [("en", None, sha("none")), ("en", 1, sha("again")), ("en", 1, sha("again"))]
    records = table(spark, rows)
    assert results(records, build_manifest(records)) == expected(rows)


def test_several_tiers_of_builders(spark):
    rows = [("en", k, sha(str(k))) for k in range(manifest.LEAVES * 2 + 9)] + [("de", 1, sha("x"))]
    records = table(spark, rows)
    log = build_manifest(records)
    assert log.agg({"tier": "max"}).first()[0] == 1
    assert results(records, log) == expected(rows)


def test_changed_added_and_unknown_records_fail(spark):
    rows = [("en", k, sha(str(k))) for k in range(20)] + [("de", 1, sha("x"))]
    log = build_manifest(table(spark, rows))
    found = [("en", 5, sha("changed")) if r[:2] == ("en", 5) else r for r in rows] + [("en", 99, sha("new")), ("fr", 77, sha("y"))]
    out = {r.key: r for r in verify_records(table(spark, found), log).where("key <> 1").collect()}
    assert sorted(k for k, r in out.items() if not r.verified) == [5, 77, 99]
    assert out[5].leaf == sha("5") and out[5].folded_root != out[5].root and out[77].root is None


def test_record_digest_marks_nulls_and_lengths(spark):
    docs = spark.createDataFrame([(7, None, "é"), (None, "", "a")], "id long, source string, text string")
    digests = [r[0] for r in docs.select(record_digest(*[docs[c] for c in docs.columns])).collect()]
    assert digests == [sha("1:7-2:é"), sha("-0:1:a")]


def test_positions_follow_the_order_of_completion():
    # Nine leaves: eight, their parent, the ninth, its parent and the root.
    assert [manifest.position(9, 2, 0, k) for k in range(9)] == [*range(8), 9]
    assert [manifest.position(9, 2, 1, k) for k in range(2)] == [8, 10] and manifest.position(9, 2, 2, 0) == 11


def test_empty_dataset(spark):
    records = table(spark, [("en", 1, sha("a"))]).limit(0)
    log = build_manifest(records)
    assert log.count() == 0 and verify_records(records, log).count() == 0
