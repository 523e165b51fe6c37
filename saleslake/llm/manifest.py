"""A manifest of a dataset as Merkle trees, and proofs that a record is unchanged.

Every part of the dataset (say, a language) has a tree over its records in the
order of their keys, and one more tree joins the roots of the parts. Up to eight
neighbouring nodes have one parent, whose digest is taken over theirs.

Trees are kept as append logs in postorder: each node is written when its last
child is done. A tree is split among aligned builders of ``LEAVES`` leaves, and
builders over the builders' roots. As the builders are aligned, the sizes of the
subtrees before a node give its position in the log, so the siblings that prove
a record are read from their positions without any pointer.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored
from saleslake.operators.positions import with_positions

FAN_OUT = 8
HEIGHT = 4
LEAVES = FAN_OUT ** HEIGHT
DIGEST = 64

LOG_SCHEMA = "no long, builder long, n long, nodes binary"
STEPS = "array<struct<left:binary,right:binary>>"
PROOF_SCHEMA = "key long, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: per column ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _height(n: int) -> int:
    """Levels above the leaves of a builder in a tree of ``n`` leaves."""
    height = 0
    while height < HEIGHT and FAN_OUT ** height < n:
        height += 1
    return height


def position(leaves: int, height: int, level: int, number: int) -> int:
    """Where the log of a builder with that many leaves has a node, counted from 0.

    Before a leaf come all earlier leaves and the subtrees they completed; a
    node follows its last leaf after the nodes of the levels between.
    """
    last = min((number + 1) * FAN_OUT ** level, leaves) - 1
    return last + sum(last // FAN_OUT ** k for k in range(1, height + 1)) + level


def _append(rows: pa.Table) -> pa.Table:
    """Write the nodes of one builder in the order they are completed."""
    rows = rows.sort_by("rank")
    n, log = rows["n"][0].as_py(), []
    height, count = _height(n), rows.num_rows
    waiting = [[] for _ in range(height + 1)]
    for at, digest in enumerate(rows["digest"].cast(pa.binary()).to_pylist(), 1):
        log.append(digest)
        waiting[0].append(digest)
        for level in range(height):
            if at % FAN_OUT ** (level + 1) and at < count:
                break
            digest = sha256(b"".join(waiting[level])).hexdigest().encode()
            waiting[level].clear()
            log.append(digest)
            waiting[level + 1].append(digest)
    return pa.table({"no": rows["no"][:1], "builder": pa.array([rows["rank"][0].as_py() // LEAVES]), "n": rows["n"][:1],
                     "nodes": pa.array([b"".join(log)], pa.binary())})


def _root(nodes: str = "nodes") -> Column:
    """The digest written last."""
    return F.substring(nodes, -DIGEST, DIGEST).cast("string")


def _tree_logs(leaves: DataFrame, tree: str, largest: int) -> DataFrame:
    """The logs of all builders of the trees over ``leaves`` (no, rank, n, digest), tier by tier."""
    logs, tier = None, 0
    while True:
        own = leaves.groupBy("no", F.floor(F.col("rank") / LEAVES)).applyInArrow(_append, LOG_SCHEMA)
        log = stored(own.select(F.lit(tree).alias("tree"), F.lit(tier).alias("tier"), "*"), "merkle-log")
        logs = log if logs is None else logs.unionByName(log)
        if largest <= LEAVES:
            return logs
        leaves = log.where(F.col("n") > LEAVES).select(
            "no", F.col("builder").alias("rank"), F.ceil(F.col("n") / LEAVES).alias("n"), _root().alias("digest"))
        tier, largest = tier + 1, -(-largest // LEAVES)


def _ranked(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with their rank in their part, from 0, and the parts with their sizes."""
    placed = with_positions(records, [F.col("part").asc_nulls_first(), F.col("key").asc_nulls_first(), "digest"], "at")
    parts = stored(placed.groupBy("part").agg(F.min("at").alias("start"), F.count("*").alias("n")), "merkle-parts")
    own = parts.select(F.col("part").alias("_part"), "start", "n")
    return placed.join(own, F.col("part").eqNullSafe(F.col("_part"))).withColumn("rank", F.col("at") - F.col("start")), parts


def build_manifest(records: DataFrame) -> DataFrame:
    """The append logs of all trees over ``records``, which have part (string), key (long) and digest (hex).

    Returns one row per builder: tree ('part' or 'root'), tier, no (of the
    part), part, builder, n (leaves of the tree at this tier) and nodes, the
    digests in postorder. Write it as a table to check records later. Null
    parts and keys come first; records with equal keys follow their digests.
    An empty dataset has no rows.
    """
    ranked, parts = _ranked(records.select("part", "key", "digest"))
    # Numbered by their start, parts follow the order of their names.
    numbered = stored(with_positions(parts, ["start"], "no"), "merkle-parts")
    sizes = numbered.agg(F.count("*"), F.max("n")).first()
    starts = numbered.select(F.col("start").alias("_start"), "no")
    logs = _tree_logs(ranked.join(starts, F.col("start") == F.col("_start")).select("no", "rank", "n", "digest"), "part", sizes[1] or 0)
    roots = logs.where(F.col("n") <= LEAVES).select(
        F.lit(0).cast("long").alias("no"), (F.col("no") - 1).alias("rank"), F.lit(sizes[0]).cast("long").alias("n"), _root().alias("digest"))
    return logs.unionByName(_tree_logs(roots, "root", sizes[0])).join(numbered.select("no", "part"), "no", "left")


def _steps(nodes: bytes, leaves: int, height: int, leaf: int) -> list[dict]:
    """The siblings before and after the path from a leaf to the builder's root, level by level."""
    steps, count = [], leaves
    for level in range(height):
        first = leaf // FAN_OUT * FAN_OUT
        at = [position(leaves, height, level, k) * DIGEST for k in range(first, min(first + FAN_OUT, count))]
        run = [nodes[a:a + DIGEST] for a in at]
        steps.append({"left": b"".join(run[:leaf - first]), "right": b"".join(run[leaf - first + 1:])})
        leaf, count = leaf // FAN_OUT, -(-count // FAN_OUT)
    return steps


def _leaves_of(row: dict) -> int:
    return min(LEAVES, row["n"] - row["builder"] * LEAVES)


def _unfold(batches):
    """The way from each leaf of a builder to the top."""
    for batch in batches:
        for row in batch.to_pylist():
            leaves, height = _leaves_of(row), _height(row["n"])
            ways = [_steps(row["nodes"], leaves, height, k) + row["steps"] for k in range(leaves)]
            step = pa.struct([("left", pa.binary()), ("right", pa.binary())])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["no"]] * leaves), pa.array(range(row["builder"] * LEAVES, row["builder"] * LEAVES + leaves), pa.int64()),
                 pa.array(ways, pa.list_(step))], ["no", "builder", "steps"])


def _with_ways(logs: DataFrame, above: DataFrame) -> DataFrame:
    """The builders of the lowest tier with the steps from their roots to the top.

    ``above`` has the steps from the root of each tree (no).
    """
    ways = None
    for tier in range(logs.agg(F.max("tier")).first()[0] or 0, -1, -1):
        own = logs.where(F.col("tier") == tier)
        found = own.where(F.col("n") <= LEAVES).join(above, "no")
        if ways is not None:
            found = found.unionByName(own.where(F.col("n") > LEAVES).join(ways, ["no", "builder"]))
        if tier:
            ways = stored(found.mapInArrow(_unfold, f"no long, builder long, steps {STEPS}"), "merkle-ways")
    return found


def _check(records: pa.Table, builders: pa.Table) -> pa.Table:
    """Fold each record's digest with the siblings of its place in the log."""
    out = []
    builder = builders.to_pylist()[0] if builders.num_rows else None
    leaves, height = (_leaves_of(builder), _height(builder["n"])) if builder else (0, 0)
    for key, rank, digest in zip(*(records[c].to_pylist() for c in ("key", "rank", "digest")), strict=True):
        leaf = rank % LEAVES
        if leaf >= leaves:
            out.append((key, None, None, None, None, None, False))
            continue
        steps = _steps(builder["nodes"], leaves, height, leaf) + builder["steps"]
        folded = digest
        for step in steps:
            folded = sha256(step["left"] + folded.encode() + step["right"]).hexdigest()
        at = position(leaves, height, 0, leaf) * DIGEST
        out.append((key, builder["nodes"][at:at + DIGEST].decode(), builder["subroot"], builder["root"],
                    b"".join(s["left"] + s["right"] for s in steps).decode(), folded, folded == builder["root"]))
    names = [c.split()[0] for c in PROOF_SCHEMA.split(", ")]
    types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)


def verify_records(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Whether records (part, key, digest) are those that ``manifest`` was built from.

    Returns one row per record: key; leaf, subroot and root as the manifest has
    them at the record's place; proof, the digests of all siblings from the
    leaf to the root; folded_root, worked out from the record's own digest and
    the siblings; and verified, whether both roots agree. A record that was
    added or lost moves those behind it in its part, which then fail as well;
    records without a place in the manifest have nulls.
    """
    top = manifest.where("tree = 'root'")
    nothing = F.array().cast(STEPS)
    trees = _with_ways(top, top.select("no").distinct().withColumn("steps", nothing))
    ways = trees.mapInArrow(_unfold, f"no long, builder long, steps {STEPS}").select((F.col("builder") + 1).alias("no"), "steps")
    root = top.where(F.col("n") <= LEAVES).select(_root()).first()
    logs = manifest.where("tree = 'part'")
    parts = stored(logs.where(F.col("n") <= LEAVES).select(
        "no", "part", _root().alias("subroot"), F.lit(root and root[0]).cast("string").alias("root")), "merkle-roots")
    builders = _with_ways(logs, stored(ways, "merkle-ways")).select("no", "builder", "n", "nodes", "steps") \
        .join(parts.select("no", "subroot", "root"), "no")
    ranked, _ = _ranked(records.select("part", "key", "digest"))
    known = parts.select(F.col("part").alias("_name"), "no")
    placed = ranked.join(known, F.col("part").eqNullSafe(F.col("_name")), "left") \
        .select("no", F.floor(F.col("rank") / LEAVES).alias("builder"), "key", "rank", "digest")
    return placed.groupBy("no", "builder").cogroup(builders.groupBy("no", "builder")).applyInArrow(_check_known, PROOF_SCHEMA)


def _check_known(records: pa.Table, builders: pa.Table) -> pa.Table:
    """Builders whose records are all gone give no rows."""
    if not records.num_rows:
        return pa.table({"key": pa.array([], pa.int64()), **{c: pa.array([], pa.string()) for c in
                         ("leaf", "subroot", "root", "proof", "folded_root")}, "verified": pa.array([], pa.bool_())})
    return _check(records, builders)
