"""Measures of a graph that follow its links over any distance.

Both work in rounds. Each round is one set of joins and aggregates over all
vertices, is written as a table, and tells by a single number whether another
round is needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.session import written

DAMPING = 0.85
# Links of one source that are joined together; a source with more is split.
SHARE_LINKS = 1_000_000


def _weighted_links(edges: DataFrame, share_links: int) -> tuple[DataFrame, DataFrame]:
    """Links (src, share, dst, weight), and the number of shares of each source.

    A source's weights add up to 1; parallel edges make one link.
    """
    pairs = written(edges.groupBy("src", "dst").agg(F.count("*").alias("n")), "links")
    sources = pairs.groupBy("src").agg(F.sum("n").alias("total"), (1 + F.floor(F.count("*") / share_links)).alias("shares"))
    links = pairs.join(sources, "src").select("src", F.pmod(F.xxhash64("dst"), "shares").alias("share"), "dst",
                                              (F.col("n") / F.col("total")).alias("weight"))
    return links, sources.select("src", "shares")


def pagerank(vertices: DataFrame, edges: DataFrame, tolerance: float = 0.002, steps: int = 4,
             share_links: int = SHARE_LINKS) -> DataFrame:
    """(id, rank): how much the links of well-linked vertices point to each vertex.

    A vertex's score is 0.15 plus 0.85 times what its incoming edges pass on;
    every vertex divides its score evenly among its outgoing edges, and one
    without any passes nothing on. Ranks are scores scaled to add up to the
    number of vertices.

    Scores are worked out anew from all others until no score moves by more
    than ``tolerance`` times the least possible score. As each vertex passes on
    at most 0.85 of a change, every score is then within ``tolerance`` of its
    exact value, relative to that value. ``steps`` such passes make a round.
    The next one starts from the mean of the round's scores whose weights make
    the changes cancel out best, which saves about a third of all passes.
    """
    links, sources = _weighted_links(edges, share_links)
    # The links stay where they are in all rounds, a row per source and share; only scores move.
    links = links.repartition("src", "share").groupBy("src", "share").agg(F.collect_list(F.struct("dst", "weight")).alias("to")).persist()
    start = vertices.select("id").distinct().join(sources, F.col("id") == F.col("src"), "left")
    scores = written(start.select("id", F.coalesce("shares", F.lit(0)).alias("shares"), F.lit(1.0).alias("score")), "scores")
    least, change, mean_helps = 1 - DAMPING, np.inf, True
    while True:
        past = []
        for k in range(steps):
            # Share -1 has no links and keeps the vertex itself. Each pass reads the scores once, so plans grow by one join.
            sent = scores.withColumn("share", F.explode(F.sequence(F.lit(-1), F.col("shares") - 1)))
            own = F.col("share") < 0
            passed = sent.join(links.withColumnsRenamed({"src": "id"}), ["id", "share"], "left").select("*", F.explode_outer("to").alias("link"))
            kept = {"shares": "shares", **{c: c for c in past}, f"score_{k}": "score"}
            scores = passed.select(
                F.when(own, F.col("id")).otherwise(F.col("link.dst")).alias("id"),
                F.when(own, least).otherwise(DAMPING * F.col("score") * F.col("link.weight")).alias("part"),
                *[F.when(own, F.col(c)).alias(name) for name, c in kept.items()],
            ).groupBy("id").agg(F.sum("part").alias("score"), *[F.max(name).alias(name) for name in kept])
            past.append(f"score_{k}")
        scores = written(scores, "scores")
        after = [*past[1:], "score"]
        moves = [F.col(b) - F.col(a) for a, b in zip(past, after, strict=True)]
        moved, total, count, changed, *products = scores.agg(
            F.max(F.abs(moves[-1])), F.sum("score"), F.count("*"), F.sum(F.abs(moves[-1])), *[F.sum(x * y) for x in moves for y in moves]).first()
        if not count or moved <= tolerance * least:
            links.unpersist()
            return scores.select("id", (F.col("score") * (count / total if count else 1)).alias("rank"))
        # Passes alone shrink the sum of changes by so much, so they go on alone if a mean ever did worse.
        mean_helps = mean_helps and changed <= DAMPING ** steps * change
        change = changed
        if mean_helps:
            weights = np.linalg.lstsq(np.reshape(products, (steps, steps)), np.ones(steps), rcond=1e-12)[0]
            weights /= weights.sum()
            scores = scores.withColumn("score", sum(float(w) * F.col(c) for w, c in zip(weights, after, strict=True)))
        scores = scores.select("id", "shares", "score")


def _roots(parents: DataFrame) -> DataFrame:
    """(id, root) of trees given as (id, parent), where a root is its own parent.

    Each round doubles the distance that a vertex sees, so a path of any length
    takes a number of rounds in its logarithm.
    """
    while True:
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("next"))
        moved = written(parents.join(above, "parent").select("id", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved")), "roots")
        parents = moved.select("id", "parent")
        if not moved.where("moved").limit(1).count():
            return parents.withColumnRenamed("parent", "root")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the least id that edges join each vertex to, whatever their direction.

    Every vertex picks the least of itself and its neighbours. These picks form
    trees, each of which becomes one vertex of a smaller graph that has only the
    edges between trees. No tree but a whole component is a single vertex, so
    each round at least halves the vertices. The trees of all rounds, followed
    from the last one back, name the component.
    """
    pairs = written(edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "pairs")
    rounds = []
    while pairs.limit(1).count():
        ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = _roots(ends.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("parent")))
        rounds.append(roots)
        left = pairs.join(roots.select(F.col("id").alias("a"), F.col("root").alias("x")), "a") \
            .join(roots.select(F.col("id").alias("b"), F.col("root").alias("y")), "b").where("x != y")
        pairs = written(left.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "pairs")
    found = None
    for roots in reversed(rounds):
        if found is None:
            found = roots
        else:
            later = found.select(F.col("id").alias("root"), F.col("root").alias("last"))
            found = written(roots.join(later, "root", "left").select("id", F.coalesce("last", "root").alias("root")), "components")
    ids = vertices.select("id").distinct()
    if found is None:
        return ids.withColumn("component", F.col("id"))
    return ids.join(found, "id", "left").select("id", F.coalesce("root", "id").alias("component"))
