"""Ranks against an exact solver and components against union-find, on the tables and on made-up graphs."""

import random

import numpy as np
import pytest

from saleslake.operators import links as L
from saleslake.operators.links import connected_components, pagerank
from saleslake.plans import graph as P
from saleslake.sources.tables import read_table


def frames(spark, ids, edges):
    return (spark.createDataFrame([(i,) for i in ids], "id long"),
            spark.createDataFrame([(*e, "knows") for e in edges], "src long, dst long, label string"))


def exact_ranks(ids, edges):
    """The ranks as the solution of a system of linear equations."""
    ids = sorted({*ids, *(v for e in edges for v in e)})
    place = {v: k for k, v in enumerate(ids)}
    out = np.bincount([place[s] for s, _ in edges], minlength=len(ids))
    passed = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        passed[place[d], place[s]] += 0.85 / out[place[s]]
    scores = np.linalg.solve(np.eye(len(ids)) - passed, np.full(len(ids), 0.15))
    return dict(zip(ids, scores * len(ids) / scores.sum(), strict=True))


def joined(ids, edges):
    """Components by union-find."""
    parent = {v: v for v in {*ids, *(v for e in edges for v in e)}}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for e in edges:
        a, b = sorted(map(find, e))
        parent[b] = a
    return {v: find(v) for v in parent}


def tables(spark, folder):
    return ([r.id for r in read_table(spark, folder, "graph_vertices").collect()],
            [(r.src, r.dst) for r in read_table(spark, folder, "graph_edges").collect()])


def close(got, expected):
    assert got.keys() == expected.keys()
    assert max(abs(got[v] / expected[v] - 1) for v in expected) < 0.01


@pytest.mark.parametrize("name", ["small", "odd"])
def test_both_on_the_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    ids, edges = tables(spark, folder)
    ranks = dict(map(tuple, P.pagerank(spark, folder).collect()))
    close(ranks, exact_ranks(ids, edges))
    unlinked = {ranks[v] for v in ranks if v not in {d for _, d in edges}}
    assert unlinked == {min(ranks.values())}
    assert dict(map(tuple, P.connected_components(spark, folder).collect())) == joined(ids, edges)


def test_ranks_of_dead_ends_loops_and_a_split_source(spark):
    # A loop, parallel edges, a cycle, a dead end and a vertex that links to most others.
    edges = [(1, 1), (1, 2), (1, 2), (2, 3), (3, 2), (3, 4), *((9, k) for k in range(1, 60)), (30, 9)]
    vertices, links = frames(spark, range(70), edges)
    close(dict(map(tuple, pagerank(vertices, links, share_links=7).collect())), exact_ranks(range(70), edges))


def test_ranks_need_few_rounds(spark, monkeypatch):
    # A made-up graph that takes seven rounds if each starts where the one before ended.
    draw = random.Random(3)
    edges = [(draw.randrange(100), draw.randrange(100)) for _ in range(400)]
    vertices, links = frames(spark, range(100), edges)
    stored, real = [], L.written
    monkeypatch.setattr(L, "written", lambda df, purpose: stored.append(purpose) or real(df, purpose))
    close(dict(map(tuple, pagerank(vertices, links).collect())), exact_ranks(range(100), edges))
    # The first table holds the start.
    assert stored.count("scores") - 1 < 7


def test_components_of_long_and_shuffled_chains(spark):
    draw = random.Random(8)
    order = draw.sample(range(10_000, 12_000), 2000)
    chain = [(k, k + 1) for k in range(1, 3000)]
    edges = [*chain, *zip(order, order[1:]), (5000, 5000), (-7, 6000), (6000, -7)]
    vertices, links = frames(spark, [0, 1, 5001], edges)
    ids = vertices.union(links.select("src")).union(links.select("dst"))
    assert dict(map(tuple, connected_components(ids, links).collect())) == joined([0, 5001], edges)


def test_graphs_without_edges_or_vertices(spark):
    vertices, links = frames(spark, [3, 4, 4], [(1, 2)])
    none = links.limit(0)
    assert sorted(map(tuple, pagerank(vertices, none).collect())) == [(3, 1.0), (4, 1.0)]
    assert sorted(map(tuple, connected_components(vertices, none).collect())) == [(3, 3), (4, 4)]
    assert pagerank(vertices.limit(0), none).collect() == connected_components(vertices.limit(0), none).collect() == []
