"""Event, text, graph-name and feed jobs against row-at-a-time references."""

import json
import re

import duckdb
import pytest
from saleslake.operators import graph as G
from saleslake.sources.tables import read_table

WS = re.compile(r"[ \t\n\x0b\f\r]")


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _int(text, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", text or ""):
        return None
    v = int(text)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def reference_events(folder):
    rows = duckdb.sql(f"SELECT seq, epoch_ms(arrival_ts), line FROM '{folder}/event_lines.parquet'").fetchall()
    events = []
    for seq, arrival, line in rows:
        toks = [t for t in WS.split(line) if t]
        for pos, tok in enumerate(toks, 1):
            parts = tok.split(",")
            if len(parts) < 3:
                continue
            ms, value = _int(parts[1], 64), _int(parts[2], 32)
            if ms is None or value is None:
                continue
            events.append((arrival, seq, pos, parts[0], ms, value))
    return sorted(events)


def test_upper_names(spark, folder):
    vertices, edges = read_table(spark, folder, "graph_vertices"), read_table(spark, folder, "graph_edges")
    built = {r.id: r.name for r in G.build_vertices(vertices, edges).collect()}
    got = {r.id: r.attr for r in G.map_vertices(G.build_vertices(vertices, edges)).collect()}
    assert got == {i: (n.upper() if n is not None else None) for i, n in built.items()}
