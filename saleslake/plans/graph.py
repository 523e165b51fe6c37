"""Batch jobs over the property graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import session as S
from saleslake.operators import graph as G
from saleslake.operators import links as L
from saleslake.sinks.files import print_lines
from saleslake.sources.tables import read_table


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    S.prepare(spark)
    return read_table(spark, folder, "graph_vertices"), read_table(spark, folder, "graph_edges")


def build_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex table of the graph, with default vertices for edge ends that lack a row."""
    return G.build_vertices(*_tables(spark, folder))


def edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table of the graph."""
    return G.edge_list(_tables(spark, folder)[1])


def triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge with both endpoints' attributes and a readable line."""
    return G.triplets(*_tables(spark, folder))


def map_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex with its name in upper case."""
    return G.map_vertices(G.build_vertices(*_tables(spark, folder)))


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Edges touching each vertex in either direction."""
    return G.degrees(_tables(spark, folder)[1])


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing edges per vertex."""
    return G.out_degrees(_tables(spark, folder)[1])


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming edges per vertex."""
    return G.in_degrees(_tables(spark, folder)[1])


def pagerank(spark: SparkSession, folder: str, tolerance: float = 0.002) -> DataFrame:
    """The rank of every vertex by the links that point to it; ranks add up to the number of vertices."""
    vertices, edges = _tables(spark, folder)
    return L.pagerank(G.build_vertices(vertices, edges), edges, tolerance)


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """The least vertex id that each vertex is joined to by edges of any direction."""
    vertices, edges = _tables(spark, folder)
    return L.connected_components(G.build_vertices(vertices, edges), edges)


def graph_demo(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    """Build the graph and print each view from the tasks that hold it; returns the triplet lines.

    The vertex table is checkpointed once, so every printed view reuses it.
    """
    vertices, edges = _tables(spark, folder)
    S.work_root(spark)
    built = G.build_vertices(vertices, edges).checkpoint(eager=True)
    views = {"vertices": built, "edges": G.edge_list(edges), "upper-cased vertices": G.map_vertices(built),
             "degrees": G.degrees(edges), "out-degrees": G.out_degrees(edges)}
    lines = G.triplets(vertices, edges).select("src", "dst", "text")
    if echo:
        for title, view in views.items():
            print(title)
            print_lines(view.select(F.to_json(F.struct("*")).alias("line")))
        print("triplets")
        print_lines(lines.select(F.col("text").alias("line")))
    return lines


# Reference SQL over the same tables (views named after them), in DuckDB's dialect.
EDGE_LIST_SQL = "SELECT src, dst, label FROM graph_edges"

DEGREES_SQL = """
SELECT id, count(*) AS degree
FROM (SELECT src AS id FROM graph_edges UNION ALL SELECT dst AS id FROM graph_edges) GROUP BY id
"""

OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM graph_edges GROUP BY src"

IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM graph_edges GROUP BY dst"

BUILT_VERTICES_SQL = """
WITH chosen AS (SELECT id, name, role FROM graph_vertices
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, role ASC NULLS FIRST) = 1),
     ends AS (SELECT src AS id FROM graph_edges UNION SELECT dst AS id FROM graph_edges)
SELECT id, name, role, false AS is_default FROM chosen
UNION ALL
SELECT id, 'Unknown' AS name, 'Missing' AS role, true AS is_default FROM ends
WHERE id NOT IN (SELECT id FROM chosen)
"""

TRIPLET_LINES_SQL = """
WITH chosen AS (SELECT id, name, role FROM graph_vertices
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, role ASC NULLS FIRST) = 1),
     ends AS (SELECT src AS id FROM graph_edges UNION SELECT dst AS id FROM graph_edges),
     built AS (SELECT id, name, role FROM chosen
               UNION ALL SELECT id, 'Unknown', 'Missing' FROM ends WHERE id NOT IN (SELECT id FROM chosen))
SELECT e.src, e.dst, e.label, s.name AS src_name, s.role AS src_role, d.name AS dst_name, d.role AS dst_role,
       coalesce(s.name, 'null') || ' (' || coalesce(s.role, 'null') || ') -- ' || coalesce(e.label, 'null')
         || ' --> ' || coalesce(d.name, 'null') || ' (' || coalesce(d.role, 'null') || ')' AS text
FROM graph_edges e JOIN built s ON e.src = s.id JOIN built d ON e.dst = d.id
"""
