"""A directed, labelled property graph kept as vertex and edge DataFrames.

Vertices are ``(id, name, role)`` and edges ``(src, dst, label)``. Edge
endpoints without a vertex row get the default attribute
``('Unknown', 'Missing')``; parallel edges and self-loops are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.session import work_root

DEFAULT_NAME, DEFAULT_ROLE = "Unknown", "Missing"


def build_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, name, role, is_default): one row per id of the vertex table or of an edge end.

    A repeated vertex id keeps its least (name, role), nulls first. One
    aggregation over vertex rows and edge ends does it all, without a join;
    partial aggregation collapses hub ids before the shuffle.
    """
    attrs = vertices.select("id", F.struct("name", "role").alias("_a"), F.lit(0).alias("_edge_only"))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")) \
        .select("id", F.lit(None).cast("struct<name:string,role:string>").alias("_a"), F.lit(1).alias("_edge_only"))
    merged = attrs.unionByName(ends).groupBy("id").agg(
        F.min("_a").alias("_a"), (F.min("_edge_only") == 1).alias("is_default"))
    return merged.select(
        "id", F.when(F.col("is_default"), F.lit(DEFAULT_NAME)).otherwise(F.col("_a.name")).alias("name"),
        F.when(F.col("is_default"), F.lit(DEFAULT_ROLE)).otherwise(F.col("_a.role")).alias("role"),
        "is_default")


def edge_list(edges: DataFrame) -> DataFrame:
    """The edges as given: parallel edges, self-loops and null labels kept."""
    return edges.select("src", "dst", "label")


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge with both endpoints' attributes and a readable line.

    Hub vertices receive a large share of edges; the vertex side is broadcast
    when its size allows, otherwise adaptive execution splits the hot keys.
    """
    spark = vertices.sparkSession
    work_root(spark)
    # Both endpoint joins and their size checks read the built table; it is stored once.
    built = build_vertices(vertices, edges).checkpoint(eager=True)
    src = built.select(F.col("id").alias("src"), F.col("name").alias("src_name"), F.col("role").alias("src_role"))
    dst = built.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"), F.col("role").alias("dst_role"))
    joined = edge_list(edges).join(src, "src").join(dst, "dst")
    text = F.format_string("%s (%s) -- %s --> %s (%s)", "src_name", "src_role", "label", "dst_name", "dst_role")
    return joined.select("src", "dst", "label", "src_name", "src_role", "dst_name", "dst_role", text.alias("text"))


def map_vertices(built: DataFrame) -> DataFrame:
    """(id, attr): each vertex attribute replaced by its upper-cased name."""
    return built.select("id", F.upper("name").alias("attr"))


def degrees(edges: DataFrame) -> DataFrame:
    """Edges touching each vertex in either direction; a self-loop counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edge rows per source id; ids without outgoing edges give no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edge rows per destination id; ids without incoming edges give no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
