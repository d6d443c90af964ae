"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

An edge always points from a `node` to a smaller `parent`. Each step is an aggregation and a join,
so a node's full adjacency list is never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from epitally.llm.frames import prepare_skew_join, stored


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each non-root `node` in `links` (`a`, `b`) with the minimum node of its `component`."""
    edges = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    edges = stored(edges.filter(col("node") != col("parent")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return prepare_skew_join(min_parents, "least-parents")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_get_min_parents(edges, "parent"), "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_get_min_parents(edges, "node"), "node")
    source_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    return joined.select(source_node.alias("node"), col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent has no other edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()
