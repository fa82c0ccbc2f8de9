"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.staging import Store
from gridloom.operators.joins import join_skewed_lookup


def find_connected_components(edges: DataFrame, materialize: Store) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `edges` has the same columns, with `node >= root`. Every step is an aggregation or a join, so no task holds a
    node's adjacency list in memory, and the number of edges never grows.
    """
    edges = materialize(edges.select("node", "root").filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_skewed_lookup(
        edges, _min_root_per_node(edges, "root"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_skewed_lookup(edges, _min_root_per_node(edges, "node"), ["node"])
    return joined.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    has_extra_edges = (F.max("has_root") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
