"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and long chains converge in a number of iterations roughly logarithmic in their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize


def build_edges(df: DataFrame, node_col: str, match_col: str) -> DataFrame:
    """Build edges (``node``, smaller ``root``) connecting all nodes with the same ``match_col``.

    Each node links only to the smallest node with that value, so the edge count stays linear.
    """
    nodes_df = df.select(F.col(node_col).alias("node"), match_col).dropna()
    roots_df = (
        nodes_df.groupBy(match_col)
        .agg(F.min("node").alias("root"), F.max("node").alias("highest"))
        .filter("root < highest")
    )
    return (
        join_lookup(nodes_df, roots_df, match_col, "inner")
        .filter("node > root")
        .select("node", "root")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's smallest node, ``root``, omitting the roots.

    ``edges`` has the same two columns, with ``root`` the smaller endpoint of each edge.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_alias)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = join_lookup(edges, _find_min_neighbours(edges, "root"), "root")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_lookup(edges, _find_min_neighbours(edges, "node"), "node")
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees_df.filter("side = 0 AND edges > 1").isEmpty()
