"""Distributed computation of a graph's connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import join_dimension
from wardlens.sources.scratch import materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Edges are directed from the larger node to the smaller.
    Each iteration links a node's targets to the smallest of them (hooking) and points the node at
    its grandparent (pointer jumping), so paths shrink geometrically until the graph is a star
    forest. Each iteration is materialized to truncate the lineage.
    """
    node_cols = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("target")
    )
    while True:
        directed_df = materialize(
            directed_df.filter(F.col("node") != F.col("target")).distinct()
        )
        if _is_star_forest(directed_df):
            return directed_df.withColumnRenamed("target", "root")
        directed_df = _compress_paths(directed_df)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both incoming and outgoing edges."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("target", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.sum("points").alias("out"), F.count("*").alias("all")
    )
    return degrees_df.filter((F.col("out") > 0) & (F.col("all") > 1)).count() == 0


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    parents_df = materialize(
        edges_df.groupBy("node").agg(F.min("target").alias("parent"))
    )
    hook_edges_df = join_dimension(
        edges_df, parents_df, "node", spread_by="target"
    ).select("target", "parent")
    grandparents_df = parents_df.toDF("parent", "grandparent")
    ancestors_df = join_dimension(
        parents_df, grandparents_df, "parent", spread_by="node", how="left"
    )
    jump_edges_df = ancestors_df.select("node", F.coalesce("grandparent", "parent"))
    return jump_edges_df.union(hook_edges_df).toDF("node", "target")
