"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The number of iterations is logarithmic in the path length. Each step is a min aggregation and a
join, so the neighbours of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.joins import lookup_join, salted_join
from ledgermatch.operators.skew import hot_key_condition
from ledgermatch.sources.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (`node`, `root`) pairs for the connected components of an undirected graph.

    `edges_df` must have two non-null columns of the same type. `root` is the minimum node of the
    component. Root nodes have no row of their own.
    """
    src, dst = edges_df.columns
    edges = edges_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        is_hot = hot_key_condition(_ends(edges), ["node"])
        edges = materialize(_small_star(_large_star(edges, is_hot), is_hot))
    return edges.toDF("node", "root")


def build_group_edges(df: DataFrame, by: Sequence[str], node_col: str) -> DataFrame:
    """Build edges that connect each node to the minimum node of its group."""
    groups = df.groupBy(*by).agg(
        F.min(node_col).alias("smallest"), F.count("*").alias("members")
    )
    multi_member_groups = groups.filter(F.col("members") > 1)
    return (
        salted_join(df, multi_member_groups, by, "inner")
        .filter(F.col(node_col) != F.col("smallest"))
        .select(node_col, "smallest")
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame, is_hot: Column | None) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges.withColumnRenamed("low", "node"),
        _smallest_neighbours(edges),
        ["node"],
        is_hot=is_hot,
    )
    return joined.select("high", F.coalesce("smallest", "node").alias("low")).distinct()


def _small_star(edges: DataFrame, is_hot: Column | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("node")).otherwise(
        F.col("low")
    )
    joined = lookup_join(
        edges.withColumnRenamed("high", "node"),
        _smallest_neighbours(edges),
        ["node"],
        is_hot=is_hot,
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _ends(edges)
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), F.count("*").alias("degree"))
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
