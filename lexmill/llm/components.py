"""Distributed connected components of a graph."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from lexmill.llm.skew import join_salted, with_group_aggregates
from lexmill.plans.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node of its ``component``.

    The minimum node of each component has no row of its own. Nodes may be of any orderable type.
    Self-loops, duplicate edges and edges with a null endpoint are ignored.

    Each iteration hooks every node to its minimum neighbor and halves the resulting paths (Liu
    and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The edge
    count never grows, and the edges of high-degree nodes are salted across all tasks.
    """
    src, dst = col("first"), col("second")
    oriented_df = edges_df.toDF("first", "second").filter(src != dst)
    oriented_df = oriented_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    labels_df, n_changed = _materialize_edges(
        oriented_df.withColumn("moved", lit(True))
    )
    while n_changed:
        labels_df, n_changed = _materialize_edges(_hook_and_shortcut(labels_df))
    return labels_df


def _hook_and_shortcut(edges_df: DataFrame) -> DataFrame:
    """Point each edge at its target's parent and move all but one edge of a node to its parent."""
    parent = F.min("component").alias("parent")
    hooked_df = with_group_aggregates(edges_df, "node", parent, spread_by="component")
    target_parents_df = edges_df.groupBy("node").agg(parent).toDF("component", "onward")
    hooked_df = join_salted(
        hooked_df, target_parents_df, "component", "left", spread_by="node"
    )
    is_parent_edge = col("component") == col("parent")
    src = when(is_parent_edge, col("node")).otherwise(col("parent"))
    dst = coalesce("onward", "component")
    # Keep a would-be self-loop as a copy of the parent edge so the change is still detected.
    src = when(src == dst, col("node")).otherwise(src)
    return hooked_df.select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("component"),
        (~is_parent_edge | col("onward").isNotNull()).alias("moved"),
    )


def _materialize_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate and materialize the edges, and count how many changed."""
    observation = Observation()
    deduped_df = edges_df.groupBy("node", "component").agg(
        F.max("moved").alias("moved")
    )
    observed_df = deduped_df.observe(observation, count_if("moved").alias("moved"))
    return materialize(observed_df.drop("moved")), observation.get["moved"]
