"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import stack
from geomart.llm.groups import salted_lookup, with_group_aggregates
from geomart.scratch import staged


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        stack(["node", "is_child"], (F.col("child"), True), (F.col("parent"), False))
    )
    is_unconverged = (F.bool_or("is_child") & (F.count("*") > 1)).alias("unsettled")
    return (
        endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").count() == 0
    )


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Point each child at its grandparent and reassign its other edges to its smallest parent."""
    grandparents = (
        edges.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    enriched_edges = with_group_aggregates(
        edges, ["child"], "parent", smallest=F.min("parent")
    )
    enriched_edges = salted_lookup(
        enriched_edges, grandparents, "parent", salt_by="child"
    )
    src = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("smallest")
    )
    dst = F.coalesce("grandparent", "parent")
    non_loop_edges = enriched_edges.filter(src != dst)
    return non_loop_edges.select(
        F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    ).distinct()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``'s smallest node, given edges from ``child`` to a smaller ``parent``.

    The smallest node itself is omitted. Each iteration halves path lengths, and star graphs need no iterations (Liu
    and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    """
    edges = staged(edges.select("child", "parent").distinct())
    while not _is_star_forest(edges):
        edges = staged(_hook_and_shortcut(edges))
    return edges.toDF("node", "component")
