"""Connected components, using union-find within a task and star contraction across a DataFrame."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evalframe.operators.joins import join_skewed_groups
from evalframe.sources.scratch import materialise


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of vertices, updating ``roots`` in place with the smallest vertex in each one's component."""
    while (is_disconnected := roots[left] != roots[right]).any():
        left = roots[left[is_disconnected]]
        right = roots[right[is_disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest vertex in its component, given edges from ``node`` to a smaller ``root``.

    The smallest vertex has no row of its own. Large-star and small-star steps (Kiveris et al., 2014) alternate
    without increasing the edge count, and a path of ``n`` vertices converges in about ``log n`` steps. The smaller
    endpoint is only used as the key of a partial aggregation and a splittable join, so a high-degree vertex doesn't
    send all its neighbours to one task.
    """
    while not _is_star_forest(edges):
        min_roots = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("beyond")
        )
        large_star = join_skewed_groups(edges, min_roots, ["root"], "left").select(
            "node", F.coalesce("beyond", "root").alias("end")
        )
        with_min_root = large_star.withColumn(
            "root", F.min("end").over(Window.partitionBy("node"))
        )
        node = F.when(F.col("end") == F.col("root"), F.col("node")).otherwise(
            F.col("end")
        )
        edges = materialise(with_min_root.select(node.alias("node"), "root").distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return (
        degrees.agg(
            F.count_if((F.col("is_leaf") == 1) & (F.col("degree") > 1))
        ).first()[0]
        == 0
    )
