"""Connected components, computed within a task for small graphs and distributed for large ones."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.support.shuffles import settle
from stocktide.scaling.joins import lookup_join


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node from 0 to `n_nodes` - 1, return the minimum node in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `root`.

    The minimum node itself has no output row. Large-star and small-star steps alternate until only
    stars remain (Kiveris et al., 2014). This converges in few iterations even on long chains and
    never increases the edge count. High-degree nodes only go through partial aggregations and
    joins that Spark can split to handle skew.
    """
    edges = settle(edges.distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(settle(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 and n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"], "inner")
    return joined.select(
        new_child.alias("node"), F.col("least").alias("root")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))
