"""Connected components: a distributed algorithm for edge DataFrames, and in-memory union-find for a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.operators.joins import skew_safe_lookup
from storefolio.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``component``, the smallest id it is connected to.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star, which takes a
    logarithmic number of passes. A high-degree node is pre-aggregated to one row, and its edges are spread over tasks.
    """
    edges = links.select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    )
    edges = materialize(edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def union_labels(
    labels: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> None:
    """Merge the components of each pair in place, keeping the smallest label. Labels are indices into the array."""
    while len(left_idx):
        is_unmerged = labels[left_idx] != labels[right_idx]
        left_idx = left_idx[is_unmerged]
        right_idx = right_idx[is_unmerged]
        parents = np.arange(len(labels))
        np.minimum.at(
            parents,
            np.maximum(labels[left_idx], labels[right_idx]),
            np.minimum(labels[left_idx], labels[right_idx]),
        )
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        labels[:] = parents[labels]


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return skew_safe_lookup(edges, _min_neighbours(edges, "low"), "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_safe_lookup(edges, _min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.where("is_high = 1 AND degree > 1").isEmpty()
