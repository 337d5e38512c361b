"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.operators.joins import join_lookup_table
from slotcast.session import materialize


def reduce_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with an edge from every other node to its minimum node.

    Each task applies this to its local edges, so it emits only one edge per member of a dense
    component.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``pairs_df`` has the columns ``left`` and ``right``; edges with a null endpoint are ignored.
    Large-star and small-star steps (Kiveris et al., 2014) alternate until only stars remain, which
    takes a logarithmic number of steps in practice. Both use a partial aggregation and a join that
    splits hot keys, so no task has to hold a node's full adjacency list.
    """
    edges_df = materialize(
        pairs_df.selectExpr(
            "greatest(left, right) AS high", "least(left, right) AS low"
        )
        .filter("high > low")
        .distinct()
    )
    while True:
        endpoints_df = edges_df.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, lower)"
        )
        nodes_df = materialize(
            endpoints_df.groupBy("node")
            .agg(F.min("lower").alias("root"), F.count("*").alias("degree"))
            .filter("root IS NOT NULL")
        )
        if nodes_df.filter("degree > 1").isEmpty():
            return nodes_df.select("node", "root")
        edges_df = materialize(_small_star(_large_star(edges_df, nodes_df)))


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it is smaller."""
    joined_df = join_lookup_table(
        edges_df, nodes_df.selectExpr("node AS low", "root"), ["low"], "left"
    )
    return joined_df.selectExpr("high", "coalesce(root, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = join_lookup_table(edges_df, min_neighbour_df, ["high"], "inner")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
