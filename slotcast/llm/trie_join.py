"""Hamming-distance similarity join on 64-bit fingerprints, using a binary trie self-join.

Trie nodes are traversed in pairs. Each pair tracks the Hamming distance between its two prefixes
and is pruned once that exceeds the maximum. Spark joins expand the upper levels until both subtrees
of a pair are small, regardless of skew, and a single task then traverses the rest of that pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import lengths_to_offsets
from slotcast.llm.components import reduce_to_stars
from slotcast.operators.joins import join_lookup_table
from slotcast.session import materialize, get_parallelism

FINGERPRINT_BITS = 64
BITS_PER_JOIN = 4
SUBTREE_SIZE = 32_768
FRONTIER_SIZE = 1 << 15


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, depth: int, errors: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprint pairs within ``max_distance`` under two trie nodes at ``depth``.

    A node is a range of the sorted, distinct, unsigned fingerprints ``left`` or ``right``, and
    ``errors`` is the Hamming distance between the two prefixes. If it is zero, both sides are the
    same node and each pair is emitted only once.
    """
    cumulative_ones: dict[int, tuple[np.ndarray, ...]] = {}
    frontiers = [(depth, np.array([[0], [len(left)], [0], [len(right)], [errors]]))]
    while frontiers:
        depth, frontier = frontiers.pop()
        # Nodes with one fingerprint each cannot branch, so compute their full distance directly.
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        a = left[frontier[0, is_leaf_pair]]
        b = right[frontier[2, is_leaf_pair]]
        is_close = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
        yield a[is_close], b[is_close]
        if is_leaf_pair.all():
            continue

        if depth not in cumulative_ones:
            bit = np.uint64(1 << (FINGERPRINT_BITS - 1 - depth))
            cumulative_ones[depth] = tuple(
                lengths_to_offsets(side & bit != 0) for side in (left, right)
            )
        children = _expand_frontier(
            frontier[:, ~is_leaf_pair], *cumulative_ones[depth], max_distance
        )
        for start in range(0, children.shape[1], FRONTIER_SIZE):
            frontiers.append((depth + 1, children[:, start : start + FRONTIER_SIZE]))


def _expand_frontier(
    frontier: np.ndarray,
    left_ones: np.ndarray,
    right_ones: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the pairs of non-empty child nodes whose prefixes are within ``max_distance``."""
    a_start, a_end, b_start, b_end, errors = frontier
    a_bounds = (a_start, a_end - left_ones[a_end] + left_ones[a_start], a_end)
    b_bounds = (b_start, b_end - right_ones[b_end] + right_ones[b_start], b_end)
    child_pairs = []
    for a, b in ((0, 0), (0, 1), (1, 0), (1, 1)):
        distance = errors + (a != b)
        is_candidate = (
            (distance <= max_distance)
            & (a_bounds[a] < a_bounds[a + 1])
            & (b_bounds[b] < b_bounds[b + 1])
        )
        indices = np.flatnonzero(is_candidate & (errors > 0) if a > b else is_candidate)
        child_pairs.append(
            [
                row[indices]
                for row in (*a_bounds[a : a + 2], *b_bounds[b : b + 2], distance)
            ]
        )
    return np.concatenate(child_pairs, axis=1)


def find_hamming_edges(
    rows: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return edges (``left``, ``right``) that connect similar values of ``fingerprint``.

    Two fingerprints share a connected component if and only if a chain of fingerprints, each at
    most ``max_distance`` bits from the next, links them. A task holds two subtrees of at most
    ``subtree_size`` distinct fingerprints each.
    """
    spark = rows.sparkSession
    active_df = materialize(rows.select("fingerprint").dropna().distinct())
    frontier_df = spark.range(0, 1, 1, 1).selectExpr(
        "id AS a", "id AS b", "0 AS errors"
    )
    task_dfs = []
    for depth in range(BITS_PER_JOIN, FINGERPRINT_BITS + 1, BITS_PER_JOIN):
        active_df = active_df.withColumn(
            "node", F.shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth)
        )
        pairs_df = materialize(
            _expand_node_pairs(
                frontier_df, active_df.groupBy("node").count(), max_distance
            )
        )
        fits_in_task = F.col("size") <= subtree_size
        task_dfs.append(
            _with_subtrees(pairs_df.filter(fits_in_task), active_df).withColumn(
                "depth", F.lit(depth)
            )
        )
        frontier_df = pairs_df.filter(~fits_in_task)
        if frontier_df.isEmpty():
            break
        active_df = materialize(
            _filter_fingerprints_by_node(frontier_df, active_df).select("fingerprint")
        )

    def find_subtree_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *sides, errors, depth in zip(*batch.columns):
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in sides
                )
                edges = np.empty((2, 0), np.uint64)
                for matches in find_close_pairs(
                    left, right, depth.as_py(), errors.as_py(), max_distance
                ):
                    if len(matches[0]):
                        edges = np.stack(reduce_to_stars(*np.hstack([edges, matches])))
                yield pa.record_batch(
                    list(edges.view(np.int64)), names=["left", "right"]
                )

    subtree_pairs_df = reduce(DataFrame.unionByName, task_dfs).repartition(
        get_parallelism(spark)
    )
    return subtree_pairs_df.mapInArrow(find_subtree_edges, "left bigint, right bigint")


def _expand_node_pairs(
    pairs_df: DataFrame, nodes_df: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs to child pairs within ``max_distance``, with the larger subtree's size."""
    for side in "ab":
        children_df = nodes_df.selectExpr(
            f"shiftrightunsigned(node, {BITS_PER_JOIN}) AS {side}",
            f"node AS {side}_child",
            f"count AS {side}_size",
        )
        pairs_df = pairs_df.join(children_df, side)
    return pairs_df.selectExpr(
        "a_child AS a",
        "b_child AS b",
        f"errors + bit_count((a_child ^ b_child) & {2**BITS_PER_JOIN - 1}) AS errors",
        "greatest(a_size, b_size) AS size",
        "errors = 0 AND a_child > b_child AS mirrored",
    ).filter(f"errors <= {max_distance} AND NOT mirrored")


def _filter_fingerprints_by_node(
    pairs_df: DataFrame, fingerprints_df: DataFrame
) -> DataFrame:
    nodes_df = pairs_df.selectExpr("explode(array(a, b)) AS node").distinct()
    return join_lookup_table(fingerprints_df, nodes_df, ["node"], "left_semi")


def _with_subtrees(pairs_df: DataFrame, fingerprints_df: DataFrame) -> DataFrame:
    subtrees_df = (
        _filter_fingerprints_by_node(pairs_df, fingerprints_df)
        .groupBy("node")
        .agg(F.collect_list("fingerprint"))
    )
    for side in "ab":
        pairs_df = pairs_df.join(subtrees_df.toDF(side, f"{side}_subtree"), side)
    return pairs_df.select("a_subtree", "b_subtree", "errors")
