"""Merkle trees stored as a table of nodes, each labelled with the interval of leaf ranks it covers.

Leaves are ranked consecutively across all trees, and each tree occupies a contiguous range. A node
covers the ranks ``[lo, hi)``, so its ancestors are the nodes whose intervals contain its own, and
its siblings cover the rest of the parent's interval on either side.

Levels are processed in bands of consecutive levels. A node has a bounded number of descendants in a
band, so the number of rows per group or join key does not grow with the size of a tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.session import materialize, get_parallelism

# Limit on a node's descendants within a band, which determines the number of levels per band.
BAND_NODES = 256

_CHILDREN_TYPE = "array<struct<lo: bigint, hi: bigint, digest: string>>"
_EMPTY_PROOF = (
    "CAST(array() AS array<struct<left: array<string>, right: array<string>>>)"
)


@dataclass(frozen=True)
class HashForest:
    """Merkle trees in which every ``fanout`` consecutive nodes (fewer at the end) share a parent.

    A parent's digest is the SHA-256 of its children's concatenated hex digests.

    Attributes:
        nodes: The ``tree``, its ``size``, and the ``level``, ``lo``, ``hi``, ``digest`` and
            ``children`` of each internal node. A single-leaf tree stores its leaf as the root.
        height: The maximum level.
    """

    nodes: DataFrame
    fanout: int
    height: int

    @classmethod
    def grow(cls, leaves: DataFrame, fanout: int, max_tree_size: int) -> HashForest:
        """Build trees of at most ``max_tree_size`` leaves each, with one shuffle per band.

        Each leaf has a ``rank``, a ``digest``, its tree's first rank as ``tree``, and the ``size``
        of that tree.
        """
        if fanout < 2:
            raise ValueError(
                f"a parent needs room for at least 2 children, not {fanout}"
            )
        height = _tree_height(max_tree_size, fanout)
        leaves = leaves.selectExpr(
            "tree", "size", "0 AS level", "rank AS lo", "rank + 1 AS hi", "digest"
        ).withColumn("children", F.expr(f"CAST(NULL AS {_CHILDREN_TYPE})"))
        node_dfs = [leaves.filter("size = 1")]
        current_nodes = leaves
        for band in _level_bands(height, fanout):
            current_nodes = materialize(
                _build_band_nodes(
                    _select_band_inputs(current_nodes, band, fanout), band, fanout
                )
            )
            node_dfs.append(current_nodes)
        return cls(reduce(DataFrame.unionByName, node_dfs), fanout, height)

    def roots(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree``."""
        return self.nodes.filter("hi - lo = size").select("tree", "digest")

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add the Merkle ``proof`` of each ``rank``: its ``left`` and ``right`` siblings per level.

        Ranks must be unique. The upper part of a proof is computed once and propagated down band by
        band, and completed proofs are not shuffled.
        """
        bottom_band, *upper_bands = _level_bands(max(self.height, 1), self.fanout)
        upper_proofs = None
        for band in reversed(upper_bands):
            band_inputs = _select_band_inputs(self.nodes, band, self.fanout).selectExpr(
                "lo AS rank", "lo", "hi"
            )
            upper_proofs = self._climb(band_inputs, band, upper_proofs).select(
                "lo", "hi", "proof"
            )
        return self._climb(leaves.drop("proof"), bottom_band, upper_proofs)

    def _climb(
        self, rows: DataFrame, band: range, upper_proofs: DataFrame | None
    ) -> DataFrame:
        """Build proofs by joining ``rows`` to their ancestors in a band and to ``upper_proofs``."""
        ancestors = self.nodes.filter(
            F.col("level").between(band[0], band[-1])
        ).selectExpr("level", "lo", "hi", "children", f"{_EMPTY_PROOF} AS proof")
        if upper_proofs is not None:
            inherited_proofs = upper_proofs.withColumn("level", F.lit(band.stop))
            ancestors = ancestors.unionByName(
                inherited_proofs, allowMissingColumns=True
            )
        # Range join buckets are as wide as the band's widest nodes, so a node overlaps at most two.
        bucket_width = self.fanout ** band[-1]
        num_partitions = get_parallelism(rows.sparkSession)
        buckets = F.explode(
            F.expr(f"sequence(lo DIV {bucket_width}, (hi - 1) DIV {bucket_width})")
        )
        ancestors = ancestors.withColumn("reached", buckets).repartition(
            num_partitions, "reached"
        )
        bucketed_rows = rows.selectExpr(
            f"rank DIV {bucket_width} AS bucket", "rank", "struct(*) AS own"
        )
        join_condition = F.expr("bucket = reached AND lo <= rank AND rank < hi")
        siblings_sql = """struct(filter(children, child -> child.hi <= rank).digest AS left,
                             filter(children, child -> child.lo > rank).digest AS right)"""
        steps_sql = f"if(children IS NULL, nvl(proof, {_EMPTY_PROOF}), array({siblings_sql})) AS steps"
        return (
            bucketed_rows.repartition(num_partitions, "bucket")
            .join(ancestors, join_condition, "left")
            .selectExpr("bucket", "rank", "own", "level", steps_sql)
            .groupBy("bucket", "rank")
            .agg(
                F.first("own").alias("own"),
                F.expr("collect_list(struct(level, steps)) AS up"),
            )
            .select("own.*", F.flatten(F.sort_array("up")["steps"]).alias("proof"))
        )


def compute_root_from_proof(digest: Column | str, proof: Column | str) -> Column:
    """Recompute the root digest from a leaf's digest and its Merkle proof."""

    def hash_parent(child: Column, step: Column) -> Column:
        return F.sha2(F.concat_ws("", step["left"], child, step["right"]), 256)

    return F.aggregate(proof, digest, hash_parent)


def _tree_height(leaves: int, fanout: int) -> int:
    return next(level for level in range(64) if fanout**level >= leaves)


def _level_bands(height: int, fanout: int) -> list[range]:
    step = max(1, _tree_height(BAND_NODES + 1, fanout) - 1)
    return [
        range(start, min(start + step, height + 1))
        for start in range(1, height + 1, step)
    ]


def _select_band_inputs(nodes: DataFrame, band: range, fanout: int) -> DataFrame:
    """Select the nodes one level below a band that have a parent in it."""
    return nodes.filter(f"level = {band[0] - 1} AND size > {fanout ** (band[0] - 1)}")


def _build_band_nodes(band_inputs: DataFrame, band: range, fanout: int) -> DataFrame:
    """Build all nodes of a band, grouping the inputs by their ancestor at its top level."""
    ancestor_index = F.expr(f"(lo - tree) DIV {fanout ** band[-1]}")
    sorted_nodes = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
    groups = band_inputs.groupBy("tree", "size", ancestor_index).agg(
        sorted_nodes.alias(f"level_{band[0] - 1}")
    )
    for level in band:
        child_col = f"level_{level - 1}"
        chunks_sql = f"transform(sequence(1, size({child_col}), {fanout}), i -> slice({child_col}, i, {fanout}))"
        parent_sql = f"""struct(
            {level} AS level, run[0].lo AS lo, element_at(run, -1).hi AS hi,
            sha2(array_join(run.digest, ''), 256) AS digest,
            transform(run, c -> struct(c.lo AS lo, c.hi AS hi, c.digest AS digest)) AS children)"""
        groups = groups.withColumn(
            f"level_{level}", F.expr(f"transform({chunks_sql}, run -> {parent_sql})")
        )
    # A level exists only if the level below it has more than one node.
    level_exprs = (
        f"if(size > {fanout ** (level - 1)}, level_{level}, array())" for level in band
    )
    return groups.selectExpr(
        "tree", "size", f"inline(concat({', '.join(level_exprs)}))"
    )
