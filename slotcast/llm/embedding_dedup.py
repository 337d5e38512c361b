"""Near-duplicate detection for embeddings using multi-pass sorted random projections (LSH).

A vector's *sketch* holds the signs of 256 random projections. Each pass concatenates a random
subset of these bits into a key, sorts all vectors by it and splits them into blocks. A *tile*
compares a block with itself and the next block. If a *bucket* (the vectors sharing a key prefix)
spans more blocks, extra tiles compare the rest, so oversized buckets lose no matches. The prefix
length scales with the table size and the number of passes with the prefix length, which keeps the
false negative rate for a pair at the threshold below ``1 - recall`` at any size.

Real embeddings are anisotropic, so unrelated vectors share most signs and would skew the buckets.
Projections are therefore taken around a centre between the origin and the mean, and the prefix is
extended to offset the remaining collision rate. Centring also widens the angle of a matching pair;
passes are planned for the widest angle the table allows, so the target recall holds for every pair.

The passes shuffle only sketches. A full vector is sent to a tile only if its sketch is close to
another in that tile with which it shared no earlier bucket, so isolated vectors are never sent.

Exact duplicates are compared once. A near-duplicate cluster takes quadratic time, spread over
evenly sized tiles, but tasks emit only its link counts and one edge per member.
Other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    flatten_lists,
    list_array,
    segment_ids,
    segment_positions,
)
from slotcast.llm.components import connected_components, reduce_to_stars
from slotcast.llm.ranking import with_rank
from slotcast.operators.joins import join_lookup_table
from slotcast.session import materialize, get_parallelism

SKETCH_BITS = 256
KEY_BITS = 32
# Candidate centres, as fractions of the mean vector.
CENTRE_SCALES = np.linspace(0, 1, 11)
# Fraction of the false negative budget allocated to the Hamming distance prefilter.
PREFILTER_MISS_FRACTION = 0.1
TILE_KEYS = ("turn", "low", "high")
# Tile output record types: a vector's link count, a connectivity-only edge, or an explicit pair.
COUNT, STAR, PAIR = range(3)


@dataclass(frozen=True)
class ProjectionSearchConfig:
    """Configuration for the random projection search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        recall: Minimum probability of finding a pair at the threshold; higher for closer pairs.
        window: Vectors per block, and so the minimum number of neighbours compared on either side.
        seed: Random seed for the projections.
        background: Cosine similarity of unrelated vectors, measured by ``deduplicate_embeddings``.
    """

    threshold: float = 0.95
    recall: float = 0.999
    window: int = 512
    seed: int = 42
    background: float = 0.0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and window above 0"
            )

    def prefix_bits(self, num_vectors: int) -> int:
        """Return the prefix length at which a bucket holds about ``window`` vectors."""
        target_bits = (num_vectors // self.window).bit_length()
        return min(max(1, round(target_bits / -math.log2(self._agreement()))), KEY_BITS)

    def copies(self, num_vectors: int) -> float:
        """Estimate how many tiles a sketch is replicated to across all passes."""
        blocks_per_bucket = (
            num_vectors
            * self._agreement() ** self.prefix_bits(num_vectors)
            / self.window
        )
        return self.passes(num_vectors) * (2 + blocks_per_bucket)

    def max_distance(self) -> int:
        """Return the maximum Hamming distance between the sketches of a candidate pair."""
        tail_probs = np.cumsum(self._distance_chances()[::-1])
        return int(np.sum(tail_probs > PREFILTER_MISS_FRACTION * (1 - self.recall))) - 1

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed to reach the target recall at the threshold."""
        prefix_len = self.prefix_bits(num_vectors)
        distances = range(self.max_distance() + 1)
        num_subsets = math.comb(SKETCH_BITS, prefix_len)
        miss_probs = np.array(
            [
                1 - math.comb(SKETCH_BITS - d, prefix_len) / num_subsets
                for d in distances
            ]
        )
        distance_probs = self._distance_chances()[distances]
        miss_budget = (1 - PREFILTER_MISS_FRACTION) * (1 - self.recall)
        return bisect_left(
            range(1 << 62),
            True,
            1,
            key=lambda n: distance_probs @ miss_probs**n <= miss_budget,
        )

    def key_bits(self, num_vectors: int) -> np.ndarray:
        """Return the sketch bit positions that form the sort key in each pass."""
        rng = np.random.default_rng([self.seed, 1])
        permutations = [
            rng.permutation(SKETCH_BITS) for _ in range(self.passes(num_vectors))
        ]
        return np.array(permutations)[:, :KEY_BITS]

    def _agreement(self) -> float:
        """Return the probability that two unrelated vectors have the same sign in a projection."""
        return 1 - math.acos(min(self.background, self.threshold)) / math.pi

    def _distance_chances(self) -> np.ndarray:
        """Return the Hamming distance distribution for the sketches of a pair at the threshold."""
        p_flip = math.acos(self.threshold) / math.pi
        n_bits = SKETCH_BITS
        return np.array(
            [
                math.comb(n_bits, d) * p_flip**d * (1 - p_flip) ** (n_bits - d)
                for d in range(n_bits + 1)
            ]
        )


DEFAULT_SEARCH_CONFIG = ProjectionSearchConfig()


@dataclass(frozen=True)
class CentroidStats:
    """The ``mean`` of the unit vectors and their maximum dot product with it (``greatest``)."""

    mean: np.ndarray
    greatest: float

    @classmethod
    def of(cls, vectors: DataFrame, num_vectors: int) -> CentroidStats:
        """Compute the statistics over all embeddings, using partial sums per dimension."""

        def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total = _normalize_vectors(batch["embedding"])[0].sum(0)
                yield pa.record_batch({"place": np.arange(len(total)), "total": total})

        def dot_with_mean(embeddings: pa.Array) -> pa.Array:
            unit_vectors, _ = _normalize_vectors(embeddings)
            return pa.array(unit_vectors @ mean[: unit_vectors.shape[1]])

        partials = vectors.select("embedding").mapInArrow(
            partial_sums, "place bigint, total double"
        )
        totals = partials.groupBy("place").sum("total").toArrow().sort_by("place")
        # Round so that floating-point summation order does not affect the sketches.
        mean = np.round(totals[1].to_numpy() / num_vectors, 6)
        max_dot = vectors.agg(
            F.max(F.arrow_udf(dot_with_mean, "double")("embedding"))
        ).first()[0]
        return cls(mean, max_dot or 0.0)

    def plan(
        self, config: ProjectionSearchConfig, num_vectors: int
    ) -> tuple[np.ndarray, ProjectionSearchConfig]:
        """Return the centre that minimizes sketch replication, and the config adjusted for it."""
        mean_sq_norm = self.mean @ self.mean
        max_cos_dist = 1 - config.threshold
        plans = [(0 * self.mean, replace(config, background=mean_sq_norm))]
        for scale in CENTRE_SCALES[1:]:
            # Squared distances of the vectors from the centre.
            min_sq_dist = 1 - 2 * scale * self.greatest + scale**2 * mean_sq_norm
            avg_sq_dist = 1 - scale * (2 - scale) * mean_sq_norm
            if min_sq_dist > 2 * max_cos_dist:
                background = (1 - scale) ** 2 * mean_sq_norm / avg_sq_dist
                centred_config = replace(
                    config,
                    threshold=1 - max_cos_dist / min_sq_dist,
                    background=background,
                )
                plans.append((scale * self.mean, centred_config))
        # A longer prefix does not help if unrelated vectors are indistinguishable from matches.
        viable_plans = (
            plan for plan in plans if plan[1].background < plan[1].threshold
        )
        return min(
            viable_plans,
            key=lambda plan: plan[1].copies(num_vectors),
            default=(0 * self.mean, config),
        )


def deduplicate_embeddings(
    df: DataFrame, config: ProjectionSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if the double-precision cosine similarity of their ``embedding`` meets the
    threshold. Rows with a null id and vectors that are null, empty, zero or contain a null or
    non-finite value are never linked, nor are vectors of different dimensions. Duplicate rows are
    linked to each other. ``component_id`` is the minimum id in the row's connected component, and
    ``kept`` is true if it equals the row's own id.
    """
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "embedding").alias(salt) for salt in "ab")
    )
    digest = F.when(_is_valid_embedding() & F.isnotnull("vec_id"), digest)
    df = df.select("vec_id", "embedding", digest.alias("digest"))
    vectors = materialize(
        df.filter("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    matches = materialize(_compare_windows(vectors, config))

    pairs = matches.filter(F.col("kind") == PAIR).distinct()
    link_counts = matches.filter(F.col("kind") == COUNT).unionByName(pairs)
    link_counts = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(matches.selectExpr("node AS left", "other AS right"))
    members = materialize(
        vectors.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "least_id",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(root, node) AS root",
        )
    )
    root_ids = members.groupBy("root").agg(F.min("least_id").alias("root_id"))
    component_lookup = join_lookup_table(members, root_ids, ["root"], "inner")
    return join_lookup_table(df, component_lookup, ["digest"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root_id, vec_id) AS component_id",
        "coalesce(root_id, vec_id) <=> vec_id AS kept",
    )


def _is_valid_embedding() -> Column:
    all_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return all_finite & F.exists("embedding", lambda x: x != 0)


def _compare_windows(vectors: DataFrame, config: ProjectionSearchConfig) -> DataFrame:
    """Generate and verify candidate pairs, returning the match records of every tile and pass."""
    num_vectors = vectors.count()
    centre, centred_config = CentroidStats.of(vectors, num_vectors).plan(
        config, num_vectors
    )
    sketches = materialize(
        vectors.select("node", _compute_sketches(centre, config.seed).alias("sketch"))
    )
    key_bits = centred_config.key_bits(num_vectors)
    prefix_len = centred_config.prefix_bits(num_vectors)
    matcher = _TileMatcher(
        key_bits[:, :prefix_len], centred_config.max_distance(), config.threshold
    )
    entries = sketches.select("node", _sort_keys(key_bits).alias("keys"))
    entries = entries.select("node", F.posexplode_outer("keys").alias("turn", "key"))
    entries = with_rank(entries, "rank", "turn", "key", "node")[0].selectExpr(
        "node",
        "turn",
        f"shiftright(key, {KEY_BITS - prefix_len}) AS bucket",
        f"(rank - turn * {num_vectors}L) DIV {config.window} AS block",
    )
    oversized_buckets = materialize(
        entries.groupBy("turn", "bucket")
        .agg(F.min("block").alias("first"), F.max("block").alias("last"))
        .filter("last > first + 1")
    )
    partner_blocks_sql = (
        "sequence(least(first, greatest(block - 1, 0)), greatest(last, block + 1))"
    )
    tile_members = (
        join_lookup_table(entries, oversized_buckets, ["turn", "bucket"], "left")
        .join(sketches, "node")
        .selectExpr("*", f"explode({partner_blocks_sql}) AS partner")
        .filter("partner != block")
        .selectExpr(
            "turn",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block < partner AS in_low",
            "node",
            "sketch",
        )
    )
    candidates = _apply_per_tile(
        tile_members, matcher.screen, tile_members.drop("sketch").schema.toDDL()
    )
    output_schema = "kind int, node bigint, other bigint, links bigint"
    full_vectors = vectors.select("node", "copies", "embedding").join(sketches, "node")
    return _apply_per_tile(
        candidates.join(full_vectors, "node"), matcher.verify, output_schema
    )


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    partitioned = df.repartition(get_parallelism(df.sparkSession), *TILE_KEYS)
    return partitioned.groupBy(*TILE_KEYS).applyInArrow(lambda tile: func(tile), schema)


def _normalize_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized, zero-padded vectors and their original dimensions."""
    values, offsets = flatten_lists(embeddings)
    matrix = np.zeros((len(embeddings), np.diff(offsets).max()))
    matrix[segment_ids(offsets), segment_positions(offsets)] = values
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), np.diff(offsets)


def projection_signs(
    unit_vectors: np.ndarray, centre: np.ndarray, seed: int
) -> np.ndarray:
    """Return which side of each random hyperplane through ``centre`` each vector lies on."""
    hyperplanes = np.random.default_rng([seed, 0]).normal(
        size=(len(centre), SKETCH_BITS)
    )
    return unit_vectors @ hyperplanes[: unit_vectors.shape[1]] > centre @ hyperplanes


def _compute_sketches(centre: np.ndarray, seed: int) -> Column:
    """Return the signs of the random projections of ``embedding``, packed into bytes."""

    def project(embeddings: pa.Array) -> pa.Array:
        unit_vectors, _ = _normalize_vectors(embeddings)
        packed = pa.py_buffer(np.packbits(projection_signs(unit_vectors, centre, seed)))
        fixed_width = pa.Array.from_buffers(
            pa.binary(SKETCH_BITS // 8), len(unit_vectors), [None, packed]
        )
        return fixed_width.cast(pa.binary())

    return F.arrow_udf(project, "binary")("embedding")


def _unpack_sketches(sketches: pa.Array) -> np.ndarray:
    packed = np.frombuffer(b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8)
    return np.unpackbits(packed).reshape(-1, SKETCH_BITS)


def _bits_to_keys(bits: np.ndarray, key_bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits into one integer per pass and vector, most significant bit first."""
    bit_values = 1 << np.arange(key_bits.shape[1])[::-1]
    return np.array([bits[:, positions] @ bit_values for positions in key_bits])


def _sort_keys(key_bits: np.ndarray) -> Column:
    """Return an array with the sort key of ``sketch`` for each pass."""

    def compute_keys(sketches: pa.Array) -> pa.Array:
        keys = _bits_to_keys(_unpack_sketches(sketches), key_bits).T
        return list_array(keys.ravel(), np.arange(len(keys) + 1) * len(key_bits))

    return F.arrow_udf(compute_keys, "array<bigint>")("sketch")


@dataclass(frozen=True)
class _TileMatcher:
    """Matches rows within a tile so that each pair is counted once across all passes.

    A pair is assigned to the first pass in which it shares a bucket. The few pairs that are only
    window neighbours and never share a bucket are emitted explicitly and deduplicated later.
    """

    bucket_bits: np.ndarray
    max_distance: int
    threshold: float

    def screen(self, tile: pa.Table) -> pa.Table:
        """Keep the rows in this tile's pairs whose sketches are within ``max_distance``."""
        bits = _unpack_sketches(tile["sketch"].combine_chunks())
        signs = 2 * bits.astype(np.float32) - 1
        bucket_pairs, window_pairs = self._pairs(
            tile, bits, signs, SKETCH_BITS - 2 * self.max_distance
        )
        is_candidate = (
            np.bincount(np.append(bucket_pairs, window_pairs), minlength=len(tile)) > 0
        )
        return tile.drop_columns("sketch").filter(is_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return match records for the pairs whose cosine similarity meets the threshold."""
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors, dims = _normalize_vectors(tile["embedding"].combine_chunks())
        bits = _unpack_sketches(tile["sketch"].combine_chunks())
        bucket_pairs, window_pairs = (
            pairs[:, dims[pairs[0]] == dims[pairs[1]]]
            for pairs in self._pairs(tile, bits, unit_vectors, self.threshold)
        )
        link_counts = np.bincount(
            bucket_pairs.ravel(), copies[bucket_pairs[::-1].ravel()], len(nodes)
        ).astype(np.int64)
        members, roots = reduce_to_stars(*bucket_pairs)
        linked = np.flatnonzero(link_counts)
        neighbours = window_pairs[::-1].ravel()
        records_by_kind = {
            COUNT: (linked, linked, link_counts[linked]),
            STAR: (members, roots, np.zeros_like(members)),
            PAIR: (window_pairs.ravel(), neighbours, copies[neighbours]),
        }
        return pa.concat_tables(
            pa.table(
                {
                    "kind": np.full(len(src), kind, np.int32),
                    "node": nodes[src],
                    "other": nodes[dst],
                    "links": weight,
                }
            )
            for kind, (src, dst, weight) in records_by_kind.items()
        )

    def _pairs(
        self, tile: pa.Table, bits: np.ndarray, vectors: np.ndarray, min_dot: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile's bucket pairs and window-only pairs with dot product >= ``min_dot``."""
        tile_pass, low_block, high_block = (tile[name][0].as_py() for name in TILE_KEYS)
        in_low = tile["in_low"].to_numpy()
        low_indices = np.flatnonzero(in_low)
        upper_triangle = (low_indices[:, None] < np.arange(len(tile))) & (
            high_block == low_block + 1
        )
        is_match = (vectors[low_indices] @ vectors.T >= min_dot) & (
            upper_triangle | ~in_low
        )
        left, right = np.divmod(np.flatnonzero(is_match), len(tile))
        left = low_indices[left]
        for pass_index, buckets in enumerate(_bits_to_keys(bits, self.bucket_bits)):
            same_bucket = buckets[left] == buckets[right]
            if pass_index == tile_pass:
                bucket_pairs = np.stack([left[same_bucket], right[same_bucket]])
            left = left[~same_bucket]
            right = right[~same_bucket]
        return bucket_pairs, np.stack([left, right])
