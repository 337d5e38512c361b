"""Test sorted-projection embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from slotcast.llm.embedding_dedup import (
    SKETCH_BITS,
    CentroidStats,
    ProjectionSearchConfig,
    deduplicate_embeddings,
    projection_signs,
)
from slotcast.llm.queries import embedding_groups
from tests.llm.support import make_df, find_connected_components, write_corpus
from tests.support import to_multiset


def brute_force_dedup(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (id_, adjacency[id_].sum(), root, id_ == root) for id_, root in roots.items()
    ]


def test_matches_brute_force_when_cluster_exceeds_window(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(250, 24))
    near_threshold = base_vectors[:120] + rng.normal(0, 0.32, (120, 24))
    cluster = base_vectors[-1] + rng.normal(0, 0.12, (200, 24))
    vectors = rng.permutation(
        np.vstack([base_vectors, near_threshold, cluster, cluster[:30]])
    )
    vectors = vectors.astype(np.float32)
    df = make_df(spark, list(enumerate(vectors.tolist())), "embeddings")
    result_df = deduplicate_embeddings(
        df, ProjectionSearchConfig(window=24, recall=0.99999)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(vectors))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_anisotropic_vectors(size, rng):
    """Generate independent vectors with a mean pairwise cosine similarity of 0.7."""
    return make_vectors_at_cosine(
        np.tile(normalize_vectors(np.ones(64)), (size, 1)), math.sqrt(0.7), rng
    )


def test_matches_brute_force_for_anisotropic_vectors(spark):
    rng = np.random.default_rng(1)
    base_vectors = make_anisotropic_vectors(400, rng)
    near_threshold = [
        make_vectors_at_cosine(base_vectors[:80], cosine, rng)
        for cosine in (0.949, 0.951)
    ]
    vectors = np.vstack([base_vectors, *near_threshold]).astype(np.float32)
    df = make_df(spark, list(enumerate(vectors.tolist())), "embeddings")
    result_df = deduplicate_embeddings(
        df, ProjectionSearchConfig(window=96, recall=0.9999)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(vectors))


def test_centering_reduces_bucket_skew_and_preserves_recall():
    rng = np.random.default_rng(2)
    config = ProjectionSearchConfig(window=32)
    base_vectors = make_anisotropic_vectors(30_000, rng)
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:2000], config.threshold, rng),
        ]
    )
    mean, size = vectors.mean(0), len(vectors)

    def measure_replication_and_recall(center, plan):
        signs = projection_signs(vectors, center, plan.seed)
        prefix_len = plan.prefix_bits(size)
        buckets = [
            signs[:, bits[:prefix_len]] @ 2 ** np.arange(prefix_len)
            for bits in plan.key_bits(size)
        ]
        bucket_sizes = np.concatenate(
            [np.unique(keys, return_counts=True)[1] for keys in buckets]
        )
        collided = np.any([keys[:2000] == keys[-2000:] for keys in buckets], axis=0)
        within_distance = (signs[:2000] != signs[-2000:]).sum(1) <= plan.max_distance()
        return bucket_sizes @ np.maximum(2, bucket_sizes / plan.window) / size, np.mean(
            collided & within_distance
        )

    replication, recall = measure_replication_and_recall(
        *CentroidStats(mean, (vectors @ mean).max()).plan(config, size)
    )
    assert recall > 0.995
    assert replication < measure_replication_and_recall(0 * mean, config)[0] * 0.7


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_embeddings(make_df(spark, [], "embeddings")).isEmpty()


def test_invalid_vectors_have_no_matches(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0, 0.0]),
        (21, [3e38, 3e38]),
        (22, [1e-30, 1e-30]),
        *[(23, [1.0, -1.0])] * 2,
        (24, [1.0, 0.0]),
        (25, [1.0, -0.0]),
        (None, [1.0, 1.0]),
    ]
    assert to_multiset(
        embedding_groups(spark, write_corpus(tmp_path, embeddings=rows))
    ) == to_multiset(
        [
            *((id_, 0, id_, True) for id_ in (*range(14), 20)),
            (21, 1, 21, True),
            (22, 1, 21, False),
            *[(23, 1, 23, True)] * 2,
            (24, 1, 24, True),
            (25, 1, 24, False),
            (None, 0, None, True),
        ]
    )


def test_prefix_length_and_pass_count_grow_with_table_size():
    config = ProjectionSearchConfig()
    assert (
        config.prefix_bits(10**9) == 21
        and config.passes(10**9) > config.passes(10**4) > 1
    )
    with pytest.raises(ValueError):
        ProjectionSearchConfig(threshold=1.5)


@pytest.mark.parametrize("vectors", [10**4, 10**9])
def test_recall_at_similarity_threshold_matches_target(vectors):
    config = ProjectionSearchConfig(recall=0.98)
    flip_probability = math.acos(config.threshold) / math.pi
    flipped = np.random.default_rng(0).random((20_000, SKETCH_BITS)) < flip_probability
    prefixes = config.key_bits(vectors)[:, : config.prefix_bits(vectors)]
    collided = np.any([~flipped[:, bits].any(axis=1) for bits in prefixes], axis=0)
    assert (
        0.975
        < np.mean(collided & (flipped.sum(axis=1) <= config.max_distance()))
        < 0.995
    )
