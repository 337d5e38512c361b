"""Cluster airports by their hourly arrival profiles to decide which ones can share a model.

Runs Lloyd's k-means until the assignments stop changing. MLlib's version stops at a tolerance and
may leave a cluster empty. Profiles stay distributed; only the centroids (24 values each) are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.operators.movements import deduplicate_movements_across_splits
from slotcast.session import materialize

NUM_CLUSTERS = 4
HOURS = range(24)

Centroid = tuple[float, ...]


def build_hourly_profiles(reports: DataFrame) -> DataFrame:
    """Count each airport's deduplicated train arrivals, with hourly fractions as ``profile``."""
    hourly_fractions = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in HOURS
    )
    return (
        deduplicate_movements_across_splits(reports.filter("split = 'train'"))
        .filter("direction = 'arrival'")
        .selectExpr("airport", "hour(moved_at) AS hour")
        .groupBy("airport")
        .agg(*exprs("count(*) AS arrivals", f"array({hourly_fractions}) AS profile"))
    )


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster`` and the Euclidean ``distance`` to it."""

    def distance_struct(cluster: int) -> str:
        centroid = ", ".join(f"{fraction!r}D" for fraction in centroids[cluster])
        squared_diffs = (
            f"zip_with(profile, array({centroid}), (x, y) -> (x - y) * (x - y))"
        )
        distance = f"sqrt(reduce({squared_diffs}, 0D, (sum, square) -> sum + square))"
        return f"struct({distance} AS distance, {cluster} AS cluster)"

    nearest = (
        f"array_min(array({', '.join(map(distance_struct, range(len(centroids))))}))"
    )
    return profiles.selectExpr("*", f"inline(array({nearest}))")


def _compute_centroids(assignments: DataFrame) -> list[Centroid]:
    """Compute the centroids of non-empty clusters, summing decimals so row order has no effect."""
    means = (
        f"double(sum(CAST(profile[{hour}] AS DECIMAL(26, 24)))) / count(*)"
        for hour in HOURS
    )
    rows = (
        assignments.groupBy("cluster")
        .agg(F.expr(f"array({', '.join(means)})"))
        .collect()
    )
    return [tuple(centroid) for _, centroid in sorted(rows)]


def _add_farthest_centroids(
    profiles: DataFrame, centroids: list[Centroid], n_clusters: int
) -> list[Centroid]:
    """Add the profile farthest from its nearest centroid until there are ``n_clusters``."""
    while len(centroids) < n_clusters:
        farthest = (
            _assign_clusters(profiles, centroids)
            .orderBy(F.desc("distance"), "airport")
            .first()
        )
        centroids = [*centroids, tuple(farthest.profile)]
    return centroids


def cluster_profiles(profiles: DataFrame, n_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Group airports into non-empty clusters, each named after its alphabetically first code."""
    profiles = materialize(profiles)
    n_distinct, busiest_profile = profiles.selectExpr(
        "count(DISTINCT profile)", "max_by(profile, struct(arrivals, airport))"
    ).first()
    n_clusters = min(n_clusters, n_distinct)
    centroids = _add_farthest_centroids(
        profiles, [tuple(busiest_profile or [0.0])], n_clusters
    )
    seen_centroids = []
    while n_clusters and centroids not in seen_centroids:
        seen_centroids.append(centroids)
        centroids = _add_farthest_centroids(
            profiles,
            _compute_centroids(_assign_clusters(profiles, centroids)),
            n_clusters,
        )

    assignments = _assign_clusters(profiles, centroids)
    # Small enough to broadcast: one row per cluster.
    cluster_names = F.broadcast(
        assignments.groupBy("cluster").agg(F.expr("min(airport) AS cluster_name"))
    )
    return assignments.join(cluster_names, "cluster").select(
        "airport", "arrivals", "cluster_name", "distance"
    )


def airport_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters with similar hourly arrival profiles."""
    return cluster_profiles(build_hourly_profiles(Dataset(spark, data_dir).reports()))
