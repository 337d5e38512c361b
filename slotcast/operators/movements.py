"""Extract and count actual arrivals and departures from runway reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.cycles import bucket_window
from slotcast.functions.times import calendar_date
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.series import fill_gaps
from slotcast.schemas import FLIGHT_KEY, MOVEMENT_SERIES

FILE_DAY_KEY = ["airport", "file_date"]
MOVEMENT_DAY_KEY = ["airport", "moved_on"]


def extract_movements(reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot valid report timestamps into ``direction`` and ``moved_at``, keeping duplicates."""
    return reports.selectExpr(
        "airport",
        "split",
        "gufi",
        *passthrough_cols,
        "stack(2, 'arrival', arrival_time, 'departure', departure_time) AS (direction, moved_at)",
    ).filter("moved_at IS NOT NULL")


def deduplicate_movements(reports: DataFrame) -> DataFrame:
    """Deduplicate movements per split. A flight reported with two timestamps keeps both."""
    return extract_movements(reports).dropDuplicates()


def count_per_bucket(movements: DataFrame) -> DataFrame:
    """Count ``movements`` per airport, split, direction and non-empty bucket."""
    return (
        movements.selectExpr(
            *MOVEMENT_SERIES, f"{bucket_window('moved_at')}.start AS bucket_start"
        )
        .groupBy(*MOVEMENT_SERIES, "bucket_start")
        .agg(F.expr("count(*) AS movements"))
    )


def count_occupied_buckets(reports: DataFrame) -> DataFrame:
    """Count distinct movements per airport, split, direction and non-empty bucket.

    Duplicates count once, but a flight reported with two different timestamps counts twice.
    """
    return count_per_bucket(deduplicate_movements(reports))


def fill_movement_gaps(
    sparse_counts: DataFrame, max_gap_days: int | None = None
) -> DataFrame:
    """Zero-fill each movement series between its first and last non-empty bucket."""
    return fill_gaps(sparse_counts, MOVEMENT_SERIES, ["movements"], max_gap_days)


def count_movements(reports: DataFrame, max_gap_days: int | None = None) -> DataFrame:
    """Count distinct movements per airport, split, direction and bucket, zero-filling gaps."""
    return fill_movement_gaps(count_occupied_buckets(reports), max_gap_days)


def movement_days(reports: DataFrame) -> DataFrame:
    """Return the distinct movement dates (``moved_on``) for each airport and ``file_date``."""
    movements = extract_movements(reports, "file_date")
    return movements.selectExpr(
        *FILE_DAY_KEY, f"{calendar_date('moved_at')} AS moved_on"
    ).distinct()


def recount_days(counts: DataFrame, reports: DataFrame, days: DataFrame) -> DataFrame:
    """Update movement ``counts`` by recomputing ``days``, keyed by airport and ``moved_on``.

    ``reports`` must contain every movement on those days and may contain others. Each series is
    extended or trimmed to its non-empty buckets, so the result matches a full recomputation.
    """

    def filter_by_days(buckets: DataFrame, how: str) -> DataFrame:
        with_date = buckets.selectExpr(
            "*", f"{calendar_date('bucket_start')} AS moved_on"
        )
        return join_lookup_table(with_date, days, MOVEMENT_DAY_KEY, how).drop(
            "moved_on"
        )

    unchanged = filter_by_days(counts.filter("movements > 0"), "anti")
    return fill_movement_gaps(
        unchanged.unionByName(filter_by_days(count_occupied_buckets(reports), "semi"))
    )


def deduplicate_movements_across_splits(reports: DataFrame) -> DataFrame:
    """Deduplicate movements regardless of which split reported them."""
    return extract_movements(reports).drop("split").dropDuplicates()


def get_first_landings(reports: DataFrame) -> DataFrame:
    """Return the earliest reported arrival, as ``landed_at``, for each flight with a ``gufi``."""
    return (
        reports.filter("gufi != ''")
        .groupBy(*FLIGHT_KEY)
        .agg(F.expr("min(arrival_time) AS landed_at"))
        .filter("landed_at IS NOT NULL")
    )
