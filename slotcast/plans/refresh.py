"""Incrementally refresh stored counts and features after new or corrected files are merged.

Airports are independent, so only those with new files are recomputed, and only changed rows are
written. A table's batch 0 is built from the landed feeds, and batch ``n`` reflects the first ``n``
merges of a ``LandedStore``. This makes a refresh atomic and idempotent.

Movements are recounted only for the days covered by a new file or the file it replaces, and only
the files covering those days are read. Likewise, estimates are recomputed only for the flights in
those files. Features are then rebuilt from per-bucket counts, whose size is independent of traffic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.config import DEFAULT_FEATURE_OPTIONS, FeatureOptions
from slotcast.dataset import Dataset
from slotcast.functions.values import count_true
from slotcast.operators.changes import as_batch, find_changes
from slotcast.operators.counts import build_forecast_grid
from slotcast.operators.features import assemble_features
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.movements import (
    FILE_DAY_KEY,
    MOVEMENT_DAY_KEY,
    count_movements,
    recount_days,
)
from slotcast.plans.expected_counts import ExpectedCounts
from slotcast.plans.merge import LandedStore
from slotcast.schemas import (
    BUCKET_KEY,
    FEATURE_COLUMNS,
    FEATURES,
    FEEDS,
    LABEL,
    MOVEMENT_COLUMNS,
    MOVEMENT_KEY,
    RUNWAYS,
    Feed,
)
from slotcast.session import materialize, run_concurrently, work_folder
from slotcast.sources.batch_tables import PARTITION_BY_AIRPORT_HASH, BatchTable
from slotcast.sources.feeds import Feeds
from slotcast.sources.tables import Table


def movement_store(spark: SparkSession, folder: str) -> BatchTable:
    """Return the movement counts table used for incremental refreshes."""
    table = Table("movement_counts", MOVEMENT_COLUMNS)
    return BatchTable(spark, folder, table, MOVEMENT_KEY, PARTITION_BY_AIRPORT_HASH)


def feature_store(spark: SparkSession, folder: str) -> BatchTable:
    """Return the feature table used for incremental refreshes."""
    table = Table("features", FEATURE_COLUMNS)
    return BatchTable(spark, folder, table, BUCKET_KEY, PARTITION_BY_AIRPORT_HASH)


def _apply_pending_merges(
    table: BatchTable,
    store: LandedStore,
    feeds: Sequence[Feed],
    rebuild: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Rebuild the airports with new ``feeds`` files in merges not yet applied to ``table``.

    ``rebuild`` receives those airports' existing rows and the files' airport and ``file_date``.
    """
    pending_merges = range(table.next_batch() - 1, store.applied.next_batch())
    empty_df = table.read(sections=[])
    if not pending_merges:
        return find_changes(empty_df, empty_df, table.key)
    file_days = store.filed_days(feeds, pending_merges)
    airports = file_days.select("airport").distinct()
    existing = table.read(sections=table.sections_of(airports))
    existing = join_lookup_table(existing, airports, ["airport"], "semi")
    changes = materialize(
        find_changes(existing, rebuild(existing, file_days), table.key)
    )
    table.write(pending_merges.start + 1, as_batch(changes, table.key))
    for merge_no in pending_merges[1:]:
        table.write(merge_no + 1, empty_df)
    return changes


def refresh_movements(table: BatchTable, store: LandedStore) -> DataFrame:
    """Recount the days affected by new runway files and return the changed buckets."""

    def recount(existing: DataFrame, file_days: DataFrame) -> DataFrame:
        day_index = store.movement_days()
        affected_days = materialize(
            join_lookup_table(day_index, file_days, FILE_DAY_KEY, "semi")
            .select(*MOVEMENT_DAY_KEY)
            .distinct()
        )
        days_to_read = (
            join_lookup_table(day_index, affected_days, MOVEMENT_DAY_KEY, "semi")
            .select(*FILE_DAY_KEY)
            .distinct()
        )
        reports = Feeds.parse(
            store.read(RUNWAYS, only=materialize(days_to_read))
        ).reports()
        return recount_days(existing, reports, affected_days)

    return _apply_pending_merges(table, store, [RUNWAYS], recount).selectExpr(
        *MOVEMENT_KEY,
        "change_type",
        "old.movements AS old_movements",
        "new.movements AS new_movements",
    )


class BucketCounts:
    """Stored expected and actual movement counts per bucket, from which all features are derived."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
    ) -> None:
        self._spark = spark
        self._options = options
        self._expected = ExpectedCounts(spark, folder, options)
        self._movements = movement_store(spark, folder)

    def initialize(self, data: Dataset) -> None:
        """Write the initial counts from the landed feeds. No-op if already initialized."""
        run_concurrently(
            self._spark,
            partial(self._expected.initialize, data.messages()),
            partial(self._movements.write, 0, count_movements(data.reports())),
        )

    def catch_up(self, store: LandedStore) -> None:
        """Apply pending merges to the counts."""
        run_concurrently(
            self._spark,
            partial(self._expected.catch_up, store),
            partial(refresh_movements, self._movements, store),
        )

    def features(self, airports: DataFrame, requests: DataFrame) -> DataFrame:
        """Build the feature table for the given airports."""
        expected_counts, movements = (
            join_lookup_table(counts.read(), airports, ["airport"], "semi")
            for counts in (self._expected, self._movements)
        )
        grid = build_forecast_grid(
            expected_counts, requests, self._options.max_gap_days, keep_block=True
        )
        return assemble_features(
            grid, movements.filter("movements > 0"), self._options.within_cycle
        )


def refresh_features(
    table: BatchTable, store: LandedStore, counts: BucketCounts, requests: DataFrame
) -> DataFrame:
    """Rebuild the features for airports with new files and return the changed rows."""

    def rebuild_features(_: DataFrame, file_days: DataFrame) -> DataFrame:
        counts.catch_up(store)
        return counts.features(file_days.select("airport").distinct(), requests)

    compared_columns = [*FEATURES, LABEL]
    changed_count_expr = count_true(
        [f"NOT (old.{name} <=> new.{name})" for name in compared_columns]
    )
    return _apply_pending_merges(table, store, FEEDS, rebuild_features).selectExpr(
        *BUCKET_KEY,
        "coalesce(new.split, old.split) AS split",
        "change_type",
        f"if(change_type = 'updated', {changed_count_expr}, {len(compared_columns)}) AS changed_columns",
        "new.combined_arrivals",
        f"new.{LABEL}",
    )


def _initialize_table_and_merge(
    table: BatchTable, rows: DataFrame, store: LandedStore, data: Dataset
) -> None:
    """Concurrently write the table's batch 0, initialize the store and merge the deliveries."""
    run_concurrently(
        data.spark,
        partial(table.write, 0, rows),
        partial(store.initialize, data),
        partial(store.merge, data.deliveries()),
    )


def refresh_movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial movement counts, apply the deliveries and return the changed buckets."""
    data = Dataset(spark, data_dir)
    folder = work_folder(spark, "refresh")
    table = movement_store(spark, folder)
    store = LandedStore(spark, folder, [RUNWAYS])
    _initialize_table_and_merge(table, count_movements(data.reports()), store, data)
    return refresh_movements(table, store)


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial features, apply the deliveries and return the changed rows."""
    data = Dataset(spark, data_dir)
    folder = work_folder(spark, "refresh")
    table = feature_store(spark, folder)
    store = LandedStore(spark, folder)
    counts = BucketCounts(spark, folder)
    run_concurrently(
        spark,
        partial(_initialize_table_and_merge, table, data.features(), store, data),
        partial(counts.initialize, data),
    )
    return refresh_features(table, store, counts, data.requests())
