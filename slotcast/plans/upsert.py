"""Incrementally update the stored flight estimates from delivered message files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import Dataset
from slotcast.operators.changes import compare_versions
from slotcast.operators.deliveries import HAS_VALID_HEADER, delivered_lines
from slotcast.operators.estimates import (
    latest_estimates,
    reconcile_feeds,
    estimates_to_messages,
)
from slotcast.operators.landing import landed_rows
from slotcast.schemas import ESTIMATE_COLUMNS, FLIGHT_KEY, MESSAGE_FEEDS
from slotcast.session import materialize, run_concurrently, work_folder
from slotcast.sources.batch_tables import BatchTable
from slotcast.sources.csv_files import IS_FILE_SUMMARY
from slotcast.sources.feeds import Feeds
from slotcast.sources.tables import Table


class EstimateStore:
    """Store the latest estimates per flight and track which deliveries have been applied.

    Each batch holds the latest estimates from its own messages, and reads merge the batches to get
    the latest per flight. Upsert cost therefore scales with the size of the deliveries rather than
    the history, and upserts are idempotent and independent of delivery order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.winners = BatchTable(
            spark, folder, Table("flight_estimates", ESTIMATE_COLUMNS)
        )
        self.applied = BatchTable(
            spark,
            folder,
            Table("applied_deliveries", {"delivery_id": "bigint"}),
            ["delivery_id"],
        )

    def initialize(self, estimates: DataFrame) -> None:
        """Write the landed feeds' estimates as the first batch, unless already initialized."""
        self.winners.write(0, estimates)

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert flight estimates from ``deliveries``, skipping deliveries already applied."""
        pending = deliveries.join(self.applied.read(), "delivery_id", "anti")
        lines = materialize(delivered_lines(pending), partitioned_by=["feed"])
        if lines.isEmpty():
            return
        records = {
            feed: landed_rows(lines.filter(HAS_VALID_HEADER), feed)
            for feed in MESSAGE_FEEDS
        }
        updates = latest_estimates(Feeds.parse(records).messages())
        self.winners.write(self.winners.next_batch(), updates)
        self.applied.write(self.applied.next_batch(), lines.filter(IS_FILE_SUMMARY))

    def read(self) -> DataFrame:
        """Return a snapshot with one row per flight, unaffected by later upserts."""
        num_batches = self.winners.next_batch()
        estimates = self.winners.read(before=num_batches)
        return (
            reconcile_feeds(estimates_to_messages(estimates))
            if num_batches > 1
            else estimates
        )


def upsert_flight_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed estimates, upsert the deliveries, and report each flight's change type.

    Deliveries are applied in two batches, the older half first.
    """
    data = Dataset(spark, data_dir)
    store = EstimateStore(spark, work_folder(spark, "upsert"))
    deliveries = data.deliveries()
    _, (median_id,) = run_concurrently(
        spark,
        lambda: store.initialize(data.estimates()),
        deliveries.selectExpr("coalesce(percentile_approx(delivery_id, 0.5), 0)").first,
    )
    initial_snapshot = store.read()
    store.apply(deliveries.filter(f"delivery_id <= {median_id}"))
    store.apply(deliveries)
    changes = compare_versions(initial_snapshot, store.read(), FLIGHT_KEY)
    return changes.selectExpr(*FLIGHT_KEY, "new.*", "change_type")
