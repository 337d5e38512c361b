"""Access to a data folder's source tables and the tables derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slotcast.config import DEFAULT_FEATURE_OPTIONS, FeatureOptions
from slotcast.operators.counts import count_expected, build_forecast_grid
from slotcast.operators.estimates import latest_estimates
from slotcast.operators.features import build_features
from slotcast.operators.folds import assign_folds
from slotcast.schemas import (
    ARCHIVE_COLUMNS,
    DELIVERY_COLUMNS,
    FEEDS,
    LABEL,
    MESSAGE_FEEDS,
    RECEIPT_COLUMNS,
    REQUEST_COLUMNS,
    RUNWAYS,
    Feed,
)
from slotcast.session import materialize
from slotcast.sources.feeds import Feeds, get_landed_table
from slotcast.sources.tables import Table

REQUESTS = Table("forecast_requests", REQUEST_COLUMNS)
ARCHIVES = Table("feed_archives", ARCHIVE_COLUMNS)
DELIVERIES = Table("daily_files", DELIVERY_COLUMNS)
RECEIPTS = Table("feed_receipts", RECEIPT_COLUMNS)


@dataclass(frozen=True)
class Dataset:
    """A folder of Parquet tables named ``<table>.parquet``.

    Only the tables that a job uses have to exist.
    """

    spark: SparkSession
    folder: str

    def landed(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        """Read the raw, string-typed tables for the given feeds (default: all three)."""
        return {
            feed: get_landed_table(feed).read(self.spark, self.folder)
            for feed in feeds or FEEDS
        }

    def feeds(self, *feeds: Feed) -> Feeds:
        """Parse the given feeds (default: all three) into typed rows."""
        return Feeds.parse(self.landed(*feeds))

    def messages(self) -> DataFrame:
        """Return the parsed messages from both estimate feeds."""
        return self.feeds(*MESSAGE_FEEDS).messages()

    def reports(self) -> DataFrame:
        """Return the parsed runway reports."""
        return self.feeds(RUNWAYS).reports()

    def requests(self) -> DataFrame:
        """Read the template that lists the buckets to forecast."""
        return REQUESTS.read(self.spark, self.folder)

    def archives(self) -> DataFrame:
        """Read the downloaded ZIP archives, with their bytes in the ``content`` column."""
        return ARCHIVES.read(self.spark, self.folder).withColumnRenamed(
            "zip_bytes", "content"
        )

    def deliveries(self) -> DataFrame:
        """Read the delivered daily files, including their text content."""
        return DELIVERIES.read(self.spark, self.folder)

    def receipts(self) -> DataFrame:
        """Read the rows of all three feeds as received by a live service."""
        return RECEIPTS.read(self.spark, self.folder)

    def estimates(self) -> DataFrame:
        """Return the latest input-hour estimates for each flight."""
        return latest_estimates(self.messages())

    def forecast_counts(self) -> DataFrame:
        """Return the three expected counts and the split for each forecast bucket."""
        return build_forecast_grid(count_expected(self.estimates()), self.requests())

    def features(self, options: FeatureOptions = DEFAULT_FEATURE_OPTIONS) -> DataFrame:
        """Build the features and label for each forecast bucket."""
        return build_features(self.messages(), self.reports(), self.requests(), options)

    def training_set(self) -> DataFrame:
        """Materialize the features of the labelled buckets and assign cross-validation folds."""
        return assign_folds(materialize(self.features().filter(f"{LABEL} IS NOT NULL")))
