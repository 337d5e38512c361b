"""Ingest daily files as they are delivered, with newer versions replacing older ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import DELIVERIES
from slotcast.functions.times import period_index
from slotcast.operators.deliveries import (
    REJECTED_DELIVERIES,
    get_valid_files,
    delivered_lines,
    get_latest_files,
    filter_by_deliveries,
    get_rejected_lines,
)
from slotcast.operators.landing import common_text_columns, landed_rows
from slotcast.schemas import FEEDS
from slotcast.session import run_concurrently, work_folder
from slotcast.sources.feeds import union_all
from slotcast.sources.batch_tables import BatchTable, partition_by_day
from slotcast.sources.tables import Table
from slotcast.streaming.backfill import backfill
from slotcast.streaming.job import Inbox, StreamJob

FILE_KEY = ["file_date", "file_path"]
LANDED_FILES = Table(
    "landed_files",
    {"file_date": "date", "file_path": "string", "delivery_id": "bigint"},
)
LANDED_RECORDS = {
    feed: Table(
        feed.table, {**feed.columns, **LANDED_FILES.columns, "record_no": "bigint"}
    )
    for feed in FEEDS
}


class FileIngestStream(StreamJob):
    """Maintains one table per feed with the records from the latest valid delivery of each path."""

    arrival_order = period_index("delivered_at", 1)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._versions = BatchTable(
            spark, folder, LANDED_FILES, FILE_KEY, partition_by_day("file_date")
        )
        self.landed = {
            feed: BatchTable(
                spark, folder, table, FILE_KEY, partition_by_day("file_date")
            )
            for feed, table in LANDED_RECORDS.items()
        }
        self.quarantine = BatchTable(spark, folder, REJECTED_DELIVERIES)

    def inputs(self) -> list[Table]:
        return [DELIVERIES]

    def changes(self, inbox: Inbox) -> DataFrame:
        return delivered_lines(inbox.table(DELIVERIES))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = self.stage(batch_df)
        files_df = get_latest_files(get_valid_files(lines_df))
        existing_df = self._versions.read(
            batch_id, self._versions.sections_of(files_df)
        )
        upserts_df = files_df.join(
            existing_df.withColumnRenamed("delivery_id", "landed_id"), FILE_KEY, "left"
        )
        upserts_df = upserts_df.filter("landed_id IS NULL OR landed_id < delivery_id")
        self._versions.write(batch_id, upserts_df)
        upserts_df = self._versions.batch(batch_id)
        latest_lines_df = filter_by_deliveries(lines_df, upserts_df)
        run_concurrently(
            self.spark,
            partial(self.quarantine.write, batch_id, get_rejected_lines(lines_df)),
            *(
                partial(
                    table.write,
                    batch_id,
                    landed_rows(latest_lines_df, feed),
                    replacing=upserts_df,
                )
                for feed, table in self.landed.items()
            ),
        )

    def result(self) -> DataFrame:
        return union_all(
            table.read().selectExpr(
                "delivery_id",
                "record_no",
                f"'{feed.name}' AS feed",
                "split",
                "airport",
                "file_date",
                *common_text_columns(feed),
            )
            for feed, table in self.landed.items()
        )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries in arrival order and return the final landed rows."""
    return backfill(FileIngestStream(spark, work_folder(spark, "stream")), data_dir)
