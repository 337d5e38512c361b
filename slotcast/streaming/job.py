"""Base class and shared helpers for streaming jobs.

A job watches an inbox for new Parquet files. The inbox has one directory per table, named as in a
data directory. Files contain all of the table's columns, unless the directory uses the partitioned
layout written by ingest. Each micro-batch is stored as a write-once partition of the job's tables,
so replaying a batch after a restart is idempotent.

Rows can arrive days late and must not be lost, so no job drops them with a watermark. State is
kept in RocksDB rather than on the heap, since in most jobs it grows with the history.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotcast.schemas import Feed, to_ddl
from slotcast.session import SHUFFLE_SETTING, session_defaults, get_parallelism
from slotcast.sources.feeds import Feeds, get_landed_table
from slotcast.sources.filesystem import FileSystemClient
from slotcast.sources.batch_tables import BatchTable
from slotcast.sources.tables import Table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Inbox:
    """Streaming file sources for the tables in an inbox directory."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        self._streams: dict[str, DataFrame] = {}

    def table(self, table: Table) -> DataFrame:
        """Stream a table with its declared schema. All uses in a query see the same files."""
        if table.name not in self._streams:
            reader = self._spark.readStream.schema(to_ddl(table.columns)).options(
                **self._options
            )
            path = table.path(self._folder)
            partition_dirs = FileSystemClient(self._spark).glob(f"{path}/split=*")
            self._streams[table.name] = reader.parquet(
                path, recursiveFileLookup=not partition_dirs
            )
        return self._streams[table.name].selectExpr(*table.columns)

    def feeds(self, *feeds: Feed) -> Feeds:
        """Return typed streams for the given feeds."""
        return Feeds.parse({feed: self.table(get_landed_table(feed)) for feed in feeds})


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder``."""

    # The feeds that the job reads.
    feeds: tuple[Feed, ...] = ()

    # Integer SQL expression that orders input rows by when they were received.
    arrival_order = "unix_date(file_date)"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def inputs(self) -> list[Table]:
        """Return the tables that the job reads from its inbox."""
        return [get_landed_table(feed) for feed in self.feeds]

    @abstractmethod
    def changes(self, inbox: Inbox) -> DataFrame:
        """Build the streaming plan, which emits new and updated rows in each micro-batch."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``changes`` to the job's tables.

        Evaluating the batch updates Spark's state store, so it must be evaluated exactly once:
        pass it to ``write_batch`` or ``stage`` and use the returned DataFrame from then on.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, inbox: Inbox, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if unset, ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.changes(inbox).writeStream.outputMode("update").trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        spark_conf = {
            **STATE_SETTINGS,
            SHUFFLE_SETTING: str(get_parallelism(self.spark)),
        }
        with session_defaults(self.spark, spark_conf):
            return writer.foreachBatch(self.absorb).start()

    def catch_up(self, inbox: Inbox) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(inbox).awaitTermination()

    def stage(self, df: DataFrame, name: str = "batch") -> DataFrame:
        """Materialize ``df`` to a staging table and read it back. The next batch overwrites it."""
        path = f"{self.folder}/scratch/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def write_batch(table: BatchTable, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Write a micro-batch to a table idempotently and return its stored rows."""
    if batch_id < table.next_batch():
        # Already written before a restart; evaluate it again only to update Spark's state store.
        batch_df.write.format("noop").mode("overwrite").save()
    else:
        table.write(batch_id, batch_df)
    return table.batch(batch_id).drop("removed")


def union_tagged_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so that they share micro-batches. Use ``part`` to extract each one."""
    union_df, *other_dfs = (
        df.selectExpr(f"struct(*) AS {name}") for name, df in streams.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    return union_df


def part(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a micro-batch of ``union_tagged_streams``."""
    return batch_df.filter(f"{name} IS NOT NULL").selectExpr(f"{name}.*")
