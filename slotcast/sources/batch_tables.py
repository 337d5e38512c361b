"""Parquet output tables for incremental and streaming jobs, partitioned by batch and section."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.times import calendar_date
from slotcast.operators.joins import join_lookup_table
from slotcast.schemas import to_ddl
from slotcast.sources.filesystem import FileSystemClient
from slotcast.sources.tables import Table

# Expressions for the section partition column. Cardinality is bounded by a constant or day count.
SINGLE_PARTITION = "0"
PARTITION_BY_AIRPORT_HASH = "pmod(hash(airport), 256)"


def partition_by_day(time_expr: str) -> str:
    """Return a partition expression that maps a date or timestamp to days since the epoch."""
    return f"unix_date({calendar_date(time_expr)})"


class BatchTable:
    """A table to which a single job appends the partitions ``batch=0``, ``batch=1`` and so on.

    Writes are idempotent: a committed batch is never rewritten, so an interrupted or replayed job
    neither loses nor duplicates rows. With a ``key``, each key's current rows are those in its
    latest batch. ``section`` is an integer expression over the key, used for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        table: Table,
        key: Sequence[str] = (),
        section: str = SINGLE_PARTITION,
    ) -> None:
        self.key = list(key)
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._root = table.path(base_dir)
        self._columns = table.columns
        self._section = section
        columns = {**table.columns, "removed": "boolean", "section": "int"}
        self._layout = replace(table, columns=columns, partitioned_by=("section",))

    def next_batch(self) -> int:
        """Return the number of committed batches. Only the last one started can be uncommitted."""
        n_started = self._files.count(f"{self._root}/batch=*")
        return (
            n_started
            if not n_started or self._is_finished(n_started - 1)
            else n_started - 1
        )

    def write(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Write a batch unless it is already committed.

        The keys in ``replacing`` and rows where ``removed`` is true are written as tombstones,
        which supersede those keys' rows in earlier batches.
        """
        if self._is_finished(batch_id):
            return
        if batch_id and not self._is_finished(batch_id - 1):
            raise ValueError(f"{self._root} lacks the batch before {batch_id}")
        if "removed" not in df.columns:
            df = df.selectExpr("*", "false AS removed")
        if replacing is not None:
            tombstones = replacing.selectExpr(*self.key, "true AS removed")
            df = df.unionByName(tombstones, allowMissingColumns=True)
        writer = self._layout.writer(df.selectExpr("*", f"{self._section} AS section"))
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(batch_id))

    def read(
        self, before: int | None = None, sections: Iterable[int] | None = None
    ) -> DataFrame:
        """Read current rows, optionally limited to ``sections`` and to batch IDs below ``before``."""
        before = self.next_batch() if before is None else before
        df = self._scan(self._root).filter(f"batch < {before}")
        if sections is not None:
            df = df.filter(
                f"section IN ({', '.join(map(str, set(sections))) or 'NULL'})"
            )
        if self.key and before > 1:
            latest_batches = (
                df.filter("batch > 0")
                .groupBy(*self.key)
                .agg(F.expr("max(batch) AS latest"))
            )
            df = join_lookup_table(df, latest_batches, self.key, "left").filter(
                "batch = nvl(latest, 0)"
            )
        return df.filter("NOT removed").selectExpr(*self._columns)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch, including its tombstones, which are flagged as ``removed``."""
        return self._scan(self._path(batch_id)).selectExpr(*self._columns, "removed")

    def touched(self, batch_id: int) -> list[int]:
        """Return the section partitions that a batch wrote to."""
        partition_dirs = self._files.glob(f"{self._path(batch_id)}/section=*")
        return [int(path.rpartition("=")[2]) for path in partition_dirs]

    def sections_of(self, df: DataFrame) -> list[int]:
        """Return the distinct section partitions that the rows of ``df`` map to."""
        return [
            section for (section,) in df.selectExpr(self._section).distinct().collect()
        ]

    def _path(self, batch_id: int) -> str:
        return f"{self._root}/batch={batch_id}"

    def _is_finished(self, batch_id: int) -> bool:
        return self._files.exists(f"{self._path(batch_id)}/_SUCCESS")

    def _scan(self, path: str) -> DataFrame:
        columns = {**self._layout.columns, "batch": "bigint"}
        if self._files.exists(path):
            return self._spark.read.schema(to_ddl(columns)).load(
                path, "parquet", basePath=self._root
            )
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
        return self._spark.range(0).filter("false").selectExpr(*null_exprs)
