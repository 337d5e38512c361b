"""Tables with a declared schema, written in full by one job and read by downstream jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from slotcast.functions import exprs
from slotcast.schemas import Columns, to_ddl
from slotcast.session import get_parallelism

# Standard quoting, no whitespace trimming, and a timestamp format that round-trips exactly.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
WRITE_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
# A null sentinel that never occurs in the data keeps quoted empty strings distinct from nulls.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": uuid.uuid4().hex}
READ_OPTIONS = {"parquet": {}, "csv": CSV_READ_OPTIONS}


@dataclass(frozen=True)
class Table:
    """The schema and layout of a table stored at ``<folder>/<name>.<format>``.

    Attributes:
        spread_by: Extra repartition expressions that split each partition into small chunks of
            known size, each written by one task. If empty, adaptive query execution splits large
            partitions.
        sorted_by: Columns to sort each file by, enabling data skipping for filters on them.
    """

    name: str
    columns: Columns
    partitioned_by: tuple[str, ...] = ()
    spread_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    def path(self, folder: str, file_format: str = "parquet") -> str:
        """Return the table's path under ``folder``."""
        return f"{folder}/{self.name}.{file_format}"

    def write(self, df: DataFrame, folder: str, file_format: str = "parquet") -> None:
        """Overwrite the table with ``df``."""
        writer = (
            self.writer(df).format(file_format).options(**WRITE_OPTIONS[file_format])
        )
        writer.save(self.path(folder, file_format))

    def replace_partitions(self, df: DataFrame, folder: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path(folder)
        )

    def read(
        self, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the table with its declared types and column order."""
        reader = spark.read.schema(to_ddl(self.columns)).options(
            **READ_OPTIONS[file_format]
        )
        return self.restore(
            reader.load(self.path(folder, file_format), format=file_format)
        )

    def stored_columns(self, spark: SparkSession, folder: str) -> list[str]:
        """Return the columns in the Parquet files, or the declared ones if the table is empty."""
        if self.read(spark, folder).isEmpty():
            return list(self.columns)
        return spark.read.parquet(self.path(folder)).columns

    def store(self, df: DataFrame, folder: str) -> DataFrame:
        """Write ``df`` and read it back, which also truncates its lineage."""
        self.write(df, folder)
        return self.read(df.sparkSession, folder)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return an overwrite-mode writer for ``df`` with this table's layout.

        Each partition is written as one file, except that large ones are split across tasks.
        """
        df = df.selectExpr(*self.columns)
        if self.spread_by:
            partition_exprs = exprs(*self.partitioned_by, *self.spread_by)
            df = df.repartition(get_parallelism(df.sparkSession), *partition_exprs)
        elif self.partitioned_by:
            df = df.hint("rebalance", *self.partitioned_by)
        if self.sorted_by:
            df = df.sortWithinPartitions(*self.partitioned_by, *self.sorted_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        return writer.partitionBy(*self.partitioned_by)

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the declared column order and empty partition values.

        Partitioning moves partition columns to the end and turns ``''`` into null.
        """
        return df.selectExpr(
            *(
                (
                    f"coalesce({name}, '') AS {name}"
                    if name in self.partitioned_by
                    else name
                )
                for name in self.columns
            )
        )
