"""Parquet directories bucketed by a key, so that grouping or joining on it avoids a shuffle.

Spark supports bucketing only through its catalog. A directory is registered as an external table
just long enough to write or open it; the table is then dropped and only the files remain.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotcast.session import work_folder
from slotcast.sources.filesystem import FileSystemClient

# The Parquet v2 page format uses delta encoding for numbers and lengths.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class BucketSpec:
    """A specification for hashing rows by ``keys`` into ``count`` buckets."""

    keys: tuple[str, ...]
    count: int

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by bucket so that a write produces one file per bucket."""
        return rows.repartition(self.count, *self.keys)

    def write(self, rows: DataFrame, path: str) -> None:
        """Overwrite ``path``. Each task writes one file for every bucket in its partition."""
        path = FileSystemClient(rows.sparkSession).qualified(path)
        writer = rows.write.bucketBy(self.count, *self.keys).options(
            **_COMPRESSION_OPTIONS
        )
        with _temp_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", "overwrite", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory that was written with this bucket spec."""
        location = (
            FileSystemClient(spark)
            .qualified(path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                    CLUSTERED BY ({", ".join(self.keys)}) INTO {self.count} BUCKETS
                    LOCATION '{location}'"""
            )
            return spark.table(table_name)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a bucketed table in the shared directory and read them back."""
        path = work_folder(rows.sparkSession, "buckets")
        self.write(rows, path)
        return self.read(rows.sparkSession, path, rows.schema)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"slotcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
