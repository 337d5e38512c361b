"""A Spark data source for delivered CSV files, standalone or inside ZIP archives.

It reads the *chunks* listed in a catalog: archive members, standalone files, and their byte ranges.
Filters on file name metadata are pushed down to the catalog, so pruned chunks are never opened.
The rest are assigned to tasks by uncompressed size, keeping adjacent archive members together.
Planning streams the catalog and retains only the first and last chunk IDs of each task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from slotcast.schemas import to_ddl
from slotcast.session import get_parallelism, work_folder
from slotcast.sources.csv_files import STRING_LIST_TYPE, open_chunks
from slotcast.sources.folders import open_source

MAX_TASK_BYTES = 128 << 20
# Estimated cost of opening a chunk, as the number of bytes that could be parsed in that time.
OPEN_COST_BYTES = 64 << 10
CHUNKS_PER_CATALOG_FILE = 50_000
PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_METADATA_COLUMNS = {
    "piece_id": "bigint",
    **dict.fromkeys(("feed", "split", "airport"), "string"),
    "file_date": "date",
}
_PARSED_COLUMNS = {
    "record_no": "bigint",
    "cells": "array<string>",
    "overlong": "boolean",
    "damaged": "boolean",
    "n_fitting": "bigint",
}
_COMPARISONS = {
    ds.EqualTo: pc.equal,
    ds.GreaterThan: pc.greater,
    ds.GreaterThanOrEqual: pc.greater_equal,
    ds.LessThan: pc.less,
    ds.LessThanOrEqual: pc.less_equal,
}
_FILE_SUMMARY_FILTER = ds.EqualTo(("record_no",), 0)


@dataclass(frozen=True)
class ChunkCatalog:
    """A persisted catalog of chunks, each identified by its ``piece_id``."""

    pieces: DataFrame

    @classmethod
    def of(cls, chunks: DataFrame) -> ChunkCatalog:
        """Assign IDs to ``chunks`` and persist them as a catalog, keeping all columns.

        Required columns are ``location``, ``start``, ``size_bytes``, ``first_no``, ``member_no``
        (null for standalone files), ``feed``, ``split``, ``airport`` and ``file_date``.
        """
        spark = chunks.sparkSession
        sorted_chunks = chunks.hint("rebalance", "location")
        sorted_chunks = sorted_chunks.sortWithinPartitions(
            "location", "member_no", "start"
        )
        chunks_with_ids = sorted_chunks.selectExpr(
            "monotonically_increasing_id() AS piece_id", "*"
        )
        path = work_folder(spark, "catalog")
        chunks_with_ids.write.option(
            "maxRecordsPerFile", CHUNKS_PER_CATALOG_FILE
        ).parquet(path)
        return cls(spark.read.schema(chunks_with_ids.schema).parquet(path))

    def lines(self) -> DataFrame:
        """Read the rows of all chunks, with their ``piece_id`` and file name metadata.

        Each record has its 1-based ``record_no`` within the file, raw ``cells`` and an ``overlong``
        flag. Each chunk, even an empty one, also produces a summary row numbered 0, with the file
        header in ``cells`` and the chunk's ``damaged`` flag and ``n_fitting`` count.
        """
        spark = self.pieces.sparkSession
        spark.conf.set(PUSHDOWN_SETTING, "true")
        spark.dataSource.register(DailyFilesDataSource)
        reader = spark.read.format(DailyFilesDataSource.name())
        catalog_files = sorted(map(unquote, self.pieces.inputFiles()))
        lines = reader.load(
            catalog=json.dumps(catalog_files), tasks=get_parallelism(spark)
        )
        # Spark reuses a source's last plan for unfiltered queries, so always add a no-op filter.
        return lines.filter("piece_id IS NOT NULL")


class DailyFilesDataSource(ds.DataSource):
    """The data source used by ``ChunkCatalog.lines``."""

    @classmethod
    def name(cls) -> str:
        return "daily_files"

    def schema(self) -> str:
        return to_ddl(_METADATA_COLUMNS | _PARSED_COLUMNS)

    def reader(self, schema: StructType) -> ChunkReader:
        return ChunkReader(
            json.loads(self.options["catalog"]), int(self.options["tasks"])
        )


@dataclass
class ChunkPartition(ds.InputPartition):
    """The chunks assigned to one task, as an inclusive ``piece_id`` range per catalog file."""

    stretches: dict[str, tuple[int, int]]


class ChunkReader(ds.DataSourceReader):
    """Partitions and reads cataloged chunks, targeting at least ``tasks`` partitions."""

    def __init__(self, catalog_files: Sequence[str], tasks: int) -> None:
        self._catalog_files = catalog_files
        self._tasks = tasks
        self._filters: list[ds.Filter] = []
        self._with_records = True

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        def can_push_down(predicate: ds.Filter) -> bool:
            is_supported = isinstance(predicate, (*_COMPARISONS, ds.In, ds.IsNotNull))
            return is_supported and predicate.attribute[0] in _METADATA_COLUMNS

        self._filters = list(filter(can_push_down, filters))
        self._with_records = _FILE_SUMMARY_FILTER not in filters
        return [predicate for predicate in filters if not can_push_down(predicate)]

    def partitions(self) -> list[ChunkPartition]:
        total_bytes = sum(costs.sum() for _, _, costs in self._costs())
        bytes_per_task = min(total_bytes // self._tasks + 1, MAX_TASK_BYTES)
        partitions_by_task: dict[int, ChunkPartition] = {}
        assigned_bytes = 0
        for catalog_file, chunk_ids, costs in self._costs():
            # Assign each chunk to the task whose cumulative byte range contains its midpoint.
            task_ids = (
                assigned_bytes + np.cumsum(costs) - costs // 2
            ) // bytes_per_task
            for task_id, first_index, count in zip(
                *np.unique(task_ids, return_index=True, return_counts=True)
            ):
                id_range = int(chunk_ids[first_index]), int(
                    chunk_ids[first_index + count - 1]
                )
                partitions_by_task.setdefault(task_id, ChunkPartition({})).stretches[
                    catalog_file
                ] = id_range
            assigned_bytes += costs.sum()
        return list(partitions_by_task.values()) or [ChunkPartition({})]

    def read(self, partition: ChunkPartition) -> Iterator[pa.RecordBatch]:
        for catalog_file, (first_id, last_id) in partition.stretches.items():
            chunks = self._wanted(catalog_file)
            start, end = np.searchsorted(chunks["piece_id"], [first_id, last_id + 1])
            yield from self._read_pieces(chunks[start:end])

    def _read_pieces(self, chunks: pa.Table) -> Iterator[pa.RecordBatch]:
        for row_index, csv_file in enumerate(open_chunks(chunks.to_pylist())):
            metadata = {name: chunks[name][row_index] for name in _METADATA_COLUMNS}
            for record_numbers, cells in csv_file.records():
                if self._with_records:
                    yield _lines(metadata, record_numbers, cells, len(csv_file.header))
            header = pa.array([csv_file.header], STRING_LIST_TYPE)
            summary_stats = (
                len(csv_file.header or ()),
                csv_file.damaged,
                csv_file.n_fitting,
            )
            yield _lines(metadata, np.zeros(1, np.int64), header, *summary_stats)

    def _wanted(self, catalog_file: str, columns: list[str] | None = None) -> pa.Table:
        """Return the chunks in a catalog file that match the pushed-down filters."""
        with open_source(catalog_file) as stream:
            chunks = pq.ParquetFile(stream).read(columns, use_threads=False)
        for predicate in self._filters:
            chunks = chunks.filter(
                _evaluate_filter(chunks[predicate.attribute[0]], predicate)
            )
        return chunks

    def _costs(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        for catalog_file in self._catalog_files:
            chunks = self._wanted(catalog_file, [*_METADATA_COLUMNS, "size_bytes"])
            chunk_ids, sizes = (
                chunks[name].to_numpy() for name in ("piece_id", "size_bytes")
            )
            yield catalog_file, chunk_ids, sizes + OPEN_COST_BYTES


def _evaluate_filter(values: pa.ChunkedArray, predicate: ds.Filter) -> pa.ChunkedArray:
    if isinstance(predicate, ds.IsNotNull):
        return values.is_valid()
    if isinstance(predicate, ds.In):
        return pc.is_in(values, pa.array(predicate.value, values.type), skip_nulls=True)
    return _COMPARISONS[type(predicate)](values, predicate.value)


def _lines(
    metadata: dict[str, pa.Scalar],
    record_numbers: np.ndarray,
    cells: pa.Array,
    n_columns: int,
    damaged: bool = False,
    n_fitting: int = 0,
) -> pa.RecordBatch:
    n_rows = len(record_numbers)
    return pa.record_batch(
        {
            **{name: pa.repeat(value, n_rows) for name, value in metadata.items()},
            "record_no": record_numbers,
            "cells": cells,
            "overlong": pc.greater(pc.list_value_length(cells), n_columns).fill_null(
                False
            ),
            "damaged": np.full(n_rows, damaged),
            "n_fitting": np.full(n_rows, n_fitting),
        }
    )
