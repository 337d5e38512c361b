"""Parse delivered CSV files, standalone or inside ZIP archives, into numbered records.

Spark's CSV reader cannot read archives, number records or keep per-file headers, so tasks use
Arrow's CSV reader instead. Interpreting the cell values is left to the operators.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
import re
import zipfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame

from slotcast.session import get_parallelism
from slotcast.sources.archives import CorruptMemberError, iter_member_blocks
from slotcast.sources.folders import iter_file_blocks, open_source, get_source_column

IS_FILE_SUMMARY = "record_no = 0"
IS_RECORD = "record_no > 0"

MAX_CELL_LENGTH = 2**31 - 1

STRING_LIST_TYPE = pa.list_(pa.string())
_LINE_COLUMNS = (
    "member_no int, header array<string>, record_no bigint, cells array<string>, damaged boolean,"
    " n_fitting bigint"
)
# Matches up to the last unquoted line break. A quote only opens quoting at the start of a cell.
_COMPLETE_RECORDS_PATTERN = re.compile(
    r'(?:(?:[^"\r\n]++|(?<=[^,\r\n])"|"(?:[^"]++|"")*+")*+[\r\n])*+'
)


class CsvFile:
    """A single-pass CSV parser. The attributes are final once all records have been read.

    The input may also be a chunk from later in a file, starting at record ``first_record_no``.

    Attributes:
        header: The first non-empty line, if any.
        damaged: Whether the file could not be extracted intact or contains invalid UTF-8. Each
            invalid byte is replaced with ``?``, so only its own cell is affected.
        n_fitting: The number of records with no more cells than the header.
    """

    def __init__(
        self,
        blocks: Iterable[bytes],
        header: list[str] | None = None,
        first_record_no: int = 0,
    ) -> None:
        csv.field_size_limit(MAX_CELL_LENGTH)
        self.header = header
        self.damaged = False
        self.n_fitting = 0
        self._blocks = blocks
        self._first_no = first_record_no

    def records(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield batches of 1-based record numbers and the corresponding cells."""
        next_record_no = self._first_no
        for text in self._texts():
            self.header = self.header or _parse_first_line(text)
            if self.header is None:
                continue
            n_columns = len(self.header)
            regular_rows, ragged_rows = _split_cells(self._encode(text), n_columns)
            record_numbers = (
                np.delete(
                    np.arange(len(regular_rows) + len(ragged_rows)), list(ragged_rows)
                )
                + next_record_no
            )
            ragged_rows = {
                next_record_no + row_index: cells
                for row_index, cells in ragged_rows.items()
            }
            next_record_no += len(regular_rows) + len(ragged_rows)
            regular_rows = regular_rows[np.count_nonzero(record_numbers == 0) :]
            record_numbers = record_numbers[record_numbers > 0]
            self.n_fitting += len(regular_rows) + sum(
                len(cells) < n_columns for cells in ragged_rows.values()
            )
            if len(regular_rows):
                yield record_numbers, _rows_to_list_array(regular_rows)
            if ragged_rows:
                yield np.array(list(ragged_rows)), pa.array(
                    list(ragged_rows.values()), STRING_LIST_TYPE
                )

    def read_header(self) -> list[str] | None:
        """Return the header, reading only as far as needed."""
        return next(filter(None, map(_parse_first_line, self._texts())), None)

    def _texts(self) -> Iterator[str]:
        """Yield decoded text in segments that end on a record boundary."""
        encoding = "utf-8" if self._first_no else "utf-8-sig"
        decoder = codecs.getincrementaldecoder(encoding)("surrogateescape")
        text = ""
        try:
            for block in self._blocks:
                end = (
                    _COMPLETE_RECORDS_PATTERN.match(text).end()
                    if '"' in text
                    else text.rfind("\n") + 1
                )
                if end:
                    yield text[:end]
                text = text[end:] + decoder.decode(block)
        except CorruptMemberError:
            self.damaged = True
        if text := text + decoder.decode(b"", final=True):
            yield text

    def _encode(self, text: str) -> bytes:
        try:
            return text.encode()
        except UnicodeEncodeError:
            self.damaged = True
            return text.encode(errors="replace")


def _parse_first_line(text: str) -> list[str] | None:
    return next(filter(None, csv.reader(io.StringIO(text, ""))), None)


def _split_cells(data: bytes, n_columns: int) -> tuple[pa.Table, dict[int, list[str]]]:
    """Parse CSV into a table of rows with ``n_columns`` cells and a dict of ragged rows by index."""
    ragged_rows = {}

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        text = row.text
        if not _COMPLETE_RECORDS_PATTERN.fullmatch(f"{text}\n"):
            # The file ends inside a quoted cell; restore the trailing line break Arrow dropped.
            text = data[data.rindex(text.encode()) :].decode()
        ragged_rows[row.number - 1] = next(csv.reader(io.StringIO(text, "")))
        return "skip"

    column_names = list(map(str, range(n_columns)))
    table = arrow_csv.read_csv(
        # Prepend an empty line so a cell's first character is not mistaken for a byte order mark.
        pa.BufferReader(b"\n" + data),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=len(data) + 1, column_names=column_names
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()), check_utf8=False
        ),
    )
    return table, ragged_rows


def _rows_to_list_array(table: pa.Table) -> pa.Array:
    cells = pa.concat_arrays(
        [chunk for column in table.columns for chunk in column.chunks]
    )
    row_major_indices = np.arange(len(cells)).reshape(table.num_columns, -1).T.ravel()
    return pa.FixedSizeListArray.from_arrays(
        cells.take(row_major_indices), table.num_columns
    ).cast(STRING_LIST_TYPE)


def open_chunks(chunks: Iterable[dict]) -> Iterator[CsvFile]:
    """Yield a ``CsvFile`` for each catalog row. Consecutive members reuse the open archive."""
    by_source = itertools.groupby(
        chunks, lambda row: (row["location"], row["member_no"] is None)
    )
    for (location, is_standalone), group in by_source:
        if is_standalone:
            for chunk in group:
                header = (
                    CsvFile(iter_file_blocks(location)).read_header()
                    if chunk["first_no"]
                    else None
                )
                blocks = iter_file_blocks(location, chunk["start"], chunk["size_bytes"])
                yield CsvFile(blocks, header, chunk["first_no"])
        else:
            with open_source(location) as stream, zipfile.ZipFile(stream) as archive:
                yield from (
                    CsvFile(iter_member_blocks(archive, chunk["member_no"]))
                    for chunk in group
                )


def _iter_csv_files(
    batch: pa.RecordBatch, source_column: str
) -> Iterator[tuple[int, int | None, CsvFile]]:
    """Yield (row index, member number, file) tuples. Consecutive rows reuse the open archive."""
    sources = enumerate(value.as_py() for value in batch[source_column])
    if "members" not in batch.schema.names:
        yield from (
            (row_index, None, CsvFile(iter_file_blocks(source)))
            for row_index, source in sources
        )
        return
    for source, group in itertools.groupby(sources, key=lambda item: item[1]):
        with open_source(source) as stream, zipfile.ZipFile(stream) as archive:
            for row_index, _ in group:
                for member_no in batch["members"][row_index].as_py():
                    yield row_index, member_no, CsvFile(
                        iter_member_blocks(archive, member_no)
                    )


def read_lines(files: DataFrame) -> DataFrame:
    """Parse files into rows, each with its file's ``header`` and passthrough columns.

    Each record produces a row with its 1-based ``record_no`` and raw ``cells``. Each file, even an
    empty one, also produces a summary row numbered 0 with ``damaged`` and ``n_fitting``. An input
    row with a ``members`` array selects those members of an archive, and their output rows have a
    ``member_no``. Use this for files held in a table's ``content`` column; prefer a
    ``ChunkCatalog`` for files on storage.
    """
    source_column = get_source_column(files)
    passthrough_schema = files.drop(source_column, "members").schema
    passthrough_names = passthrough_schema.fieldNames()
    if source_column == "location":
        files = files.repartition(
            get_parallelism(files.sparkSession)
        ).sortWithinPartitions(source_column)

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary_row = np.zeros(1, np.int64), pa.nulls(1, STRING_LIST_TYPE)
        for batch in batches:
            for row_index, member_no, csv_file in _iter_csv_files(batch, source_column):
                for record_numbers, cells in itertools.chain(
                    csv_file.records(), [summary_row]
                ):
                    passthrough = batch.select(passthrough_names)
                    is_summary = record_numbers is summary_row[0]
                    n_rows = len(record_numbers)
                    columns = dict(
                        zip(
                            passthrough_names,
                            passthrough.take(np.full(n_rows, row_index)).columns,
                        )
                    )
                    yield pa.record_batch(
                        {
                            **columns,
                            "member_no": pa.repeat(
                                pa.scalar(member_no, pa.int32()), n_rows
                            ),
                            "header": pa.repeat(
                                pa.scalar(csv_file.header, STRING_LIST_TYPE), n_rows
                            ),
                            "record_no": record_numbers,
                            "cells": cells,
                            "damaged": np.full(n_rows, is_summary and csv_file.damaged),
                            "n_fitting": np.full(
                                n_rows, is_summary * csv_file.n_fitting
                            ),
                        }
                    )

    return files.mapInArrow(
        parse_files, f"{passthrough_schema.toDDL()}, {_LINE_COLUMNS}"
    )
