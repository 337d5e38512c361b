"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import itertools
import os
import warnings
import zipfile
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from functools import cache, partial
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.duckdb_sql import load_sql
from slotcast.schemas import (
    ARCHIVE_COLUMNS,
    DELIVERY_COLUMNS,
    FEATURES,
    FEEDS,
    LABEL,
    RECEIPT_COLUMNS,
    REQUEST_COLUMNS,
)
from slotcast.sources.batch_tables import BatchTable

MONDAY = date(2024, 1, 1)
MAX_CONCURRENT_JOBS = 6

TABLES = {
    **{feed.table: feed.columns for feed in FEEDS},
    "forecast_requests": REQUEST_COLUMNS,
    "feed_archives": ARCHIVE_COLUMNS,
    "daily_files": DELIVERY_COLUMNS,
    "feed_receipts": RECEIPT_COLUMNS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_folder(name: str) -> str:
    """Return the path of a sample data folder under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def text(time: str | None) -> str | None:
    """Expand ``HH:MM`` or ``HH:MM:SS`` to a timestamp string on ``MONDAY``; pass other values through."""
    if time is not None and len(time) in (5, 8) and time[2] == ":":
        return f"{MONDAY} {time}:00"[:19]
    return time


def at(time: str) -> datetime:
    """Parse ``text(time)`` into a datetime."""
    return datetime.fromisoformat(text(time))


def make_message(
    gufi, issued_at, estimated_arrival, airport="KAAA", split="train", day=MONDAY
) -> tuple:
    """Build a landing-table row for either message feed."""
    return (gufi, text(issued_at), text(estimated_arrival), None, airport, split, day)


def report(
    gufi, arrival, departure="", airport="KAAA", split="train", day=MONDAY
) -> tuple:
    """Build a landing-table row for a runway report."""
    return (gufi, text(arrival), text(departure), "09L", airport, split, day)


def make_receipt(
    feed, gufi, received_at, issued_at=None, arrival=None, airport="KAAA"
) -> tuple:
    """Build a ``feed_receipts`` row for a message or arrival report received by a live service."""
    return (gufi, text(issued_at), text(arrival), None, feed, airport, at(received_at))


def requests(*ids: str | None) -> list[tuple]:
    """Build forecast request template rows with the placeholder value."""
    return [(row_no, request_id, 99.0) for row_no, request_id in enumerate(ids)]


def make_delivery(
    delivery_id: int, path: str, *lines: str, split: str = "train"
) -> tuple:
    """Build a ``daily_files`` row for a delivered file with the given lines."""
    return (
        delivery_id,
        path,
        split,
        at("12:00"),
        "".join(f"{line}\n" for line in lines),
    )


def make_zip(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (path, content) pairs; duplicate paths are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for path, content in members:
            archive.writestr(path, content)
    return buffer.getvalue()


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write one Parquet file with the schema of an input table."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_folder(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table to a data folder, leaving unspecified tables empty."""
    for table in TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_toy_training_set(
    spark: SparkSession, *airports: str, rows: int = 200
) -> DataFrame:
    """Generate the same random training rows for each airport, spread across all folds.

    The label is the combined arrival count plus noise.
    """
    rng = np.random.default_rng(0)
    columns = {feature: rng.integers(0, 6, rows) for feature in FEATURES}
    columns[LABEL] = columns["combined_arrivals"] + rng.integers(0, 2, rows)
    columns["fold"] = (np.arange(rows) % 4 + 1).astype(np.int32)
    df = spark.createDataFrame(pa.table({**columns, "position": np.arange(rows)}))
    return df.withColumn("airport", F.explode(F.lit(list(airports)))).selectExpr(
        "* EXCEPT (position)",
        "TIMESTAMP_NTZ '2023-12-31 00:00:00' + INTERVAL 15 MINUTES * position AS bucket_start",
    )


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def stop_after_commits(allowed: int) -> Iterator[None]:
    """Raise ``SimulatedCrash`` on every batch write after the first ``allowed``, across all tables."""
    original_write = BatchTable.write
    attempts = itertools.count()

    def write_or_crash(*args, **kwargs):
        if next(attempts) >= allowed:
            raise SimulatedCrash("stopped by the test")
        original_write(*args, **kwargs)

    with mock.patch.object(BatchTable, "write", write_or_crash):
        yield


@contextmanager
def running_ahead(run: Callable, cases: Iterable[Hashable]) -> Iterator[Callable]:
    """Submit ``run`` to a thread pool for each case, since a single case leaves most cores idle.

    Yields a function that waits for a case's result, submitting the case first if needed.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        submit_once = cache(partial(pool.submit, run))
        for case in cases:
            submit_once(case)
        yield lambda case: submit_once(case).result()
        pool.shutdown(cancel_futures=True)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def run_sql(name: str, folder: str) -> pa.Table:
    """Run one of the package's SQL statements against a data folder using DuckDB."""
    return connect_duckdb(folder).sql(load_sql(name)).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    names = columns or df.columns
    return [tuple(row) for row in df.select(*names).orderBy(*names).collect()]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def _sort_table(table: pa.Table | DataFrame) -> pa.Table:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for field, left, right in zip(actual.schema, actual.columns, expected.columns):
        if pa.types.is_floating(field.type):
            assert left.is_null() == right.is_null(), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif left != right:
            mismatch_index = next(
                i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
            )
            raise AssertionError(
                [
                    table.take([mismatch_index]).to_pylist()
                    for table in (actual, expected)
                ]
            )
