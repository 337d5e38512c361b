"""Directory trees of delivered files, laid out as ``<folder>/<split>/<any path>``.

Each file is represented by a row with either a ``location`` on shared storage or inline
``content``. Files are opened inside tasks, so Spark's limit on the size of a column value does not
limit file size.
"""

from __future__ import annotations

import io
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotcast.session import materialize, session_defaults, get_parallelism
from slotcast.sources.filesystem import FileSystemClient

# Read in large blocks, because every object store read is a separate request.
READ_BYTES = 4 << 20
# Maximum number of subdirectories a task lists before deferring the rest to the next pass.
MAX_FOLDER_LOOKAHEAD = 512
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?P<authority>//[^/]*)?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3"}

# Path content that needs escaping: percent signs, empty segments, and the segments . and ..
_UNSAFE_PATH_PATTERN = re.compile(r"%|(?<![^/])/|/\Z|(?<![^/])\.(?=\.?(?:/|\Z))")

_FILE_ENTRY_SCHEMA = pa.schema(
    {"location": pa.string(), "size_bytes": pa.int64(), "modified": pa.int64()}
)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups("//")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}{quote(path)}"
    )


def _list_levels(
    folders_ahead: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List files breadth-first up to the lookahead; yield unvisited directories with null size."""
    pending = deque(
        location for batch in batches for location in batch["location"].to_pylist()
    )
    for _ in range(len(pending) + folders_ahead):
        if not pending:
            return
        filesystem, path = _resolve(location := pending.popleft())
        info, files = filesystem.get_file_info(path), []
        for entry in (
            [info] if info.is_file else filesystem.get_file_info(fs.FileSelector(path))
        ):
            entry_location = location + entry.path.removeprefix(path)
            if entry.is_file:
                files.append(
                    dict(
                        zip(
                            _FILE_ENTRY_SCHEMA.names,
                            (entry_location, entry.size, entry.mtime_ns),
                        )
                    )
                )
            else:
                pending.append(entry_location)
        yield pa.RecordBatch.from_pylist(files, _FILE_ENTRY_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        [{"location": folder} for folder in pending], _FILE_ENTRY_SCHEMA
    )


def list_files(
    spark: SparkSession, path: str, folders_ahead: int = MAX_FOLDER_LOOKAHEAD
) -> DataFrame:
    """List the ``location``, ``size_bytes`` and ``modified`` time of files at or under ``path``.

    Tasks list the tree breadth-first and materialize the results. Directories left unvisited by
    one pass are repartitioned for the next, so a wide or skewed tree is spread across all tasks
    while a small one takes a single pass. Only the count of those directories reaches the driver.
    Unlike Spark's file sources, this includes empty and hidden files.
    """
    fs_client = FileSystemClient(spark)
    if not fs_client.exists(path):
        raise FileNotFoundError(path)
    pending_df = spark.range(0, 1, 1, 1).select(
        F.lit(fs_client.qualified(path)).alias("location")
    )
    schema = "location string, size_bytes bigint, modified bigint"
    listing_dfs = []
    while True:
        entries_df = pending_df.mapInArrow(partial(_list_levels, folders_ahead), schema)
        observation = Observation()
        listing_dfs.append(
            materialize(
                entries_df.observe(
                    observation, F.expr("count_if(size_bytes IS NULL) AS n")
                )
            )
        )
        if not observation.get["n"]:
            return reduce(DataFrame.union, listing_dfs).filter("size_bytes IS NOT NULL")
        num_partitions = min(observation.get["n"], get_parallelism(spark))
        pending_df = (
            listing_dfs[-1].filter("size_bytes IS NULL").repartition(num_partitions)
        )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint the location, size and modification time of every file at or under ``path``.

    The hashes are summed, so the result is independent of listing order and partitioning.
    """
    hash_expr = "CAST(xxhash64(location, size_bytes, modified) AS DECIMAL(38))"
    file_count, hash_sum = (
        list_files(spark, path).selectExpr("count(*)", f"sum({hash_expr})").first()
    )
    return f"{file_count} files, {hash_sum or 0}"


def get_source_column(files_df: DataFrame) -> str:
    """Return the column to read files from: ``content`` if present, otherwise ``location``."""
    return "content" if "content" in files_df.columns else "location"


def open_source(source: bytes | str) -> BinaryIO:
    """Open a file, given its ``content`` or its ``location``."""
    if isinstance(source, bytes):
        return io.BytesIO(source)
    filesystem, path = _resolve(source)
    file = filesystem.open_input_file(path)
    if file.size() > READ_BYTES:
        return io.BufferedReader(file, READ_BYTES)
    with file:
        return io.BytesIO(file.read())


def iter_file_blocks(
    source: bytes | str, offset: int = 0, size: int = sys.maxsize
) -> Iterator[bytes]:
    """Yield a file or a byte range of it in blocks, given its ``content`` or its ``location``."""
    with open_source(source) as stream:
        stream.seek(offset)
        while block := stream.read(min(READ_BYTES, size)):
            size -= len(block)
            yield block


def find_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``split``, split-relative ``path``, ``location`` and ``size_bytes``.

    Split directories are named like ``train`` or ``split=train``. Percent escapes are decoded.
    """

    def url_decode(names: pa.Array) -> pa.Array:
        return pa.array(map(unquote, names.to_pylist()), pa.string())

    root = FileSystemClient(spark).qualified(folder).rstrip("/")
    decode_udf = F.arrow_udf(url_decode, "string")
    path_parts = F.split(F.expr(f"substring(location, {len(root) + 2})"), "/", 2)
    return (
        list_files(spark, folder)
        .filter(F.size(path_parts) == 2)
        .select(
            decode_udf(F.regexp_replace(path_parts[0], "^split=", "")).alias("split"),
            decode_udf(F.coalesce(F.get(path_parts, 1), F.lit(""))).alias("path"),
            "location",
            "size_bytes",
        )
    )


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Write rows of ``split``, ``path`` and ``content`` as a directory tree for ``find_files``.

    Paths are escaped to prevent path traversal outside ``folder``. Each task holds only about
    ``READ_BYTES`` of file content in memory at a time, or one file if that is larger.
    """
    fs_client = FileSystemClient(files_df.sparkSession)
    root = fs_client.qualified(folder)
    fs_client.make_folder(root)

    def write_file(split: str, path: str, content: pa.Buffer) -> None:
        safe_path = _UNSAFE_PATH_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", path
        )
        filesystem, target_path = _resolve(
            f"{root}/split={quote(split, safe='')}/{safe_path}"
        )
        filesystem.create_dir(target_path.rpartition("/")[0])
        with filesystem.open_output_stream(target_path, compression=None) as sink:
            sink.write(content)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split, path, content in zip(*batch.columns):
                write_file(split.as_py(), path.as_py(), content.as_buffer())
            yield batch.select(["path"])

    written_df = files_df.select("split", "path", "content").mapInArrow(
        write_partition, "path string"
    )
    with session_defaults(
        files_df.sparkSession, {BATCH_BYTES_SETTING: str(READ_BYTES)}
    ):
        written_df.write.format("noop").mode("overwrite").save()
