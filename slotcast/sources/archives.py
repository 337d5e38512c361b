"""Expand ZIP archives to one row per member, so members can be filtered and read in parallel."""

from __future__ import annotations

import copy
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from slotcast.session import get_parallelism
from slotcast.sources.folders import READ_BYTES, open_source, get_source_column

_MEMBER_SCHEMA = pa.schema(
    {"member_no": pa.int32(), "file_path": pa.string(), "size_bytes": pa.int64()}
)

# Errors caused by corrupt archive data; zipfile raises RuntimeError for members it cannot decode.
# Storage errors are deliberately excluded: they fail the task so that Spark retries it.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    UnicodeError,
)


class CorruptMemberError(Exception):
    """Raised when a member of a readable archive cannot be extracted intact."""


def iter_member_blocks(archive: zipfile.ZipFile, member_no: int) -> Iterator[bytes]:
    """Yield a member's bytes in blocks.

    ``CorruptMemberError`` is raised only after all readable data has been yielded.
    """
    member = archive.infolist()[member_no]
    if not 0 <= member.header_offset < archive.start_dir:
        raise CorruptMemberError(f"{member.filename} starts outside the archive")
    # Verify the CRC manually, because zipfile would discard the last block on a mismatch.
    member_without_crc = copy.copy(member)
    checksum = 0
    del member_without_crc.CRC
    try:
        with archive.open(member_without_crc) as stream:
            while block := stream.read1(READ_BYTES):
                checksum = zlib.crc32(block, checksum)
                yield block
    except _CORRUPTION_ERRORS as error:
        raise CorruptMemberError(member.filename) from error
    if checksum != member.CRC:
        raise CorruptMemberError(f"{member.filename} fails its checksum")


def _read_member_metadata(source: bytes | str) -> list[dict]:
    with open_source(source) as stream:
        try:
            members = zipfile.ZipFile(stream).infolist()
        except (zipfile.BadZipFile, NotImplementedError, ValueError):
            return [{}]
    return [
        {
            "member_no": member_no,
            "file_path": member.filename,
            "size_bytes": member.file_size,
        }
        for member_no, member in enumerate(members)
        if not member.filename.endswith("/")
    ]


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per archived file, with its ``member_no``, ``file_path`` and ``size_bytes``.

    An unreadable archive produces one row with nulls in these columns. Only the central directory
    of each archive is read. All columns except the archive's ``content`` and size pass through.
    """
    source_column = get_source_column(archives)
    passthrough_schema = archives.drop("content", "size_bytes").schema
    passthrough_names = passthrough_schema.fieldNames()
    if source_column == "location":
        archives = archives.repartition(get_parallelism(archives.sparkSession))

    def expand_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, archive in enumerate(batch[source_column]):
                members = pa.RecordBatch.from_pylist(
                    _read_member_metadata(archive.as_py()), _MEMBER_SCHEMA
                )
                passthrough = batch.select(passthrough_names).take(
                    pa.repeat(row_index, len(members))
                )
                yield pa.record_batch(
                    passthrough.columns + members.columns,
                    passthrough_names + _MEMBER_SCHEMA.names,
                )

    return archives.mapInArrow(
        expand_archives,
        f"{passthrough_schema.toDDL()}, member_no int, file_path string, size_bytes bigint",
    )
