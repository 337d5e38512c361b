"""Plain Python reference implementation of the file ingestion rules, one record at a time."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow.parquet as pq

from slotcast.operators.landing import MISSING_MARKERS
from slotcast.schemas import FEEDS, Feed

_FILE_NAME_PATTERN = re.compile(
    r"([A-Z]{4})((?:_\d{4}-\d\d-\d\d){1,2})\.(\w+)_data_set\.csv", re.ASCII
)


def read_table_rows(folder: str, table: str) -> list[tuple]:
    """Read all rows of an input table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def parse_timestamp(text: str) -> datetime | None:
    """Parse a timestamp, returning None unless ``text`` matches the format exactly."""
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None


@dataclass
class SourceFile:
    """A delivered file or an archive member; ``origin`` is its delivery id or archive path."""

    origin: int | str
    path: str
    split: str
    content: bytes
    kind: str = "other"
    feed: Feed | None = None
    airport: str | None = None
    day: date | None = None

    def __post_init__(self) -> None:
        reader = csv.reader(io.StringIO(self.content.decode(), newline=""))
        self.header, *self.records = [row for row in reader if row] or [None]
        name_match = _FILE_NAME_PATTERN.fullmatch(self.path.split("/")[-1])
        feeds_by_kind = {feed.file_kind: feed for feed in FEEDS}
        if not name_match or name_match[3] not in feeds_by_kind:
            return
        try:
            dates = [date.fromisoformat(day) for day in name_match[2].split("_")[1:]]
        except ValueError:
            return
        self.feed, self.airport = feeds_by_kind[name_match[3]], name_match[1]
        self.kind, self.day = (
            ("daily", dates[0]) if len(dates) == 1 else ("date_range", None)
        )

    def kept(self) -> Iterator[tuple[int, dict]]:
        """Yield each record's number and cleaned fields, skipping records with too many fields."""
        for record_number, record in enumerate(self.records, start=1):
            if len(record) <= len(self.header):
                fields = ["" if field in MISSING_MARKERS else field for field in record]
                yield record_number, dict.fromkeys(self.header, "") | dict(
                    zip(self.header, fields)
                )

    def table_key(self) -> tuple:
        """Return the feed, split and airport under which the file is ingested."""
        return self.feed.name, self.split, self.airport

    def texts(self, fields: dict) -> tuple:
        """Return a record's GUFI and its unparsed issue, arrival and departure times."""
        columns = (
            "gufi",
            "timestamp",
            self.feed.arrival,
            "departure_runway_actual_time",
        )
        return tuple(fields.get(column) for column in columns)

    def landed_rows(self) -> list[tuple]:
        """Return the valid records as landing table rows. Assumes the standard header."""
        return [
            (*fields.values(), self.airport, self.split, self.day)
            for _, fields in self.kept()
        ]

    def is_misfiled(self) -> bool:
        """Return whether this member is in another airport's train archive."""
        archive_airport = self.origin.split("_")[-1].removesuffix(".zip")
        return self.split == "train" and self.airport != archive_airport


def read_archive_members(folder: str) -> tuple[list[SourceFile], list[tuple]]:
    """Return the files in all archives, and the path and split of each unreadable archive."""
    members, unreadable = [], []
    for path, split, content in read_table_rows(folder, "feed_archives"):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            unreadable.append((path, split))
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        files = [member for member in archive.infolist() if not member.is_dir()]
        members += [
            SourceFile(path, member.filename, split, archive.read(member))
            for member in files
        ]
    return members, unreadable


def read_delivered_files(folder: str) -> list[SourceFile]:
    """Read all delivered files, oldest first."""
    rows = sorted(read_table_rows(folder, "daily_files"))
    return [
        SourceFile(id_, path, split, text.encode())
        for id_, path, split, _, text in rows
    ]


def acceptable(files: Iterable[SourceFile]) -> list[SourceFile]:
    """Return the daily files that have their feed's standard header."""
    return [f for f in files if f.kind == "daily" and f.header == list(f.feed.header)]


def newest(files: Iterable[SourceFile]) -> list[SourceFile]:
    """Deduplicate files by path, keeping the last occurrence."""
    return list({file.path: file for file in files}.values())


def filter_matching_headers(files: Iterable[SourceFile]) -> Iterator[SourceFile]:
    """Yield daily files whose header matches the first one for their split, airport and feed."""
    expected_headers = {}
    for file in sorted(files, key=lambda file: (file.path, file.origin)):
        if file.kind == "daily" and file.header:
            if (
                expected_headers.setdefault(file.table_key(), file.header)
                == file.header
            ):
                yield file


def merge_deliveries(folder: str) -> dict[str, list[tuple]]:
    """Return the landing tables after overwriting each delivered day with its latest valid file."""
    tables = {"forecast_requests": read_table_rows(folder, "forecast_requests")}
    for feed in FEEDS:
        files = [
            file
            for file in newest(acceptable(read_delivered_files(folder)))
            if file.feed is feed
        ]
        partitions = {(file.airport, file.split, file.day) for file in files}
        unchanged = [
            row
            for row in read_table_rows(folder, feed.table)
            if row[4:] not in partitions
        ]
        tables[feed.table] = unchanged + [
            row for file in files for row in file.landed_rows()
        ]
    return tables
