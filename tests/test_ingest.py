"""Test archive and folder ingestion and the input file reports."""

import csv
import io
import zipfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from slotcast.reports.inputs import archive_inventory, daily_file_check
from slotcast.reports.leakage import date_range_file_leaks
from slotcast.schemas import RUNWAYS, TFM
from slotcast.sources.csv_files import CsvFile
from slotcast.sources.folders import find_files, unpack_files
from slotcast.streaming.files import stream_ingest_files
from tests import brute_force
from tests.brute_force import parse_timestamp
from tests.support import to_multiset, requests, collect_sorted_rows, run_sql, make_zip

HEADER = ",".join(TFM.header)


def make_tfm_file_name(day: int, airport: str = "KAAA") -> str:
    return f"{airport}_2024-01-{day:02}.TFM_track_data_set.csv"


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text('ab é,,,""\n\n\r\0\N{BOM}', max_size=40), st.integers(1, 50))
def test_csv_records_match_stdlib_reader_for_any_block_size(text, block_size):
    data = text.encode()
    lines = csv.reader(io.StringIO(data.decode("utf-8-sig"), ""))
    header, *records = [line for line in lines if line] or [None]
    file = CsvFile(
        data[start : start + block_size] for start in range(0, len(data), block_size)
    )
    batches = file.records()
    actual = [
        line
        for record_nos, cells in batches
        for line in zip(record_nos, cells.to_pylist())
    ]
    assert (file.header, sorted(actual)) == (header, list(enumerate(records, 1)))
    assert file.n_fitting == sum(len(record) <= len(header) for record in records)


@pytest.mark.parametrize("damage", [(b"", b""), (b"F7,", b"G7,")])
def test_leaks_are_reported_for_corrupt_date_range_file(spark, dataset, damage):
    # Synthetic corruption: an invalid UTF-8 byte, plus a checksum mismatch in the second case.
    lines = [
        ",".join(RUNWAYS.header),
        *(f"F{n},2024-01-01 01:05:00,," for n in range(501)),
    ]
    member = (
        "KAAA_2024-01-01_2024-01-09.runways_data_set.csv",
        "\n".join(lines).encode() + b"\xff",
    )
    archive = make_zip([member], zipfile.ZIP_STORED).replace(*damage)
    data = dataset(
        feed_archives=[("all.zip", "test", archive)],
        forecast_requests=requests("KAAA_240101_0100_15"),
    )
    assert date_range_file_leaks(spark, data.folder).first()[3:] == (501, 501, 501, 1)


def test_streaming_ingest_matches_brute_force(spark, any_folder):
    files = brute_force.acceptable(brute_force.read_delivered_files(any_folder))
    expected = [
        (file.origin, record_no, *file.table_key(), file.day, *file.texts(cells))
        for file in brute_force.newest(files)
        for record_no, cells in file.kept()
    ]
    assert to_multiset(stream_ingest_files(spark, any_folder)) == to_multiset(expected)


def test_inventory_matches_brute_force(spark, any_folder):
    members, unreadable = brute_force.read_archive_members(any_folder)
    expected = [
        (*archive, None, None, "unreadable", None, None, None) for archive in unreadable
    ]
    for file in members:
        status = "wrong_airport" if file.is_misfiled() else "selected"
        status = status if file.kind == "daily" else file.kind
        name_parts = (file.feed and file.feed.name, file.airport, file.day)
        expected.append(
            (file.origin, file.split, file.path, len(file.content), status, *name_parts)
        )
    assert to_multiset(archive_inventory(spark, any_folder)) == to_multiset(expected)


def header_status(file: brute_force.SourceFile) -> str:
    if file.header is None:
        return "empty"
    if file.header == list(file.feed.header):
        return "ok"
    if set(file.feed.header) - set(file.header):
        return "missing_columns"
    return "extra_columns" if len(file.header) > len(file.feed.header) else "reordered"


def test_file_check_matches_brute_force(spark, any_folder):
    files = brute_force.read_delivered_files(any_folder)
    latest_delivery_ids = {file.origin for file in brute_force.newest(files)}
    expected = [
        (
            *(file.origin, file.feed.name, file.airport, file.day),
            file.origin not in latest_delivery_ids,
            header_status(file),
            len(file.records),
            sum(len(record) < len(file.header) for record in file.records),
            sum(len(record) > len(file.header) for record in file.records),
            len(file.records) - len(to_multiset(file.records)),
        )
        for file in files
        if file.kind == "daily"
    ]
    assert to_multiset(daily_file_check(spark, any_folder)) == to_multiset(expected)


def test_date_range_leaks_match_brute_force(spark, any_folder):
    parsed = run_sql("parsed_requests", any_folder).to_pylist()
    requested = {(row["airport"], row["bucket_start"]) for row in parsed}
    expected = []
    for file in brute_force.read_archive_members(any_folder)[0]:
        if file.kind == "date_range" and file.feed is RUNWAYS:
            records = [cells for _, cells in file.kept()]
            arrivals = {
                (r.get("gufi"), parse_timestamp(r.get(RUNWAYS.arrival, "")))
                for r in records
            }
            buckets = [
                t.replace(minute=t.minute // 15 * 15, second=0)
                for _, t in arrivals
                if t
            ]
            leaked = [
                bucket for bucket in buckets if (file.airport, bucket) in requested
            ]
            counts = (len(file.records), len(buckets), len(leaked), len(set(leaked)))
            expected.append((file.origin, file.path, file.airport, *counts))
    assert expected
    assert to_multiset(date_range_file_leaks(spark, any_folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "path", ["../../up.csv", "/abs//x/", "a/./b", "50%41 ü:1.gz", "_h/.x"]
)
def test_unpacking_round_trips_paths_and_prevents_path_traversal(spark, tmp_path, path):
    folder = tmp_path / "a" / "tree"
    files_df = spark.createDataFrame(
        [("te/st", path, b"x")], ["split", "path", "content"]
    )
    unpack_files(files_df, str(folder))

    assert collect_sorted_rows(find_files(spark, str(folder)), "split", "path") == [
        ("te/st", path)
    ]
    (output_file,) = (entry for entry in tmp_path.rglob("*") if entry.is_file())
    assert output_file.is_relative_to(folder) and output_file.read_bytes() == b"x"
