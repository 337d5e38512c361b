"""Tests for listing and fingerprinting raw input files."""

import csv
import io
import os
import random
import zipfile
from datetime import date

import pytest
from slotcast.sources.folders import list_files, fingerprint_files
from tests.support import to_multiset
from tests.test_ingest import write_file

CSV_ALPHABET = 'ab é,,,"""\n\n\r\N{BOM}'


def parse_csv_lines(data: bytes, encoding: str = "utf-8-sig") -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(data.decode(encoding), "")) if row]


@pytest.mark.parametrize("folders_ahead", [0, 3, 1000])
def test_lists_all_files_regardless_of_task_distribution(
    spark, tmp_path, folders_ahead
):
    paths = ["top", ".hidden/_empty", *(f"wide/{n}/deep/{n}.csv" for n in range(9))]
    for size, path in enumerate(paths):
        write_file(tmp_path / path, b"x" * size)
    (tmp_path / "bare").mkdir()
    files_df = list_files(spark, str(tmp_path), folders_ahead).select(
        "location", "size_bytes"
    )
    assert to_multiset(files_df) == to_multiset(
        (f"file:{tmp_path / path}", n) for n, path in enumerate(paths)
    )


def test_fingerprint_lists_on_executors_and_detects_same_size_update(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("pyarrow.fs.FileSelector")
    for name in ("a", "b/c", "b/d"):
        write_file(tmp_path / name, b"old")
    initial_fingerprint = fingerprint_files(spark, str(tmp_path))
    assert fingerprint_files(spark, str(tmp_path)) == initial_fingerprint
    write_file(tmp_path / "b/c", b"new")
    os.utime(tmp_path / "b/c", (1, 1))
    assert fingerprint_files(spark, str(tmp_path)) != initial_fingerprint
    with pytest.raises(FileNotFoundError):
        fingerprint_files(spark, str(tmp_path / "absent"))
