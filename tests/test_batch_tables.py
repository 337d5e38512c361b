"""Test incremental batch writes and reads with ``BatchTable``."""

import pytest

from slotcast.sources.batch_tables import BatchTable
from slotcast.sources.tables import Table
from tests.support import collect_sorted_rows

PAIRS = Table("pairs", {"name": "string", "value": "int"})


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "name string, value int")


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), PAIRS, ["name"])


def test_batch_replaces_all_rows_with_matching_keys(table, pairs):
    assert table.read().collect() == []
    table.write(0, pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.write(1, pairs(("a", 5), ("d", None)), replacing=pairs(("a", 0), ("b", 0)))
    table.write(2, pairs(("b", 6), ("b", 6)))
    assert collect_sorted_rows(table.read(before=2)) == [
        ("a", 5),
        ("c", 4),
        ("d", None),
    ]
    assert collect_sorted_rows(table.read()) == [
        ("a", 5),
        ("b", 6),
        ("b", 6),
        ("c", 4),
        ("d", None),
    ]


def test_batch_replay_is_idempotent(spark, tmp_path, pairs):
    append_only_table = BatchTable(spark, str(tmp_path), PAIRS)
    for batch_id in (0, 1, 1):
        append_only_table.write(batch_id, pairs(("a", 1)))
    assert collect_sorted_rows(append_only_table.read()) == [("a", 1), ("a", 1)]


def test_batch_cannot_be_skipped(table, pairs):
    with pytest.raises(ValueError, match="lacks the batch before 1"):
        table.write(1, pairs(("a", 1)))


@pytest.fixture
def divided(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), PAIRS, ["name"], section="length(name)")


def test_uncommitted_batch_is_ignored_and_overwritten(divided, pairs, tmp_path):
    divided.write(0, pairs(("a", 1)))
    divided.write(1, pairs(("a", 2), ("bb", 2)))
    # Remove the commit marker to simulate a crash just before the write completes.
    (tmp_path / "pairs.parquet/batch=1/_SUCCESS").unlink()
    assert collect_sorted_rows(divided.read()) == [("a", 1)]

    divided.write(divided.next_batch(), pairs(("a", 3)))
    assert collect_sorted_rows(divided.read()) == [("a", 3)]


def test_read_prunes_unrequested_partitions(divided, pairs, tmp_path):
    divided.write(0, pairs(("0", 0), ("a", 0), ("quiet", 0)))
    for batch_id in range(1, 6):
        deleted_keys_df = pairs((str((batch_id - 2) % 10), 0))
        divided.write(
            batch_id,
            pairs((str(batch_id), batch_id), ("a", batch_id)),
            replacing=deleted_keys_df,
        )
        assert divided.next_batch() == batch_id + 1
    assert collect_sorted_rows(divided.read()) == [
        ("4", 4),
        ("5", 5),
        ("a", 5),
        ("quiet", 0),
    ]

    # Corrupt the partition containing the "quiet" key so that any read of it fails.
    (partition_file,) = tmp_path.glob("pairs.parquet/*/section=5/*.parquet")
    partition_file.write_text("unreadable")
    assert collect_sorted_rows(divided.read(before=4, sections=[1])) == [
        ("2", 2),
        ("3", 3),
        ("a", 3),
    ]


def test_table_is_readable_as_plain_partitioned_parquet(spark, tmp_path, pairs):
    append_only_table = BatchTable(spark, str(tmp_path), PAIRS)
    for batch_id in range(4):
        append_only_table.write(batch_id, pairs(("a", batch_id)))
    parquet_df = spark.read.parquet(str(tmp_path / "pairs.parquet"))
    assert (
        collect_sorted_rows(parquet_df, "name", "batch")
        == collect_sorted_rows(append_only_table.read())
        == [("a", n) for n in range(4)]
    )
