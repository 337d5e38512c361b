"""Test that incremental table updates produce the same results as a full rebuild."""

from collections import defaultdict
from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest

from slotcast.config import LEAK_FREE_FEATURE_OPTIONS
from slotcast.dataset import Dataset
from slotcast.operators.counts import select_estimates, count_expected
from slotcast.operators.estimates import latest_estimates
from slotcast.operators.movements import count_movements
from slotcast.plans import refresh
from slotcast.plans.compaction import (
    QUARANTINE_TABLES,
    compact_feeds,
    read_compact_feeds,
)
from slotcast.plans.expected_counts import ExpectedCounts
from slotcast.plans.merge import LandedStore, merge_daily_files
from slotcast.plans.upsert import EstimateStore, upsert_flight_estimates
from slotcast.schemas import FEEDS, MESSAGE_FEEDS, RUNWAYS, TFM
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    at,
    to_multiset,
    make_delivery,
    report,
    collect_sorted_rows,
    run_sql,
    stop_after_commits,
    write_folder,
)


@pytest.fixture
def merged(any_folder, tmp_path) -> str:
    """Return a data folder with the deliveries merged into its landed tables by brute force."""
    return write_folder(tmp_path / "merged", **brute_force.merge_deliveries(any_folder))


def query_rows_by_key(
    statement: str, folder: str, key_length: int
) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in run_sql(statement, folder).to_pylist())
    return {row[:key_length]: row[key_length:] for row in rows}


def differences(old: dict, new: dict) -> list[tuple]:
    def get_change_type(key):
        return (
            "inserted" if key not in old else "deleted" if key not in new else "updated"
        )

    changed_keys = (key for key in old | new if old.get(key) != new.get(key))
    return [
        (key, get_change_type(key), old.get(key), new.get(key)) for key in changed_keys
    ]


def test_merge_summary_matches_brute_force(spark, any_folder, merged):
    files = brute_force.newest(
        brute_force.acceptable(brute_force.read_delivered_files(any_folder))
    )
    delivered = {(file.feed.name, file.split, file.airport, file.day) for file in files}
    before = defaultdict(list)
    after = defaultdict(list)
    for gufis_by_day, folder in ((before, any_folder), (after, merged)):
        for feed in FEEDS:
            for gufi, *_, airport, split, day in brute_force.read_table_rows(
                folder, feed.table
            ):
                gufis_by_day[feed.name, split, airport, day].append(gufi or "")
    expected = []
    for day in delivered | set(before):
        action = (
            "kept"
            if day not in delivered
            else "replaced" if before[day] else "inserted"
        )
        expected.append(
            (*day, action, len(before[day]), len(after[day]), len(set(after[day])))
        )
    assert to_multiset(merge_daily_files(spark, any_folder)) == to_multiset(expected)


def test_merge_can_be_retried_after_crash(spark, rough, tmp_path):
    data = Dataset(spark, rough)
    store = LandedStore(spark, str(tmp_path))
    store.initialize(data)
    deliveries_df = data.deliveries()
    with stop_after_commits(1), pytest.raises(SimulatedCrash):
        store.merge(deliveries_df)
    store.initialize(data)
    store.merge(deliveries_df)

    expected = brute_force.merge_deliveries(rough)
    for feed, df in store.read().items():
        assert to_multiset(df) == to_multiset(expected[feed.table])


def test_merge_reports_rejected_files_and_records(spark, dataset, tmp_path):
    header = ",".join(RUNWAYS.header)
    name = "KAAA_2024-01-01.runways_data_set.csv"
    data = dataset(
        daily_files=[
            make_delivery(1, name, header, "A,,,", "B,,,,"),
            make_delivery(2, name),
            make_delivery(3, name, "gufi", "A"),
            make_delivery(4, f"{name}.bak", header),
        ]
    )
    store = LandedStore(spark, str(tmp_path))
    store.merge(data.deliveries())
    assert collect_sorted_rows(
        store.rejected.read(), "delivery_id", "problem", "record_no"
    ) == [
        (1, "overlong_record", 2),
        (2, "no_header", 0),
        (3, "other_header", 0),
        (4, "not_a_daily_file", 0),
    ]


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the files so that any job reading them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def test_upsert_reads_no_history_and_tolerates_reordering_crashes_and_replays(
    spark, rough, tmp_path
):
    data = Dataset(spark, rough)
    store = EstimateStore(spark, str(tmp_path))
    store.initialize(data.estimates())
    with unreadable(tmp_path.rglob("part-*.parquet")):
        store.apply(data.deliveries().filter("delivery_id > 500"))
    with stop_after_commits(1), pytest.raises(SimulatedCrash):
        store.apply(data.deliveries())
    store.apply(data.deliveries())
    next_batch_id = store.winners.next_batch()
    store.apply(data.deliveries())

    assert store.winners.next_batch() == next_batch_id
    assert_same_table(store.applied.read(), data.deliveries().select("delivery_id"))
    expected_df = upsert_flight_estimates(spark, rough).drop("change_type")
    assert_same_table(store.read(), expected_df)


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1)])
def test_files_can_be_merged_individually_in_any_order(spark, dataset, tmp_path, order):
    header = ",".join(RUNWAYS.header)
    name = "KAAA_2024-01-01.runways_data_set.csv"
    data = dataset(
        runway_reports=[
            report("replaced", "09:00"),
            report("kept", "09:00", split="test"),
        ],
        daily_files=[
            make_delivery(
                1, f"a/{name}", header, "withdrawn,2024-01-01 05:00:00,,", split="test"
            ),
            make_delivery(2, f"b/{name}", header, "B,2024-01-01 01:00:00,,"),
            make_delivery(3, f"a/{name}", header, "A,2024-01-01 01:30:00,,"),
        ],
    )
    store = LandedStore(spark, str(tmp_path), [RUNWAYS])
    table = refresh.movement_store(spark, str(tmp_path))
    store.initialize(data)
    table.write(0, count_movements(data.reports()))
    for delivery_id in order:
        store.merge(data.deliveries().filter(f"delivery_id = {delivery_id}"))
        refresh.refresh_movements(table, store)
    assert collect_sorted_rows(table.read(), "split", "bucket_start", "movements") == [
        ("test", at("09:00"), 1),
        ("train", at("01:00"), 1),
        ("train", at("01:15"), 0),
        ("train", at("01:30"), 1),
    ]

    with stop_after_commits(0), mock.patch(
        "slotcast.plans.merge.delivered_lines"
    ) as mock_parse:
        store.merge(data.deliveries())
        assert refresh.refresh_movements(table, store).isEmpty()
    mock_parse.assert_not_called()


def test_message_correction_reads_only_partitions_of_affected_flights(
    spark, dataset, tmp_path
):
    def make_landed_row(day: int, gufi: str, estimate: str) -> tuple:
        times = f"2024-01-{day:02} 00:10:00", f"2024-01-{estimate}:00"
        return gufi, *times, "", "KAAA", "train", date(2024, 1, day)

    header = ",".join(TFM.header)
    name = "KAAA_2024-01-02.TFM_track_data_set.csv"
    data = dataset(
        tfm_messages=[
            make_landed_row(1, "falls back", "01 01:00"),
            make_landed_row(1, "bystander", "01 03:00"),
            make_landed_row(2, "falls back", "02 01:00"),
            make_landed_row(2, "withdrawn", "02 02:00"),
            make_landed_row(5, "bystander", "05 03:00"),
            make_landed_row(9, "overruled", "09 01:00"),
        ],
        daily_files=[
            make_delivery(
                1, name, header, "overruled,2024-01-02 00:10:00,2024-01-02 03:00:00,"
            )
        ],
    )
    folder = tmp_path / "store"
    store = LandedStore(spark, str(folder), MESSAGE_FEEDS)
    latest = ExpectedCounts(spark, str(tmp_path / "latest"))
    point_in_time = ExpectedCounts(
        spark, str(tmp_path / "anchored"), LEAK_FREE_FEATURE_OPTIONS
    )
    store.initialize(data)
    store.merge(data.deliveries())
    for counts in (latest, point_in_time):
        counts.initialize(data.messages())

    epoch_day = (date(2024, 1, 5) - date(1970, 1, 1)).days
    with unreadable(
        folder.glob(f"{TFM.table}.parquet/batch=0/section={epoch_day}/part-*")
    ):
        with stop_after_commits(1), pytest.raises(SimulatedCrash):
            latest.catch_up(store)
        for counts in (latest, latest, point_in_time):
            counts.catch_up(store)

    starts = ("2024-01-01 01:00:00", "2024-01-05 03:00:00", "2024-01-09 01:00:00")
    actual = collect_sorted_rows(latest.read(), "bucket_start", "combined_arrivals")
    assert [(str(start), count) for start, count in actual] == [
        (start, 1) for start in starts
    ]
    merged_folder = write_folder(
        tmp_path / "merged", **brute_force.merge_deliveries(data.folder)
    )
    rebuilt_df = select_estimates(
        Dataset(spark, merged_folder).messages(), LEAK_FREE_FEATURE_OPTIONS
    )
    assert_same_table(point_in_time.read(), count_expected(rebuilt_df))


def test_compaction_preserves_estimates_and_counts(spark, rough, tmp_path):
    data = Dataset(spark, rough)
    compact_feeds(data, str(tmp_path))
    compacted = read_compact_feeds(spark, str(tmp_path))
    assert_same_table(latest_estimates(compacted.messages()), data.estimates())
    assert_same_table(
        count_movements(compacted.reports()), count_movements(data.reports())
    )
    assert to_multiset(QUARANTINE_TABLES[TFM].read(spark, str(tmp_path))) < to_multiset(
        data.landed(TFM)[TFM]
    )
