"""Generate synthetic input tables with frequent ties, boundary values and malformed records."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from slotcast.schemas import FEEDS, RUNWAYS, Feed
from tests.support import make_zip

# Daylight saving time starts in New York the following night, skipping an hour.
START = datetime(2024, 3, 9)
DAYS = (0, 0, 1, 1, 1, 2, 8, 15, 22, 23, 29)

LANDED_ROWS = (4000, 2000, 1500)
AIRPORTS = ("KAAA", "KAAA", "KAAA", "KBBB", "KBBB", "kaaa", "007", "a/b c%", "")
KEYS = ("A1", "A1", "A1", "a1", " A1", "Ä1", "", None, *(f"F{n}" for n in range(40)))
INVALID_TIMESTAMPS = (
    None,
    "",
    "NA",
    "pending",
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 04:00:60",
    "0000-01-01 00:00:00",
    " 2024-03-10 04:00:00",
    "2024-03-10 04:00:00\n",
    "2024-03-10T04:00:00",
    "2024-03-10 04:00:00Z",
    "2024-3-10 04:00:00.",
    "２024-03-10 04:00:00",
)
INVALID_REQUEST_IDS = (
    None,
    "",
    "KAAA",
    "_240310_0100_15",
    "KAAA_240230_0100_15",
    "KAAA_240310_2400_15",
    "KAAA_240310_0100_15\n",
    "KAAA_240310_0100_-15",
    "KAAA_240310_0100_12345",
    "KAAA_240310_0100_0",
    "KAAA_240310_0100_0015",
    "KAAA_240310_0100_22",
    "KAAA_240310_2100_255",
    ' K"A,A_240310_0100_30',
)


def _random_timestamp(rng: Random) -> datetime:
    offset = timedelta(days=rng.choice(DAYS), minutes=15 * rng.randrange(96))
    return START + offset + timedelta(seconds=rng.choice((0, 0, 0, 1, 899)))


def _format_or_corrupt_timestamp(rng: Random, timestamp: datetime) -> str | None:
    return rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.12 else str(timestamp)


def _make_cells(rng: Random, feed: Feed, event_time: datetime) -> list[str | None]:
    bucket_offset = rng.choice((*range(-2, 18), 96, 97, -200))
    shifted_time = event_time + timedelta(
        minutes=15 * bucket_offset, seconds=rng.choice((0, 0, -1))
    )
    timestamps = [
        _format_or_corrupt_timestamp(rng, event_time),
        _format_or_corrupt_timestamp(rng, shifted_time),
    ]
    if feed is RUNWAYS and rng.random() < 0.8:
        timestamps[rng.randrange(2)] = ""
    return [rng.choice(KEYS), *timestamps, rng.choice((None, 'said "late",\nthen not'))]


def _make_landed_rows(rng: Random, feed: Feed, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        event_time = _random_timestamp(rng)
        file_date = event_time.date() + timedelta(
            days=rng.choice((0, 0, 0, 0, 1, 2, -1))
        )
        split = rng.choice(("train", "train", "train", "test"))
        rows.append(
            (
                *_make_cells(rng, feed, event_time),
                rng.choice(AIRPORTS),
                split,
                file_date,
            )
        )
    updated_rows = [
        (*row[:2], _format_or_corrupt_timestamp(rng, _random_timestamp(rng)), *row[3:])
        for row in rows[:40]
    ]
    return rows + updated_rows + rng.choices(rows, k=count // 10)


def _make_requests(rng: Random) -> list[tuple]:
    ids = [
        f"{airport}_{anchor:%y%m%d_%H%M}_{minutes}"
        for anchor in (
            START + timedelta(hours=hours) for hours in (1, 25, 29, 45, 365, 717)
        )
        for airport in ("KAAA", "KBBB", "KZZZ")
        for minutes in range(15, 195, 15)
        if rng.random() < 0.6
    ]
    ids += [*INVALID_REQUEST_IDS, *ids[:5]]
    rng.shuffle(ids)
    values = (99.0, 99.0, 99.0, None, -0.4, 7.25)
    return [
        (70_000 * n - 300_000, request_id, rng.choice(values))
        for n, request_id in enumerate(ids)
    ]


def _make_daily_file(rng: Random) -> tuple[str, str]:
    feed = rng.choice(FEEDS)
    event_time = _random_timestamp(rng)
    day = str(event_time.date())
    date_part = rng.choice((*[day] * 12, f"{day}_2024-04-30", "2024-02-30"))
    name = f"{rng.choice(('KAAA', 'KAAA', 'KCCC'))}_{date_part}.{feed.file_kind}_data_set.csv"
    name = rng.choice((*[name] * 12, f"._{name}", f"{name}.bak", name.lower()))
    standard_header = list(feed.header)
    extended_header = [*standard_header, "timestamp" if feed is RUNWAYS else "airport"]
    header = rng.choice(
        (
            *[standard_header] * 12,
            standard_header[::-1],
            standard_header[1:],
            extended_header,
        )
    )
    records = [
        (
            _make_cells(rng, feed, event_time.replace(hour=rng.randrange(24)))
            + ["x", "y"]
        )[:num_fields]
        for num_fields in rng.choices(
            (4, 4, 4, 4, 4, 4, 2, 5, 6, 0), k=rng.choice((0, 25, 40))
        )
    ]
    buffer = io.StringIO()
    if rng.random() < 0.95:
        writer = csv.writer(buffer, lineterminator=rng.choice(("\n", "\r\n")))
        writer.writerows([header, *records, *records[:2]])
    return (
        rng.choice(("", "a/", "a/", "_old/b c/", "../50%/")) + name,
        buffer.getvalue(),
    )


def _make_archives(rng: Random) -> list[tuple]:
    def make_archive_row(path: str, split: str) -> tuple:
        return (
            path,
            split,
            make_zip([("a/", ""), *(_make_daily_file(rng) for _ in range(70))]),
        )

    return [
        make_archive_row("raw/one_KAAA.zip", "train"),
        make_archive_row("raw/two_KAAA.zip", "train"),
        make_archive_row("raw/one_KCCC.zip", "train"),
        make_archive_row("raw/all.zip", "test"),
        ("raw/cut_KAAA.zip", "train", make_archive_row("", "")[2][:900]),
        ("raw/none_KAAA.zip", "train", make_zip([])),
        ("raw/void_KAAA.zip", "train", b""),
    ]


def _make_deliveries(rng: Random) -> list[tuple]:
    rows = []
    for delivery_id in rng.sample(range(1000), 90):
        path, csv_text = _make_daily_file(rng)
        split = rng.choice(("train", "train", "test"))
        rows.append((delivery_id, path, split, _random_timestamp(rng), csv_text))
    return rows


def _make_receipts(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        event_time = _random_timestamp(rng)
        feed = rng.choice(FEEDS)
        gufi, first_ts, second_ts, _ = _make_cells(rng, feed, event_time)
        timestamps = (
            (str(event_time), first_ts, second_ts)
            if feed is RUNWAYS
            else (first_ts, second_ts, str(event_time))
        )
        feed_name = rng.choice((*[feed.name] * 20, "other"))
        delay = timedelta(
            minutes=rng.choice((0, 0, 0, 0, -15, 15, 45, 240, 1440, 9 * 1440))
        )
        rows.append(
            (
                gufi,
                *timestamps,
                feed_name,
                rng.choice(AIRPORTS[1:6]),
                event_time + delay,
            )
        )
    return rows + [(*row[:-1], row[-1] + timedelta(hours=30)) for row in rows[:200]]


def make_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        **{
            feed.table: _make_landed_rows(rng, feed, count)
            for feed, count in zip(FEEDS, LANDED_ROWS)
        },
        "forecast_requests": _make_requests(rng),
        "feed_archives": _make_archives(rng),
        "daily_files": _make_deliveries(rng),
        "feed_receipts": _make_receipts(rng),
    }
