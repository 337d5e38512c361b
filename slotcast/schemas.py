"""Schemas for the feeds, the inputs and the feature table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]

# Name of the message issue time column in the source files.
ISSUE_TIME_HEADER = "timestamp"


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Feed:
    """A feed of daily files and the landing table that stores its fields as strings.

    Attributes:
        name: The value used in ``feed`` columns.
        table: The name of the landing table.
        file_kind: The feed's identifier in file names.
        header: The standard header of its files.
        arrival: The landing table column with the estimated or actual arrival time.
        issued: The landing table column with the issue time; None for runway reports.
        departure: The landing table column with the departure time; None for message feeds.
    """

    name: str
    table: str
    file_kind: str
    header: tuple[str, ...]
    arrival: str
    issued: str | None = None
    departure: str | None = None

    @property
    def header_names(self) -> dict[str, str]:
        """A mapping from landing table column names to source header names."""
        return {
            self.issued if name == ISSUE_TIME_HEADER else name: name
            for name in self.header
        }

    @property
    def time_columns(self) -> list[str]:
        """The landing table columns that hold timestamps."""
        return [
            column for column in (self.issued, self.arrival, self.departure) if column
        ]

    @property
    def columns(self) -> Columns:
        """The schema of the landing table."""
        raw_columns = dict.fromkeys(self.header_names, "string")
        return {
            **raw_columns,
            "airport": "string",
            "split": "string",
            "file_date": "date",
        }


# Feed definitions. File kinds and headers match the source files exactly.
TFM = Feed(
    name="tfm",
    table="tfm_messages",
    file_kind="TFM_track",
    header=("gufi", "timestamp", "arrival_runway_estimated_time", "remarks"),
    issued="issued_at",
    arrival="arrival_runway_estimated_time",
)
TBFM = Feed(
    name="tbfm",
    table="tbfm_messages",
    file_kind="TBFM",
    header=("gufi", "timestamp", "arrival_runway_sta", "meter_fix"),
    issued="issued_at",
    arrival="arrival_runway_sta",
)
RUNWAYS = Feed(
    name="runways",
    table="runway_reports",
    file_kind="runways",
    header=(
        "gufi",
        "arrival_runway_actual_time",
        "departure_runway_actual_time",
        "runway",
    ),
    arrival="arrival_runway_actual_time",
    departure="departure_runway_actual_time",
)
MESSAGE_FEEDS = (TFM, TBFM)
FEEDS = (TFM, TBFM, RUNWAYS)

REQUEST_COLUMNS = {"row_no": "bigint", "request_id": "string", "preset_value": "double"}
ARCHIVE_COLUMNS = {"archive_path": "string", "split": "string", "zip_bytes": "binary"}
DELIVERY_COLUMNS = {
    "delivery_id": "bigint",
    "file_path": "string",
    "split": "string",
    "delivered_at": "timestamp_ntz",
    "csv_text": "string",
}
RECEIPT_COLUMNS = {
    "gufi": "string",
    "issued_text": "string",
    "arrival_text": "string",
    "departure_text": "string",
    "feed": "string",
    "airport": "string",
    "received_at": "timestamp_ntz",
}

FLIGHT_KEY = ["airport", "gufi"]
# The same key reordered for sorting: Spark's fast prefix comparison uses only the first column.
FLIGHT_SORT_KEY = ["gufi", "airport"]
BUCKET_KEY = ["airport", "bucket_start"]

ESTIMATE_TIMES = (
    "tfm_arrival",
    "tfm_timestamp",
    "tbfm_arrival",
    "tbfm_timestamp",
    "combined_tbfm_tfm",
)
ESTIMATE_COLUMNS = {
    "airport": "string",
    "gufi": "string",
    **dict.fromkeys(ESTIMATE_TIMES, "timestamp_ntz"),
}

# Maps each source of expected arrivals to the estimate column used for its counts.
SOURCES = {
    "tfm": "tfm_arrival",
    "tbfm": "tbfm_arrival",
    "combined": "combined_tbfm_tfm",
}
COUNTS = tuple(f"{source}_arrivals" for source in SOURCES)
COUNT_COLUMNS = {
    "airport": "string",
    "bucket_start": "timestamp_ntz",
    **dict.fromkeys(COUNTS, "bigint"),
}

MOVEMENT_SERIES = ["airport", "split", "direction"]
MOVEMENT_KEY = [*MOVEMENT_SERIES, "bucket_start"]
MOVEMENT_COLUMNS = {
    **dict.fromkeys(MOVEMENT_SERIES, "string"),
    "bucket_start": "timestamp_ntz",
    "movements": "bigint",
}

# The 22 features, by group and in storage order.
CALENDAR_FEATURES = ("day_of_week", "floor_hour", "horizon")
NEIGHBOUR_FEATURES = tuple(
    f"{side}_{count}" for count in COUNTS for side in ("next", "prev")
)
LOOKBACK_SLOTS = {
    direction: tuple(f"floor_num_{direction}s_{slot}" for slot in (1, 2, 3, 4))
    for direction in ("departure", "arrival")
}
LOOKBACK_FEATURES = (
    *LOOKBACK_SLOTS["departure"],
    *LOOKBACK_SLOTS["arrival"],
    "total_floor_arrivals",
    "total_floor_departures",
)
FEATURES = (*COUNTS, *CALENDAR_FEATURES, *NEIGHBOUR_FEATURES, *LOOKBACK_FEATURES)
LABEL = "actual_num_arrivals"

UNLABELLED_COLUMNS = {
    "airport": "string",
    "bucket_start": "timestamp_ntz",
    "split": "string",
    **{
        feature: "int" if feature in CALENDAR_FEATURES else "bigint"
        for feature in FEATURES
    },
}
FEATURE_COLUMNS = {**UNLABELLED_COLUMNS, LABEL: "bigint"}
