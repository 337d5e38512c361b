"""Parse request IDs in the format ``AIRPORT_yyMMdd_HHmm_M``.

An ID refers to the bucket that ends ``M`` minutes after its timestamp. Every function returns null
for an invalid ID.
"""

from __future__ import annotations

from slotcast.functions.cycles import BUCKET_SECONDS
from slotcast.functions.times import MINUTE, add_seconds

ID_PATTERN = (
    r"r'\A[^_]+_([0-9]{2})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})_[0-9]{1,4}\z'"
)


def request_base_time(request_id: str) -> str:
    """Parse the timestamp in the ID. Two-digit years map to 2000 through 2099."""
    ts_string = f"regexp_replace({request_id}, {ID_PATTERN}, '20$1-$2-$3 $4:$5:00')"
    return f"if({request_id} RLIKE {ID_PATTERN}, try_cast({ts_string} AS TIMESTAMP_NTZ), NULL)"


def request_airport(request_id: str, base_time: str) -> str:
    """Extract the airport verbatim, given the ID's ``request_base_time``."""
    return f"if({base_time} IS NULL, NULL, substring_index({request_id}, '_', 1))"


def request_bucket(request_id: str, base_time: str) -> str:
    """Return the requested bucket's unrounded start time, given the ID's ``request_base_time``."""
    minutes = f"try_cast(substring_index({request_id}, '_', -1) AS SMALLINT)"
    return add_seconds(base_time, f"{minutes} * {MINUTE} - {BUCKET_SECONDS}")
