"""Tests for scoring submissions against synthetic ground truth files."""

import math

import pytest

from slotcast.cli import main
from slotcast.plans.scoring import SCORES
from slotcast.schemas import RUNWAYS
from tests.support import collect_sorted_rows, make_zip
from tests.test_ingest import write_file

HEADER = ",".join(RUNWAYS.header)
GROUND_TRUTH_FILES = [
    (
        "KAAA_2024-01-01_2024-01-02.runways_data_set.csv",
        f"{HEADER}\nA,2024-01-01 01:00:00,,\nA,2024-01-01 01:14:59"
        "\nB,2024-01-01 01:05:00,,,overlong"
        "\nNA,2024-01-01 01:15:00,,\nC,,2024-01-01 01:05:00,\nD,2024-01-03 01:05:00,,",
    ),
    # This row has no flight key, so it duplicates a landing in the first file.
    (
        "x/KAAA_2024-01-01_2024-01-01.runways_data_set.csv",
        f"{RUNWAYS.arrival}\n2024-01-01 01:15:00",
    ),
    ("KBBB_2024-01-01_2024-01-01.runways_data_set.csv", ""),
    ("KCCC_2024-01-01.runways_data_set.csv", f"{HEADER}\nA,2024-01-01 01:00:00,,"),
]
SUBMISSION = [
    ("KAAA_240101_0100_15", "3", "model"),
    ("KAAA_240101_0100_15", "2", "model"),
    ("KAAA_240101_0100_30", "1", "model"),
    ("KAAA_240102_2100_180", "0", "no_data"),
    ("KBBB_240101_0100_15", "2", "preset"),
    ("KAAA_240103_0100_15", "1", "model"),
    ("KCCC_240101_0100_15", "1", "model"),
    ("KAAA_240101_0100_20", "1", "preset"),
    ("KAAA", "1", "preset"),
    *(
        ("KAAA_240101_0100_15", value, "preset")
        for value in ("", "many", "NaN", "-Infinity")
    ),
]


@pytest.fixture
def score(spark, tmp_path):
    write_file(tmp_path / "raw/test/answers.zip", make_zip(GROUND_TRUTH_FILES))
    csv_body = "".join(f"{request_id},{value}\n" for request_id, value, _ in SUBMISSION)
    (tmp_path / "submission.csv").write_text(f"ID,Value\n{csv_body}")

    def run_scoring(*flags):
        path_args = (
            f"--submission={tmp_path}/submission.csv",
            f"--archives={tmp_path}/raw",
        )
        main(["score", *path_args, f"--output={tmp_path}", *flags])
        return {
            row[:2]: row[2:]
            for row in collect_sorted_rows(SCORES.read(spark, str(tmp_path)))
        }

    return run_scoring


def test_external_submission_has_single_origin(score):
    row_counts = {key: metrics[0] for key, metrics in score().items()}
    assert row_counts == {
        ("KAAA", "submitted"): 4,
        ("KBBB", "submitted"): 1,
        ("", "all"): 5,
    }
