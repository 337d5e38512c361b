"""Parity tests between Spark jobs and their reference SQL queries."""

import pytest

from slotcast.cli import discover_queries
from slotcast.duckdb_sql import list_sql_names
from tests.support import running_ahead, write_folder

QUERIES = discover_queries()
STATEMENTS = {
    **{name: name for name in list_sql_names() if name in QUERIES},
    "csv_feature_table": "feature_table",
    "stream_settled_movement_counts": "occupied_movement_buckets",
    "stream_landing_errors": "landing_errors",
    "stream_feed_sessions": "feed_sessions",
    "stream_overdue_flights": "overdue_flights",
}


@pytest.fixture(scope="module")
def folders(rough, small, tmp_path_factory) -> dict[str, str]:
    return {
        "rough": rough,
        "small": small,
        "empty": write_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the jobs for all selected tests and yield a result lookup keyed by (name, folder)."""

    def run_query(case: tuple[str, str]):
        return QUERIES[case[0]](spark, folders[case[1]]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with running_ahead(
        run_query, [(case["name"], case["folder"]) for case in cases]
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_returns_no_rows_for_empty_input(runs, name, folder):
    assert runs((name, folder)).num_rows == 0
