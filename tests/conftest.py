"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from slotcast.dataset import Dataset
from slotcast.session import session_builder
from slotcast.streaming.job import Inbox, StreamJob
from tests.rough_data import make_dirty_tables
from tests.support import get_sample_folder, write_folder, write_rows

# The tests run thousands of tiny jobs, whose runtime is dominated by JIT compilation, UI
# bookkeeping and large buffer allocations.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseSerialGC -Xmn400m -XX:MetaspaceSize=512m"
        " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a DST time zone, since results must not depend on the zone."""
    session = (
        session_builder("slotcast-tests")
        .master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=LOW_OVERHEAD_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def rough(tmp_path_factory) -> str:
    """Generate a small folder of dirty data with many edge cases."""
    return write_folder(tmp_path_factory.mktemp("rough"), **make_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def small() -> str:
    """Return the smallest sample data folder."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return a sample data folder with enough flights to train a model."""
    return get_sample_folder("sf0.01")


@pytest.fixture(params=["rough", "small"])
def any_folder(request) -> str:
    """Parametrize a test over the dirty data folder and the smallest sample folder."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def dataset(spark, tmp_path_factory) -> Callable[..., Dataset]:
    """Return a factory that builds a ``Dataset`` from the given rows for each table."""
    return lambda **tables: Dataset(
        spark, write_folder(tmp_path_factory.mktemp("data"), **tables)
    )


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one file per input table and runs a job on the new data."""
    inbox_dir = tmp_path / "inbox"

    def write_and_process(job: StreamJob, **tables) -> None:
        for table in job.inputs():
            table_dir = inbox_dir / f"{table.name}.parquet"
            file_index = len(list(table_dir.glob("*")))
            write_rows(
                table_dir / f"{file_index}.parquet",
                table.name,
                tables.get(table.name, []),
            )
        job.catch_up(Inbox(job.spark, str(inbox_dir)))

    return write_and_process


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
