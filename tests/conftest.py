"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Callable, Iterator
from functools import cache, partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rxfield.session import build_session
from rxfield.sources.scratch import SHARED_FOLDER_SETTING
from tests.odd_rows import make_edge_case_deliveries
from tests.runs import QueryRun, run_side_by_side
from tests.support import settings, write_deliveries

# The tests run many short jobs, which do not benefit from the JVM's slow optimising JIT compiler.
QUICK_START_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": QUICK_START_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing so small inputs get large-data plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def typical() -> str:
    """Return an input directory with about 2,000 prescribers and common data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a small input directory with edge cases and hot keys."""
    return write_deliveries(
        tmp_path_factory.mktemp("odd"), **make_edge_case_deliveries(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input directory in which every source table is empty."""
    return write_deliveries(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrise over all three input directories, using large-data plans for ``odd``."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["typical", "odd"])
def filled_dir(request: pytest.FixtureRequest) -> str:
    """Parametrise over the two non-empty input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run_of(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, str], QueryRun]:
    """Return a cached lookup of query runs by query name and input directory.

    The first lookup for a directory runs every query that the test session needs.
    """
    tests = [test for test in request.session.items if "run_of" in test.fixturenames]
    query_names = sorted({test.callspec.params["name"] for test in tests})
    get_runs = cache(partial(run_side_by_side, spark, query_names))
    return lambda name, folder: get_runs(folder)[name].result()
