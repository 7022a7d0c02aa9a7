"""Shared fixtures for the Spark session, raw test data directories and background jobs."""

import multiprocessing
import os
from collections.abc import Iterator
from concurrent.futures import Future, ProcessPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.sessions import job_and_sql_results, start_session
from tests.support import write_raw_tables

WORKERS = 3


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city_dir() -> str:
    """Return the directory of a full-city sample dataset with about 18,000 feed rows."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_city_dir() -> str:
    """Return the directory of a 10x larger dataset, for estimates and models that need more rows."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", autouse=True)
def background_results(
    request: pytest.FixtureRequest, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Yield futures for the job and SQL results of each selected ``job_and_sql`` test, keyed by node ID.

    A small job leaves most cores idle, so worker processes compute these while the other tests run.
    """
    mp_context = multiprocessing.get_context("spawn")
    work_dir = tmp_path_factory.mktemp("workers")
    executor = ProcessPoolExecutor(WORKERS, mp_context, start_session, (work_dir,))
    futures = {}
    for item in request.session.items:
        for marker in item.iter_markers("job_and_sql"):
            data_dir = request.getfixturevalue(item.callspec.params["tables"])
            futures[item.nodeid] = executor.submit(
                job_and_sql_results, *marker.args, data_dir
            )
    yield futures
    executor.shutdown(cancel_futures=True)
