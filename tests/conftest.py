"""Shared fixtures for the local Spark session and test data archives."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shopstrata.sources.locations import Location
from tests.support import archives
from tests.support.sessions import get_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return get_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a helper that runs a test's selected cases concurrently and returns futures by case.

    Running queries on a small archive sequentially would leave most cores idle.
    """

    def submit_cases(test_func, run_case):
        cases = [item for item in request.session.items if item.function is test_func]
        return {case: pool.submit(run_case, **case.callspec.params) for case in cases}

    pool = ThreadPoolExecutor(4)
    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(data_dir, tmp_path_factory):
    """Build an archive from the smallest sample, with edge-case rows and files added."""
    tables = archives.with_edge_cases(data_dir / "sf0.001")
    return archives.write(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return archives.write(tmp_path_factory.mktemp("empty"), {})
