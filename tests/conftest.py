import os
import posixpath

import pytest

from tillroll.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tillroll-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return posixpath.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return posixpath.join(data_root, "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sample_dir(request, data_root) -> str:
    path = posixpath.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path
