import os

import pytest

from wardstat.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "wardstat-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
