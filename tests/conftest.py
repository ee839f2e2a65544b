import os

import pytest

from eventflow.session import build_session


def data_root(name: str) -> str:
    """Folder of one test-data set (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="eventflow-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")
