import os

import pytest

from adoption_mart.session import build_session, shared_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", app_name="adoption_mart_tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g"})
    shared_root(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
