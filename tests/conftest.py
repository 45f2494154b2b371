import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from reelhouse.session import build_session

    scratch = tempfile.mkdtemp(prefix="reelhouse-test-")
    session = build_session(
        app_name="reelhouse-tests", master="local[8]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                    "spark.driver.memory": "8g"})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
