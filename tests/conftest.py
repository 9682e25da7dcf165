import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from lakeloom.session import build_session
    scratch = tempfile.mkdtemp(prefix="lakeloom-test-")
    s = build_session("local[8]", "lakeloom-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.variant.allowDuplicateKeys": "true",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")
