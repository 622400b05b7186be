import os
import time

import pytest

from rosterflow.session import build_session


@pytest.fixture(scope="session", autouse=True)
def utc_process():
    """Collected timestamps are compared as UTC wall-clock values."""
    os.environ["TZ"] = "UTC"
    time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory, utc_process):
    session = build_session("local[8]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
