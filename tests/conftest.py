import os
import tempfile

import pytest

from loglode.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("loglode-tests", master="local[4]", shuffle_partitions=4, driver_memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loglode-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="loglode-test-")
