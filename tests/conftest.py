import os
import tempfile

import pytest

from engagekit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("engagekit-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="engagekit-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and odd")
