import os
import tempfile

import pytest

from rillet.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "rillet-tests", {"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rillet-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="rillet-test-")
