import os
import tempfile

import pytest

from eddy.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "eddy-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="eddy-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root):
    return os.path.join(data_root, "odd")
