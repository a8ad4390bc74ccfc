import os
import tempfile

import pytest

from relata.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="relata-tests",
        shuffle_partitions=4,
        conf={"spark.driver.memory": "4g"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="relata-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    """Each query is checked on a regular scale and on the copy with odd rows."""
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables under {data_root}")
    return folder


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"
