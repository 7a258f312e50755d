import os
import tempfile

import pytest

from claimscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "claimscope-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
