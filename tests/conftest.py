import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

# Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str = "sf0.001") -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    from loanbook.session import build_session

    session = build_session(master="local[8]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanbook-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="loanbook-test-")
