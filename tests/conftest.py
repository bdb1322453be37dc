import os

import pytest

from plateflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(checkpoints)})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return data_root()
