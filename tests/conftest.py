import os

import pytest

from rivulet.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(master="local[4]", app="rivulet-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(checkpoints),
                                   "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
