import os
from pathlib import Path

import pytest

from quayside.operators.joins import BROADCAST_LIMIT_KEY
from quayside.session import ROWS_PER_TASK_KEY
from tests.support import session_settings, start_test_session

# Force small inputs through the large-table code paths: many range partitions and shuffle joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_KEY: "0",
    ROWS_PER_TASK_KEY: "1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_test_session(tmp_path_factory.mktemp("warehouse"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
