import os
from pathlib import Path

import pytest

from ledgerrisk.session import (
    HOT_KEY_ROWS,
    HUB_HANDOFFS,
    SINGLE_TASK_ROWS,
    build_session,
)
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def at_scale(spark):
    """Lower all size thresholds so that small inputs exercise the code paths for large, skewed tables."""
    thresholds = {HOT_KEY_ROWS.key: 3, SINGLE_TASK_ROWS.key: 4, HUB_HANDOFFS.key: 40}
    with settings(spark, thresholds | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["small", "at_scale"])
def at_any_scale(request):
    """Run a test with the default size thresholds, and again with the ``at_scale`` thresholds."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
