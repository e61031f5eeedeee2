import pytest

from ledgerrisk.llm.frames import BROADCAST_ROWS
from ledgerrisk.session import HOT_KEY_ROWS
from tests.support import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request, spark):
    """Run a test with the default broadcast joins, and again with shuffle joins and hot-key salting."""
    shuffle_conf = {
        BROADCAST_ROWS.key: -1,
        HOT_KEY_ROWS.key: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, shuffle_conf if request.param == "shuffled" else {}):
        yield


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")
