import os
import uuid
from pathlib import Path

import pytest

from worthline.plans import fetch
from worthline.session import get_session
from worthline.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # Use an unusual UTC offset with DST, since results must not depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def save_sizes(monkeypatch):
    """Record the number of requests in each batch passed to ``fetch.send_requests``."""
    batch_sizes = []
    original_send = fetch.send_requests

    def spy_send_requests(requests, *args):
        batch_sizes.append(requests.count())
        return original_send(requests, *args)

    monkeypatch.setattr(fetch, "send_requests", spy_send_requests)
    return batch_sizes


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles span multiple partitions, like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
