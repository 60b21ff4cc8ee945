from __future__ import annotations

import os
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest

from linkgauge.execution import materialize
from linkgauge.operators import ordering
from linkgauge.operators.joins import BROADCAST_LIMIT_SETTING
from linkgauge.session import build_session
from tests.compare import connect


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # DST in this zone skips midnight every September, which exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Allow one retry per task, since failed tasks are retried on a cluster too.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.001 and sf0.01")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def database(data_dir):
    return connect(data_dir)


@pytest.fixture(scope="session")
def run_together(spark, data_dir):
    """Run queries concurrently, since each mostly waits on small jobs. Exceptions are captured in the futures."""

    def run(queries) -> dict[object, Future]:
        with ThreadPoolExecutor(6) as pool:
            return {
                query: pool.submit(
                    lambda query: materialize(query(spark, data_dir)), query
                )
                for query in queries
            }

    return run


@pytest.fixture
def no_broadcast(spark):
    """Force every lookup join onto the code path for tables too large to broadcast."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def tiny_ranges(monkeypatch):
    """Split a few rows across many range partitions to simulate a large table."""
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 5)
    monkeypatch.setattr(ordering, "SAMPLES_PER_RANGE", 3)


@pytest.fixture
def count_jobs(spark):
    """Return a function that counts the Spark jobs an action triggers."""

    def count(action) -> int:
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        action()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    return count


@pytest.fixture
def count_jvm_calls(spark):
    """Return a function that counts an action's Py4J calls, excluding nondeterministic garbage collection calls."""

    def count(action) -> int:
        client = spark.sparkContext._gateway._gateway_client
        with mock.patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_command_spy:
            action()
        return sum(
            not call.args[0].startswith("m\n")
            for call in send_command_spy.call_args_list
        )

    return count
