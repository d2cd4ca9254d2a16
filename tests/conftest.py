import os
from collections.abc import Callable
from pathlib import Path

import pytest

from pipewatch.session import build_session
from tests.awkward import make_edge_case_tables
from tests.event_log import ExecutionProfile, EventLog
from tests.support import run_in_parallel, write_inputs


@pytest.fixture(scope="session")
def event_log(tmp_path_factory) -> EventLog:
    return EventLog(tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log):
    """Start a local session in a time zone other than UTC or London to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir}/derby.log",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        **event_log.settings,
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample exports for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=2)
    )


@pytest.fixture
def measure(spark, event_log, request):
    def profile_actions(*actions: Callable) -> list[ExecutionProfile]:
        actions_by_id = {str(index): action for index, action in enumerate(actions)}
        # Run sequentially: identical plans share a cache, so if run concurrently only the action
        # that populates it would incur the cost.
        for action_id, action in actions_by_id.items():
            run_in_parallel(spark, {action_id: action}, request.node.name)[
                action_id
            ].result()
        profiles = event_log.activities(spark)
        return [
            profiles[f"{request.node.name}:{action_id}"] for action_id in actions_by_id
        ]

    return profile_actions
