"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import hypothesis
import pytest

from orderloom.session import build_session
from tests.awkward_shop import write_edge_case_shop, write_empty_shop
from tests.support import LARGE_DATA_SETTINGS, configured

hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")

# Some tests read record counts from the event log. Exclude query plan events to keep it small.
PLAN_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
    for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
    }
    session = build_session("orderloom-tests", settings)
    # Silence logs from intentionally failed jobs; unexpected failures still raise exceptions.
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def small_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory, awkward_shop):
    return write_empty_shop(tmp_path_factory.mktemp("empty"), like=Path(awkward_shop))


@pytest.fixture(params=["medium_shop", "awkward_shop", "empty_shop"])
def any_shop(request):
    """Parametrize over the datasets, forcing large-data query plans for the edge-case dataset."""
    if request.param == "awkward_shop":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
