"""Shared fixtures for the Spark session and test data directories."""

import os

import hypothesis
import pytest

from tests.support import awkward
from tests.support.samples import write_export
from tripmart.operators.joins import HOT_KEY_SETTING
from tripmart.operators.materialize import BROADCAST_LIMIT_SETTING
from tripmart.session import start_session

# Property tests compete with Spark for resources, so timing checks are unreliable.
hypothesis.settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "tripmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Differs from both UTC and the network's time zone, and has its own DST transitions.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts and lower the hot-key threshold to force the large, skewed join path."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "-1",
        HOT_KEY_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))
