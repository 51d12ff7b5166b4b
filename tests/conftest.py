import os

import pytest
from hypothesis import HealthCheck, settings

from clinicrelay.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

# Each example runs a Spark job over a batch of cases, so a few large examples are most efficient.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "clinicrelay tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            # Keep tiny inputs in multiple partitions so that keys span partition boundaries.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            # Run test DataFrames through real tasks instead of local relations.
            "spark.sql.execution.arrow.localRelationThreshold": "0",
            # Use a time zone with daylight saving time; it must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
