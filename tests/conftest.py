import os
from pathlib import Path

import pytest

from tests import awkward_source
from tests.rows import write_source
from tillhouse.session import get_local_session
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone; results must not depend on the time zone."""
    session = get_local_session(
        settings={
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def cluster_like(settings):
    """Disable partition coalescing and auto-broadcast so small inputs get large-scale plans."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.tillhouse.broadcastLimitBytes": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), **awkward_source.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
