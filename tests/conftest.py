"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from matchlake.models import roster
from matchlake.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_tables

TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Checksum files double the cost of the many tiny writes.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Results must not depend on the time zone, so test in one with a UTC offset and DST.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample data")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path):
    """Return a root path for a new warehouse."""
    return str(tmp_path / "warehouse")


@pytest.fixture(params=["matrix", "joins"])
def either_roster_size(request, monkeypatch):
    """Cover both draft model paths: matrix for a normal roster, joins for too many hero ids."""
    if request.param == "joins":
        monkeypatch.setattr(roster, "MAX_ROSTER", 0)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
