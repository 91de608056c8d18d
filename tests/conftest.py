"""Shared fixtures for the Spark session, test exports and warehouse."""

import os

import pytest

from afterbell.session import build_session
from afterbell.sources.warehouse import Warehouse
from tests.builders import write_export
from tests.odd_export import edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Local checksum files would nearly double the cost of writing thousands of date partitions.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a time zone with daylight saving time to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "the warehouse")
