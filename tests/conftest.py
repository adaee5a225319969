"""Fixtures shared by all tests."""

import pytest

from carelake.session import build_session
from carelake.sources.lake import Lake
from tests.awkward_data import write_edge_case_archive
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone, so every test also checks time zone independence."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Tests run many tiny jobs, so favor fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(spark, tmp_path):
    """Create an empty lake in a temporary directory."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def archive(tmp_path_factory):
    """Write an archive containing the smallest shared dataset plus edge-case rows."""
    return write_edge_case_archive(
        tmp_path_factory.mktemp("archive"), seed=1, base=get_dataset_path("sf0.001")
    )
