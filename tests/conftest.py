import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ringvault.session import SETTINGS
from ringvault.sources.staging import Staging
from ringvault.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.samples import write_staging


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = SETTINGS | {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "2",
        # This zone had DST gaps at midnight, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_staging(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_staging(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def stage(spark, tmp_path_factory):
    """Return a factory that stages the given tables in a new directory, leaving the rest empty."""

    def make_staging(**tables):
        return Staging(
            spark, write_staging(tmp_path_factory.mktemp("staging"), **tables)
        )

    return make_staging


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
