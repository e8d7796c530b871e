"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from unspent import Models, Settings, Warehouse
from unspent.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so run the tests in one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def models_of(spark, tmp_path_factory) -> Callable[..., Models]:
    """Return a factory that builds the models from the given input rows."""

    def build_models(
        payments=(), lessons=(), students=(), updates=(), **settings
    ) -> Models:
        input_dir = write_tables(
            tmp_path_factory.mktemp("raw"),
            raw_payments=payments,
            raw_lessons=lessons,
            raw_students=students,
            raw_student_updates=updates,
        )
        return Models.read(spark, input_dir, Settings(**settings))

    return build_models


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
