"""Shared pytest fixtures for the Spark session, lakes and raw tables."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cupel import Lake
from cupel.session import create_session
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import data_folder

# The suite runs thousands of tiny jobs, where compilation and plan formatting dominate run time.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    ),
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.ui.explainMode": "simple",
}
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}
"""Spark's default codegen settings, for tests that should match production."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session in ANSI mode that retries failed tasks once."""
    session = create_session(
        "cupel tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.getbasetemp() / "warehouse"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ansi.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.ui.showConsoleProgress": "false",
            **_FAST_STARTUP_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def folders(odd_tables, empty_tables) -> Callable[[str], Path]:
    """Return a function mapping ``odd``, ``empty`` or a sample like ``sf0.01`` to its directory."""
    return lambda name: {"odd": odd_tables, "empty": empty_tables}.get(
        name
    ) or data_folder(name)
