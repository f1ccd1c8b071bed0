"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tests.odd_tables import build_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-XX:+UseParallelGC -Dderby.system.home={tmp_dir}",
        )
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "3")
        # A time zone with DST exposes jobs that shift timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "America/Chicago")
        # AQE would coalesce these small datasets into one partition and mask bugs.
        .config("spark.sql.adaptive.enabled", "false")
        # On a few hundred rows, codegen and plan descriptions cost more than execution.
        .config("spark.sql.codegen.wholeStage", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the small edge-case tables from `odd_tables` and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **build_tables())


@pytest.fixture(scope="session")
def typical_dir():
    """Return the directory of a representative dataset that is large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
