"""Fixtures shared by all tests."""

import contextlib
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillhouse.run import Run
from tillhouse.session import build_session
from tillhouse.settings import Settings

pytest.register_assert_rewrite("tests.support")

# Tests run thousands of tiny queries, so favor fast JIT compilation over full optimization.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Start a local Spark session in an empty directory so workers cannot import the package."""
    working_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "100000",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    with contextlib.chdir(working_dir):
        return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the sample data directory for all scale factors, or skip if it is not configured."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"]).resolve()


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return default settings with a temporary output directory for each test."""
    return Settings(out_dir=str(tmp_path / "out"))


@pytest.fixture
def run(spark, settings) -> Run:
    return settings.start_run(spark)


@pytest.fixture
def next_run(run) -> Run:
    """Return a run for the following day that uses the same output directory."""
    return Run(run.spark, run.root, datetime(2026, 1, 2))
