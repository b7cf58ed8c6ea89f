"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 datasets (``TEST_DATA_DIR``)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 datasets")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("tipscope-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tipscope-test-ckpt-"))
    session.conf.set("spark.tipscope.output.dir", tempfile.mkdtemp(prefix="tipscope-test-out-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> Path:
    """A fresh folder for files a test writes."""
    return tmp_path


@pytest.fixture(scope="session")
def tiny_dir(spark, tmp_path_factory) -> Path:
    """The hand-computed dataset of :mod:`tiny_data`, written once per session."""
    from tiny_data import write_tiny_dataset

    return write_tiny_dataset(spark, tmp_path_factory.mktemp("tiny"))
