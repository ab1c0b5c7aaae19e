"""Shared fixtures: one Spark session, and clean and corrupted test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskframe.jobs.run import Workspace, run_stages
from riskframe.model.boosting import QUICK_TRAINING
from tests.hostile_data import write_corrupted_copy


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The two weeks of requests span a DST change in this zone, which must not shift timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Path to the dataset with 150 applicants."""
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the dataset with 1,500 applicants, which is large enough to train a model."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tiny_dir, tmp_path_factory) -> str:
    """The tiny dataset with nulls, NaN, infinities, edge-case strings, duplicates and a hot key."""
    corrupted_dir = tmp_path_factory.mktemp("hostile")
    write_corrupted_copy(Path(tiny_dir), corrupted_dir)
    return str(corrupted_dir)


@pytest.fixture(scope="session")
def workspace(spark, small_dir, tmp_path_factory) -> Workspace:
    """The outputs of one quick run of all stages. Tests must treat them as read-only."""
    shared_workspace = Workspace(str(tmp_path_factory.mktemp("workspace")))
    run_stages(spark, small_dir, shared_workspace, QUICK_TRAINING)
    return shared_workspace
