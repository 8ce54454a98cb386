"""Spark session and dataset fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from mercastat.session import build_session
from tests.datasets import EMPTY, DIRTY, UNIFORM, Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Keep small inputs in multiple partitions so the code that merges partial results is exercised.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # This zone has midnight DST transitions in the data's date range; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("mercastat tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def wide_spark(spark):
    """A session with automatic broadcast joins disabled and enough shuffle partitions to expose data skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample():
    """The unmodified sample dataset."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile(sample, tmp_path_factory):
    """The sample dataset with skewed keys, many ties, extra nulls, negative amounts and orphaned foreign keys."""
    return sample.derive(tmp_path_factory.mktemp("hostile"), DIRTY)


@pytest.fixture(scope="session")
def empty(sample, tmp_path_factory):
    """A dataset of empty tables."""
    return sample.derive(tmp_path_factory.mktemp("empty"), EMPTY)


@pytest.fixture(scope="session")
def uniform(sample, tmp_path_factory):
    """A small dataset with zero-variance measures and single-class labels."""
    return sample.derive(tmp_path_factory.mktemp("uniform"), UNIFORM)
