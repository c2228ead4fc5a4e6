"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from bitsieve.plans.materialize import BANK_BYTES_CONF
from bitsieve.session import session_builder
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("bitsieve-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    # A large, fractional UTC offset (+05:30) exposes any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Copy the smallest sample tables, emptying some buckets and adding edge-case rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def small_banks(spark):
    """Lower the broadcast threshold so that even small filters use the shuffle path."""
    spark.conf.set(BANK_BYTES_CONF, 4096)
    yield
    spark.conf.unset(BANK_BYTES_CONF)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request):
    """Run a test once with broadcast filters and once with shuffled ones."""
    if request.param == "shuffled":
        request.getfixturevalue("small_banks")
