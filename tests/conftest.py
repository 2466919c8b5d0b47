"""Shared fixtures: a session-scoped SparkSession, input snapshots and a per-test warehouse."""

import os
from pathlib import Path

import pytest

from insiderlens.schemas import INPUT_SCHEMAS
from insiderlens.session import build_session
from insiderlens.settings import Paths
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.warehouse import Warehouse
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.snapshot import Snapshot, to_arrow_table, write_snapshot


def pytest_addoption(parser):
    parser.addoption(
        "--sample", help="compare every query on this snapshot under TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def sample(data_root, pytestconfig):
    return Snapshot(data_root / (pytestconfig.getoption("sample") or "sf0.001"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with an input table's schema from dict rows."""
    return lambda name, rows: spark.createDataFrame(
        to_arrow_table(name, rows), INPUT_SCHEMAS[name]
    )


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a factory that writes and opens the given input tables, leaving the rest empty."""
    return lambda **tables: InputTables(
        spark, write_snapshot(tmp_path / "inputs", **tables).folder
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, Paths(warehouse=str(tmp_path / "warehouse")))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configs, restoring them after the test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
