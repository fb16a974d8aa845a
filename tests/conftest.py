"""Fixtures for the shared Spark session, sample tables and per-test data directories."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest

from emberwind.session import build_local_session
from emberwind.sources.inputs import Inputs
from emberwind.storage.scratch import scratch_scope
from emberwind.storage.warehouse import Warehouse
from tests.builders import to_dataframe, write_inputs

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(
        settings={"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope():
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables, sf0.01",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory taking a schema and rows (tuples or dicts of non-null values)."""
    return lambda schema, rows: to_dataframe(spark, schema, rows)


@pytest.fixture
def inputs_of(spark, tmp_path):
    """Return a factory that builds new `Inputs` from rows by table name; other tables are empty."""
    input_dirs = (tmp_path / f"inputs{index}" for index in count())
    return lambda **tables: Inputs(spark, write_inputs(next(input_dirs), tables))


@pytest.fixture
def ask(spark, inputs_of):
    """Return a function that runs a query on new inputs built from rows by table name."""
    return lambda query, **tables: query(spark, inputs_of(**tables).folder)


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark options, and restore the original values on teardown."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
