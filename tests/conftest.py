"""Shared fixtures: one local Spark session and DuckDB connections over the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.compare import duckdb_over


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("parcelwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duckdb_over(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd):
    con = duckdb_over(odd)
    yield con
    con.close()
