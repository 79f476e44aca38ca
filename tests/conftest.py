"""Shared fixtures: one local Spark session and DuckDB views over the input tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("places", "photos", "measurements", "experiments", "cluster_models", "start_centres")


def data_folder(scale: str) -> str:
    """Folder of one scale of the input tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="geocyte-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("geocyte-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", state)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def duck(folder):
    con = _duck(folder)
    yield con
    con.close()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_folder(request):
    """The sf0.01 tables, and a small copy with nulls, repeated rows and repeated keys."""
    return data_folder(request.param)


@pytest.fixture(scope="session")
def any_duck(any_folder):
    con = _duck(any_folder)
    yield con
    con.close()
