"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale-factor folders comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from ladle.session import build_session

SOURCE_TABLES = ("purchases", "menu", "members", "programme_contacts", "takeaway_items", "customer_orders", "runner_orders", "runners",
                 "pizza_names", "pizza_recipes", "pizza_toppings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[8]", "ladle-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="ladle-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ladle-tests-"))
    yield session
    session.stop()


def duck_views(folder: str, names: tuple[str, ...] = SOURCE_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
