"""Publishing several tables together.

All tables of a release are written to a new folder first. Only when every one of them is complete is the release
recorded, and readers go by that record. A run that is stopped leaves the release before it as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

RELEASE_LOG = "release int, name string, path string, schema string"

A = TypeVar("A")
B = TypeVar("B")


def run_concurrently(fn: Callable[[A], B], items: list[A], workers: int = 4) -> list[B]:
    """Apply ``fn`` to independent items from a few threads, keeping their order.

    Each call submits its own Spark jobs; small jobs that leave most of the
    cluster idle then overlap instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def _current(spark: SparkSession, root: str) -> list:
    """The records of the newest complete release."""
    try:
        log = spark.read.schema(RELEASE_LOG).parquet(f"{root}/_releases")
    except AnalysisException:  # nothing was released yet
        return []
    newest = log.agg(F.max("release")).first()[0]
    return log.filter(F.col("release") == newest).collect()


def _register(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Let ``name`` (namespace.table) stand for the files at ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == schema:
            # The name never goes missing while it moves to the new files.
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def open_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest complete release at ``root``, by name.

    Names with a namespace are registered in the session's catalog too. A later session whose
    catalog does not know them yet calls this first; so does one after a run that was stopped while names moved.
    """
    tables = {}
    for record in _current(spark, root):
        schema = T.StructType.fromJson(json.loads(record["schema"]))
        if "." in record["name"]:
            _register(spark, record["name"], record["path"], schema)
        tables[record["name"]] = spark.read.schema(schema).parquet(record["path"])
    return tables


def publish_release(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Publish ``tables`` together in place of the release before; returns them read back.

    A key is a table's name, with a namespace if the catalog is to know it. Files of earlier releases are left
    as they are, since readers may still use them.
    """
    root = root.rstrip("/")
    number = max((record["release"] for record in _current(spark, root)), default=0) + 1
    folder = f"{root}/{uuid.uuid4().hex}"

    def write(item: tuple[str, DataFrame]) -> tuple[int, str, str, str]:
        name, df = item
        path = f"{folder}/{name.replace('.', '/')}"
        df.write.parquet(path)
        return number, name, path, df.schema.json()

    written = run_concurrently(write, list(tables.items()))
    spark.createDataFrame(written, RELEASE_LOG).coalesce(1).write.mode("append").parquet(f"{root}/_releases")
    return open_release(spark, root)
