"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.operators.cleaning import clean_deliveries, clean_order_items, distinct_deliveries
from ladle.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named source tables from ``data_dir`` in their declared schemas."""
    return [read_table(spark, data_dir, n) for n in names]


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_orders after ``clean_order_items``."""
    return clean_order_items(read_table(spark, data_dir, "customer_orders"))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """runner_orders after ``clean_deliveries``."""
    return clean_deliveries(read_table(spark, data_dir, "runner_orders"))


def unique_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw runner_orders row once, cleaned."""
    return distinct_deliveries(read_table(spark, data_dir, "runner_orders"))
