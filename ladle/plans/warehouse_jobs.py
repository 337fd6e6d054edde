"""The warehouse of both domains: raw, cleaned and staged tables under fixed names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.operators import cleaning, loyalty
from ladle.session import run_folder
from ladle.sources.releases import publish_release
from ladle.sources.schemas import DELIVERY_TABLES, LOYALTY_TABLES
from ladle.sources.tables import read_table


def warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every table of the warehouse by its full name, from the source tables in ``data_dir``."""
    raw = {name: read_table(spark, data_dir, name)
           for name in (*LOYALTY_TABLES, "programme_contacts", *DELIVERY_TABLES)}
    sales = loyalty.member_item_counts(raw["purchases"], raw["menu"], raw["members"])
    runs = raw["runner_orders"]
    return {
        **{f"loyalty.{name}": raw[name] for name in (*LOYALTY_TABLES, "programme_contacts")},
        "loyalty.membership_validation": loyalty.member_sales(sales),
        "loyalty.membership_first_week_validation": loyalty.first_week_sales(sales),
        **{f"delivery.{name}": raw[name] for name in DELIVERY_TABLES},
        "delivery.updated_customer_orders": cleaning.clean_order_items(raw["customer_orders"]),
        "delivery.updated_runner_orders": cleaning.clean_deliveries(runs),
        "delivery.runner_orders_quarantine": cleaning.delivery_quarantine(runs),
    }


def build_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the fifteen tables together and list their columns, types and row counts.

    A rerun replaces all of them at once; one that is stopped leaves the earlier tables. In a session whose
    catalog is new, ``open_release(spark, out_dir)`` makes the names known again.
    """
    names = publish_release(spark, warehouse_tables(spark, data_dir), out_dir or run_folder(spark, "warehouse"))
    counts = reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), "row_count")
        for name in names])
    columns = spark.createDataFrame(
        [(name, *name.split("."), column, kind) for name in names for column, kind in spark.table(name).dtypes],
        "name string, namespace string, table_name string, column_name string, data_type string")
    return columns.join(counts, "name").select("namespace", "table_name", "column_name", "data_type", "row_count")
