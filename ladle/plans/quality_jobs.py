"""Loading, auditing, cleaning and checking the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.operators import cleaning, quality
from ladle.plans.common import items, tables
from ladle.session import run_folder
from ladle.sources.publish import publish_table
from ladle.sources.releases import publish_release, run_concurrently
from ladle.sources.schemas import DELIVERY_TABLES, LOYALTY_TABLES
from ladle.sources.tables import read_table

LOAD_SUMMARY = "table_name string, rows_read bigint, rows_written bigint"


def publish_sources(spark: SparkSession, source_dir: str, target_dir: str,
                    names: tuple[str, ...], namespace: str | None = None) -> DataFrame:
    """Read each named table with its declared schema and publish them together in ``target_dir``.

    Every table is checked against its declared schema before anything is
    written, so a missing or mistyped column fails the job with nothing written. A rerun replaces the
    tables when all new ones are complete (``open_release`` reads them). With a ``namespace``, later
    queries find them as ``namespace.name``. Returns rows read and rows written (the published table read back)
    per table.
    """
    typed = {name: read_table(spark, source_dir, name) for name in names}
    prefix = f"{namespace}." if namespace else ""
    published = publish_release(spark, {prefix + name: df for name, df in typed.items()}, target_dir)
    return spark.createDataFrame(run_concurrently(
        lambda name: (name, typed[name].count(), published[prefix + name].count()), list(names)), LOAD_SUMMARY)


def load_loyalty_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        namespace: str | None = None) -> DataFrame:
    """Publish purchases, menu and members in their declared schemas; rows read and written.

    A rerun with the same ``out_dir`` replaces the tables there.
    """
    return publish_sources(spark, data_dir, out_dir or run_folder(spark, "loyalty_tables"),
                           LOYALTY_TABLES, namespace)


def load_delivery_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         namespace: str | None = None) -> DataFrame:
    """Publish the six delivery tables in their declared schemas; rows read and written.

    A rerun with the same ``out_dir`` replaces the tables there.
    """
    return publish_sources(spark, data_dir, out_dir or run_folder(spark, "delivery_tables"),
                           DELIVERY_TABLES, namespace)


def audit_delivery_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of customer_orders and runner_orders, raw and cleaned."""
    customer_orders, runner_orders = tables(spark, data_dir, "customer_orders", "runner_orders")
    return quality.union_all([
        quality.column_profile(customer_orders, "customer_orders", "raw"),
        quality.column_profile(runner_orders, "runner_orders", "raw"),
        quality.column_profile(cleaning.clean_order_items(customer_orders), "customer_orders", "clean"),
        quality.column_profile(cleaning.clean_deliveries(runner_orders), "runner_orders", "clean"),
    ])


def audit_loyalty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of purchases, menu and members as read."""
    return quality.union_all([
        quality.column_profile(df, name, with_text_checks=True)
        for name, df in zip(LOYALTY_TABLES, tables(spark, data_dir, *LOYALTY_TABLES))])


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned item table and return it read back."""
    return publish_table(items(spark, data_dir), run_folder(spark, "clean_items") + "/customer_orders")


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned deliveries and the quarantine of unparseable raw rows;
    return the cleaned table read back."""
    (runner_orders,) = tables(spark, data_dir, "runner_orders")
    root = run_folder(spark, "clean_deliveries")
    publish_table(cleaning.delivery_quarantine(runner_orders), f"{root}/quarantine")
    return publish_table(cleaning.clean_deliveries(runner_orders), f"{root}/runner_orders")


def dedupe_delivery_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish distinct runner_orders rows and the orders whose rows disagree."""
    (runner_orders,) = tables(spark, data_dir, "runner_orders")
    root = run_folder(spark, "dedupe_deliveries")
    distinct = publish_table(quality.dedupe_rows(runner_orders), f"{root}/runner_orders")
    publish_table(quality.conflicting_keys(distinct, "order_id"), f"{root}/conflicts")
    return distinct


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, repeats and conflicting keys per table."""
    names = ("purchases", "members", "customer_orders", "runner_orders", "runners", "menu")
    return quality.union_all([quality.duplicate_summary(df, name)
                              for name, df in zip(names, tables(spark, data_dir, *names))])


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the offending keys of every check and return violations per check."""
    names = ("purchases", "menu", "members", "customer_orders", "runner_orders", "runners",
             "pizza_names", "pizza_recipes")
    orphans = quality.orphan_keys(*tables(spark, data_dir, *names))
    published = publish_table(orphans, run_folder(spark, "integrity") + "/orphan_keys",
                              partition_by=["check_name"])
    return quality.integrity_counts(published)


