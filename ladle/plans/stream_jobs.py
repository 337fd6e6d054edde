"""Streaming jobs: each streams one source table from ``data_dir`` to the end
of its input (an available-now trigger) and returns its output read back.

Run again on the same output folder, a job resumes from its checkpoint and
reads only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.operators.bursts import order_bursts
from ladle.plans.common import tables
from ladle.session import run_folder
from ladle.sources.schemas import CLEAN_DELIVERIES, RUNNER_ORDERS, SCHEMAS
from ladle.sources.tables import read_table
from ladle.streaming import jobs
from ladle.streaming.io import read_stream


#: Files that one micro-batch reads, at most, so that a long backlog is worked off in parts.
FILES_PER_BATCH = 1000


def source_stream(spark: SparkSession, data_dir: str, name: str,
                  max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream table ``name`` (``<name>.parquet``, one file or a folder of files) from ``data_dir``."""
    # The one-character class makes the path a glob, which the file stream
    # source accepts whether the table is a single file or a folder.
    path = f"{data_dir.rstrip('/')}/{name}.parque[t]"
    return read_stream(spark, path, SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)


def stream_clean_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean runner_orders as it streams in; append cleaned rows and a quarantine of unparseable ones."""
    out_dir = out_dir or run_folder(spark, "stream_clean_deliveries")
    clean, _ = jobs.run_clean_deliveries(source_stream(spark, data_dir, "runner_orders"), out_dir)
    return spark.read.schema(CLEAN_DELIVERIES).parquet(clean)


def stream_dedupe_delivery_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pass each distinct runner_orders row once, however late a repeat arrives."""
    out_dir = out_dir or run_folder(spark, "stream_dedupe_delivery_feed")
    path = jobs.run_distinct_rows(source_stream(spark, data_dir, "runner_orders"), out_dir)
    return spark.read.schema(RUNNER_ORDERS).parquet(path)


def stream_volume_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running pizzas per hour of day as orders stream in."""
    out_dir = out_dir or run_folder(spark, "stream_volume_by_hour")
    items = source_stream(spark, data_dir, "customer_orders")
    return jobs.run_keyed(jobs.hourly_volume(items), out_dir, ["hour_of_day"])


def stream_customer_spend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running spend per customer as purchases stream in."""
    out_dir = out_dir or run_folder(spark, "stream_customer_spend")
    (menu,) = tables(spark, data_dir, "menu")
    purchases = source_stream(spark, data_dir, "purchases")
    return jobs.run_keyed(jobs.customer_spend(purchases, menu), out_dir, ["customer_id"])


def stream_member_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running loyalty points of members as purchases stream in."""
    out_dir = out_dir or run_folder(spark, "stream_member_points")
    menu, members = tables(spark, data_dir, "menu", "members")
    purchases = source_stream(spark, data_dir, "purchases")
    points = jobs.run_keyed(jobs.purchase_points(purchases, menu), out_dir, ["customer_id"])
    return jobs.member_points(points, members)


def stream_delivery_success_rate(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Running picked-up and assigned rows and success percent per runner."""
    out_dir = out_dir or run_folder(spark, "stream_delivery_success_rate")
    counts = jobs.run_keyed(jobs.delivery_counts(source_stream(spark, data_dir, "runner_orders")),
                            out_dir, ["runner_id"])
    return jobs.delivery_success_rate(counts)


def stream_hourly_order_windows(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Pizzas and orders per clock hour, closing windows two hours behind the latest order."""
    out_dir = out_dir or run_folder(spark, "stream_hourly_order_windows")
    items = source_stream(spark, data_dir, "customer_orders")
    return jobs.run_hourly_windows(items, read_table(spark, data_dir, "customer_orders"), out_dir)


def stream_order_pickups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each order's wait for its pickup, matched as both feeds stream in."""
    out_dir = out_dir or run_folder(spark, "stream_order_pickups")
    feeds = [source_stream(spark, data_dir, name) for name in ("customer_orders", "runner_orders")]
    path = jobs.run_order_pickups(*feeds, out_dir)
    return spark.read.schema(jobs.order_pickups(*feeds).schema).parquet(path)


def stream_order_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers' orders that followed one another within the hour, kept current as orders stream in."""
    out_dir = out_dir or run_folder(spark, "stream_order_bursts")
    return order_bursts(jobs.run_orders_by_hour(source_stream(spark, data_dir, "customer_orders"), out_dir))
