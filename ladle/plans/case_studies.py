"""The two end-to-end reports: load the tables, prepare them, answer every
question and publish each answer as its own table.

Each returns one row per answer: its question number, name, published path
and row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ladle.operators import cleaning, delivery, loyalty, orders, quality
from ladle.plans.quality_jobs import publish_sources
from ladle.session import run_folder
from ladle.sources.publish import publish_table, stage
from ladle.sources.releases import open_release, run_concurrently
from ladle.sources.schemas import DELIVERY_TABLES, LOYALTY_TABLES

SUMMARY = "question int, answer string, path string, rows bigint"


def _publish_answers(spark: SparkSession, root: str,
                     answers: list[tuple[int, str, Callable[[], DataFrame]]]) -> DataFrame:
    """Publish every answer; independent answers run as concurrent Spark jobs."""
    def publish(answer: tuple[int, str, Callable[[], DataFrame]]) -> tuple[int, str, str, int]:
        number, name, build = answer
        path = f"{root}/answers/{name}"
        return number, name, path, publish_table(build(), path).count()
    return spark.createDataFrame(run_concurrently(publish, answers), SUMMARY)


def loyalty_case_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases, menu and members, stage member sales once and answer
    the ten loyalty questions (the tenth as staged first-week sales and the
    points earned from them)."""
    root = run_folder(spark, "loyalty_case_study")
    publish_sources(spark, data_dir, f"{root}/tables", LOYALTY_TABLES)
    published = open_release(spark, f"{root}/tables")
    purchases, menu, members = (published[name] for name in LOYALTY_TABLES)
    staged = stage(loyalty.member_item_counts(purchases, menu, members), "member_item_counts")
    week = stage(loyalty.first_week_sales(staged), "first_week_sales")
    return _publish_answers(spark, root, [
        (1, "customer_spend", lambda: loyalty.customer_spend(purchases, menu)),
        (2, "visit_days", lambda: loyalty.visit_days(purchases)),
        (3, "first_purchase", lambda: loyalty.first_purchase(purchases, menu)),
        (4, "top_product", lambda: loyalty.top_product(purchases, menu)),
        (5, "favourite_products", lambda: loyalty.favourite_products(purchases, menu)),
        (6, "first_after_join", lambda: loyalty.first_after_join(staged)),
        (7, "last_before_join", lambda: loyalty.last_before_join(staged)),
        (8, "spend_before_join", lambda: loyalty.spend_before_join(staged)),
        (9, "loyalty_points", lambda: loyalty.loyalty_points(staged)),
        (10, "first_week_sales", lambda: week),
        (10, "first_week_points", lambda: loyalty.first_week_points(week)),
    ])


def delivery_case_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six delivery tables, profile and clean the two feeds, and
    answer the ten order questions and seven delivery questions."""
    root = run_folder(spark, "delivery_case_study")
    publish_sources(spark, data_dir, f"{root}/tables", DELIVERY_TABLES)
    published = open_release(spark, f"{root}/tables")
    customer_orders, runner_orders, runners, pizza_names = (
        published[name] for name in ("customer_orders", "runner_orders", "runners", "pizza_names"))
    # The cleaned feeds are bucketed alike by order_id: the order-level
    # aggregations and item-delivery joins below then shuffle neither table.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix = "delivery_report_" + root.rstrip("/").rsplit("/", 1)[-1]
    items, runs = run_concurrently(lambda job: publish_table(
        job[0], f"{root}/clean/{job[1]}", table=f"{prefix}_{job[1]}", bucket_by=("order_id", buckets)), [
        (cleaning.clean_order_items(customer_orders), "customer_orders"),
        (cleaning.clean_deliveries(runner_orders), "runner_orders")])
    audit = quality.union_all([
        quality.column_profile(customer_orders, "customer_orders", "raw"),
        quality.column_profile(runner_orders, "runner_orders", "raw"),
        quality.column_profile(items, "customer_orders", "clean"),
        quality.column_profile(runs, "runner_orders", "clean")])
    answers = _publish_answers(spark, root, [
        (0, "audit_columns", lambda: audit),
        (1, "items_ordered", lambda: orders.items_ordered(items)),
        (2, "unique_orders", lambda: orders.unique_orders(items)),
        (3, "deliveries_per_runner", lambda: orders.deliveries_per_runner(runs)),
        (4, "delivered_by_product", lambda: orders.delivered_by_product(items, pizza_names, runner_orders)),
        (5, "product_mix", lambda: orders.product_mix(items)),
        (6, "largest_delivered_order", lambda: orders.largest_delivered_order(items, runs)),
        (7, "changes_per_customer", lambda: orders.changes_per_customer(items, runs)),
        (8, "items_with_both_changes", lambda: orders.items_with_both_changes(items, runs)),
        (9, "volume_by_hour", lambda: orders.volume_by_hour(items)),
        (10, "volume_by_weekday", lambda: orders.volume_by_weekday(items)),
        (11, "weekly_signups", lambda: delivery.weekly_signups(runners)),
        (12, "pickup_minutes", lambda: delivery.pickup_minutes(items, runs)),
        (13, "prep_time_by_size", lambda: delivery.prep_time_by_size(items, runs)),
        (14, "runner_distance", lambda: delivery.runner_distance(runs)),
        (15, "duration_spread", lambda: delivery.duration_spread(runs)),
        (16, "delivery_speed", lambda: delivery.delivery_speed(items, runs)),
        (17, "delivery_success_rate", lambda: delivery.delivery_success_rate(runs)),
    ])
    for name in ("customer_orders", "runner_orders"):  # the files stay, the names go
        spark.sql(f"DROP TABLE {prefix}_{name}")
    return answers
