"""Loyalty jobs over purchases, menu and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.operators import (activity, approx, baskets, forecasts, graph, incremental, loyalty as ops,
                             programme)
from ladle.plans.common import tables
from ladle.session import run_folder
from ladle.sources.publish import stage


def _loyalty(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return tables(spark, data_dir, "purchases", "menu", "members")


def _member_counts(spark: SparkSession, data_dir: str, members_only: bool = True) -> DataFrame:
    purchases, menu, members = _loyalty(spark, data_dir)
    return ops.member_item_counts(purchases, menu, members, members_only=members_only)


def member_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced purchases of enrolled customers, flagged 'X' from the join date.

    The compact member table is staged as a snapshot that later member
    questions can share.
    """
    staged = stage(_member_counts(spark, data_dir), "member_item_counts")
    return ops.member_sales(staged)


def member_sales_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced purchases of every customer with the membership flag, non-members included."""
    return ops.member_sales(_member_counts(spark, data_dir, members_only=False))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total price of every priced item per customer."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    return ops.customer_spend(purchases, menu)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase days per customer."""
    (purchases,) = tables(spark, data_dir, "purchases")
    return ops.visit_days(purchases)


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first item: earliest date, then lowest product id."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    return ops.first_purchase(purchases, menu)


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most bought product name and its count."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    return ops.top_product(purchases, menu)


def favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most bought product names, ties kept."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    return ops.favourite_products(purchases, menu)


def first_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item bought on each member's first purchase date on or after joining."""
    return ops.first_after_join(_member_counts(spark, data_dir))


def last_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item bought on each member's last purchase date before joining."""
    return ops.last_before_join(_member_counts(spark, data_dir))


def spend_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and items per member before joining."""
    return ops.spend_before_join(_member_counts(spark, data_dir))


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' points: 10 per unit spent, doubled for sushi, purchases before joining included."""
    return ops.loyalty_points(_member_counts(spark, data_dir))


def loyalty_points_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for every purchasing customer, members or not."""
    return ops.loyalty_points(_member_counts(spark, data_dir, members_only=False))


def first_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member items before February 2021 by day and product, staged as a
    snapshot for ``first_week_points``."""
    return stage(ops.first_week_sales(_member_counts(spark, data_dir)), "first_week_sales")


def first_week_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' points to the end of January 2021 with double points in the first week."""
    return ops.first_week_points(ops.first_week_sales(_member_counts(spark, data_dir)))


def customer_loyalty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per purchasing customer: spend, visits, favourite, membership, points."""
    return ops.customer_loyalty_profile(*_loyalty(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest spend, ranked."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    return ops.top_spenders(purchases, menu)


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous visit for every customer visit day."""
    (purchases,) = tables(spark, data_dir, "purchases")
    return ops.visit_gaps(purchases)


def monthly_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and spend per customer and calendar month."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    return ops.monthly_customer_spend(purchases, menu)


def cumulative_member_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each member's points at the end of every month they bought."""
    return ops.cumulative_member_points(_member_counts(spark, data_dir))


def member_spend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend per visit day before and after joining, per member."""
    return ops.member_spend_uplift(*_loyalty(spark, data_dir))


def join_month_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active members and spend per join-month cohort and months since joining."""
    return ops.join_month_cohort_activity(*_loyalty(spark, data_dir))


def upsert_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all enrolment messages into the member table in ``out_dir`` (a new one by default)."""
    (members,) = tables(spark, data_dir, "members")
    return incremental.merge_members(members, out_dir or run_folder(spark, "members"))


def append_purchases_incremental(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Load new and changed days into the day table in ``out_dir`` (a new one by default)."""
    (purchases,) = tables(spark, data_dir, "purchases")
    out_dir = out_dir or run_folder(spark, "purchases_by_day")
    incremental.append_by_day(purchases, out_dir)
    return incremental.read_day_table(spark, out_dir)


def co_purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of products bought together by a customer on one day."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    return graph.co_purchase_components(purchases, menu)


def approx_distinct_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per purchase day."""
    (purchases,) = tables(spark, data_dir, "purchases")
    return approx.approx_distinct_customers_per_day(purchases)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most bought product names with their counts."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    return approx.approx_top_products(purchases, menu)


def product_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, revenue and distinct buyers per product and month."""
    purchases, menu = tables(spark, data_dir, "purchases", "menu")
    return ops.product_revenue_by_month(purchases, menu)


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and retained customers per month, with the retention rate."""
    (purchases,) = tables(spark, data_dir, "purchases")
    return ops.monthly_retention(purchases)


def spend_per_visit_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit days, items and spend per visit for non-members and for members before and after joining."""
    return ops.spend_per_visit_by_status(*_loyalty(spark, data_dir))


def product_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which menu products sell together: support, confidence and lift of every pair."""
    return graph.product_pair_rules(*tables(spark, data_dir, "purchases", "menu"))


def recover_member_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose mistyped customer code hides a member, and what that member is owed."""
    return ops.recover_member_purchases(*_loyalty(spark, data_dir))


def last_contact_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the customer's last programme contact before that day."""
    return programme.last_contact_before_purchase(*tables(spark, data_dir, "purchases", "programme_contacts"))


def time_to_join_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of customers not yet members by days since their first purchase."""
    return programme.time_to_join_curve(*tables(spark, data_dir, "purchases", "members"))


def rolling_active_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct customers of the last week, month and year for every day.

    The day summaries stay in ``out_dir`` and answer any other range (``activity.active_customers``).
    """
    (purchases,) = tables(spark, data_dir, "purchases")
    path = (out_dir or run_folder(spark, "active_customers")) + "/day_summaries"
    activity.summarise_days(purchases, path)
    return activity.rolling_active_customers(activity.day_summaries(spark, path))


def takeaway_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more menu products that are often on one takeaway receipt."""
    return baskets.frequent_product_sets(*tables(spark, data_dir, "takeaway_items", "menu"))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's spend in the quarters from October 2022 and January 2023, from purchases before them."""
    return forecasts.forecast_customer_spend(*tables(spark, data_dir, "purchases", "menu"),
                                             ["2022-10-01", "2023-01-01"])
