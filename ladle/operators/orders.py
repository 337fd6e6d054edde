"""Order metrics over pizza items (customer_orders) and deliveries.

``items`` has one row per pizza; ``deliveries`` is runner_orders after
``clean_deliveries`` (one row per hand-over, re-sent rows included).

Joins of items to deliveries are taken at order level: each side is first
reduced to one row per order with counts (partial aggregation, no skew since
an order holds at most a dozen items), then joined on order_id and the
counts multiplied. That gives exactly the multiplicities of the row-level
join — a re-sent delivery row or repeated item counts again — with far less
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ladle.functions.predicates import NAMED_CANCELLATIONS, cancelled_by_name, delivered_by_name
from ladle.functions.temporal import weekday_name

# Pizza ids counted by the product mix, with their column names.
PRODUCTS = {1: "meat_lovers", 2: "vegetarian"}


def delivered_rows_per_order(deliveries: DataFrame,
                             reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> DataFrame:
    """(order_id, n_runs): delivery rows not cancelled by a named reason."""
    return (deliveries.filter(delivered_by_name(F.col("cancellation"), reasons))
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("n_runs")))


def items_ordered(items: DataFrame) -> DataFrame:
    """All pizza rows, cancelled and repeated ones included."""
    return items.agg(F.count(F.lit(1)).alias("pizza_count"))


def unique_orders(items: DataFrame) -> DataFrame:
    """Exact number of distinct order ids."""
    return items.agg(F.count_distinct("order_id").alias("order_count"))


def deliveries_per_runner(deliveries: DataFrame,
                          reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> DataFrame:
    """Delivery rows per runner that were not cancelled by a named reason."""
    return (deliveries.filter(delivered_by_name(F.col("cancellation"), reasons))
            .groupBy("runner_id").agg(F.count("order_id").alias("successful_orders")))


def delivered_by_product(items: DataFrame, pizza_names: DataFrame, deliveries: DataFrame,
                         reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> DataFrame:
    """Delivered pizzas per pizza name (ids sharing a name are summed).

    ``deliveries`` may be raw or cleaned runner_orders: the missing-value
    spellings are not named reasons either way.
    """
    per_order = (items.groupBy("order_id", "pizza_id")
                 .agg(F.count(F.lit(1)).alias("n_items")))
    return (per_order.join(pizza_names.select("pizza_id", "pizza_name"), "pizza_id")
            .join(delivered_rows_per_order(deliveries, reasons), "order_id")
            .groupBy("pizza_name")
            .agg(F.sum(F.col("n_items") * F.col("n_runs")).cast("long").alias("pizza_type_count")))


def product_mix(items: DataFrame, products: dict[int, str] | None = None) -> DataFrame:
    """Pizzas of each listed id per customer, 0 when none; one column per product."""
    products = PRODUCTS if products is None else products
    return items.groupBy("customer_id").agg(*[
        F.count_if(F.col("pizza_id") == F.lit(pid)).alias(name) for pid, name in products.items()])


def largest_delivered_order(items: DataFrame, deliveries: DataFrame,
                            reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> DataFrame:
    """Largest count of joined item-delivery rows of one delivered order."""
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    return (per_order.join(delivered_rows_per_order(deliveries, reasons), "order_id")
            .agg(F.max(F.col("n_items") * F.col("n_runs")).cast("long").alias("max_count")))


def _change_flags(blank_is_change: bool) -> tuple[Column, Column, Column]:
    """(changed, unchanged, both) for cleaned items.

    ``blank_is_change=True`` (the published definition) tests for NULL after
    cleaning had replaced every NULL, so every item reads as changed.
    ``False`` treats '' as "no change".
    """
    exc, ext = F.col("exclusions"), F.col("extras")
    if blank_is_change:
        return (exc.isNotNull() | ext.isNotNull(), exc.isNull() | ext.isNull(),
                exc.isNotNull() & ext.isNotNull())
    changed = (exc != F.lit("")) | (ext != F.lit(""))
    return changed, ~changed, (exc != F.lit("")) & (ext != F.lit(""))


def changes_per_customer(items: DataFrame, deliveries: DataFrame, blank_is_change: bool = True,
                         reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> DataFrame:
    """Delivered pizzas per customer with and without a topping change."""
    changed, unchanged, _ = _change_flags(blank_is_change)
    per_order = items.groupBy("order_id", "customer_id").agg(
        F.count_if(changed).alias("n_changed"), F.count_if(unchanged).alias("n_unchanged"))
    return (per_order.join(delivered_rows_per_order(deliveries, reasons), "order_id")
            .groupBy("customer_id")
            .agg(F.sum(F.col("n_changed") * F.col("n_runs")).cast("long").alias("changes"),
                 F.sum(F.col("n_unchanged") * F.col("n_runs")).cast("long").alias("no_change")))


def items_with_both_changes(items: DataFrame, deliveries: DataFrame, blank_is_change: bool = True,
                            reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra; NULL when nothing
    was delivered (a sum over no rows)."""
    _, _, both = _change_flags(blank_is_change)
    per_order = items.groupBy("order_id").agg(F.count_if(both).alias("n_both"))
    return (per_order.join(delivered_rows_per_order(deliveries, reasons), "order_id")
            .agg(F.sum(F.col("n_both") * F.col("n_runs")).cast("long").alias("pizza_count")))


def volume_by_hour(items: DataFrame) -> DataFrame:
    """Pizzas per hour of day (wall-clock); hours without pizzas are absent."""
    return (items.filter(F.col("order_time").isNotNull())
            .groupBy(F.hour("order_time").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("pizza_count")))


def volume_by_weekday(items: DataFrame, padded: bool = True) -> DataFrame:
    """Pizzas per weekday name; undated pizzas form a NULL group."""
    return (items.groupBy(weekday_name(F.col("order_time"), padded).alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("pizza_count")))


def weekday_hour_volume(items: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per weekday and hour."""
    return (items.filter(F.col("order_time").isNotNull())
            .groupBy(weekday_name(F.col("order_time")).alias("day_of_week"),
                     F.hour("order_time").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("pizza_count"),
                 F.count_distinct("order_id").alias("orders")))


def order_size_distribution(items: DataFrame) -> DataFrame:
    """Orders per number of pizza rows in the order."""
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("pizzas_per_order"))
    return sizes.groupBy("pizzas_per_order").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("pizzas_per_order").alias("pizzas"))


def customer_order_frequency(items: DataFrame) -> DataFrame:
    """Orders, pizzas and first and last order time per delivery customer."""
    return items.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("pizzas"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"))


def daily_order_funnel(items: DataFrame, deliveries: DataFrame,
                       reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> DataFrame:
    """Per order day: placed, assigned to a runner, picked up and cancelled by name.

    An order's day is that of its earliest order time; each order counts at
    most once per column.
    """
    orders = (items.groupBy("order_id").agg(F.min("order_time").alias("first_time"))
              .filter(F.col("first_time").isNotNull()))
    runs = deliveries.groupBy("order_id").agg(
        F.max(F.col("pickup_time").isNotNull()).alias("picked"),
        F.max(cancelled_by_name(F.col("cancellation"), reasons)).alias("cancelled"))
    joined = orders.join(runs, "order_id", "left")
    return joined.groupBy(F.to_date("first_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("placed"),
        F.count("picked").alias("assigned"),
        F.count_if(F.col("picked")).alias("picked_up"),
        F.count_if(F.col("cancelled")).alias("cancelled"))


# Final order statuses, in the order they are tested.
ORDER_STATUSES = ("picked_up", "restaurant_cancelled", "customer_cancelled", "other_cancelled",
                  "assigned_not_picked", "no_runner")


def order_status_summary(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders and pizzas per final order status.

    An order is picked up when any delivery row has a pickup time; otherwise
    it takes the first that applies of: cancelled by the restaurant, by the
    customer (exact reasons), for another reason, assigned but not picked up,
    or without any runner row.
    """
    orders = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("pizzas"))
    reason = F.col("cancellation")
    runs = deliveries.groupBy("order_id").agg(
        F.max(F.col("pickup_time").isNotNull()).alias("picked"),
        F.max(F.coalesce(reason == F.lit(NAMED_CANCELLATIONS[0]), F.lit(False))).alias("by_restaurant"),
        F.max(F.coalesce(reason == F.lit(NAMED_CANCELLATIONS[1]), F.lit(False))).alias("by_customer"),
        F.max(reason.isNotNull()).alias("other"))
    status = (F.when(F.col("picked").isNull(), F.lit("no_runner"))
              .when(F.col("picked"), F.lit("picked_up"))
              .when(F.col("by_restaurant"), F.lit("restaurant_cancelled"))
              .when(F.col("by_customer"), F.lit("customer_cancelled"))
              .when(F.col("other"), F.lit("other_cancelled"))
              .otherwise(F.lit("assigned_not_picked")))
    return (orders.join(runs, "order_id", "left").groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("pizzas").cast("long").alias("pizzas")))
