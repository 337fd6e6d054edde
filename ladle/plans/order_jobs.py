"""Order-metric and topping jobs over customer_orders and runner_orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.operators import bursts, forecasts, orders as ops, toppings
from ladle.plans.common import deliveries, items, tables
from ladle.sources.publish import stage


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pizzas ordered, cancellations included."""
    return ops.items_ordered(items(spark, data_dir))


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct orders."""
    return ops.unique_orders(items(spark, data_dir))


def deliveries_per_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows per runner not cancelled by a named reason."""
    return ops.deliveries_per_runner(deliveries(spark, data_dir))


def delivered_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads runner_orders as delivered: its missing-value spellings are not named reasons."""
    runner_orders, pizza_names = tables(spark, data_dir, "runner_orders", "pizza_names")
    return ops.delivered_by_product(items(spark, data_dir), pizza_names, runner_orders)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas of id 1 and 2 per customer."""
    return ops.product_mix(items(spark, data_dir))


def largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most pizzas in one delivered order."""
    return ops.largest_delivered_order(items(spark, data_dir), deliveries(spark, data_dir))


def changes_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas per customer with and without changes, testing for NULL after cleaning."""
    return ops.changes_per_customer(items(spark, data_dir), deliveries(spark, data_dir))


def changes_per_customer_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas per customer with and without changes, '' meaning no change."""
    return ops.changes_per_customer(items(spark, data_dir), deliveries(spark, data_dir),
                                    blank_is_change=False)


def items_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas with both exclusions and extras, testing for NULL after cleaning."""
    return ops.items_with_both_changes(items(spark, data_dir), deliveries(spark, data_dir))


def items_with_both_changes_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra, '' meaning none."""
    return ops.items_with_both_changes(items(spark, data_dir), deliveries(spark, data_dir),
                                       blank_is_change=False)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered per hour of day."""
    return ops.volume_by_hour(items(spark, data_dir))


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered per weekday, names padded to nine characters."""
    return ops.volume_by_weekday(items(spark, data_dir), padded=True)


def volume_by_weekday_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered per weekday, plain names."""
    return ops.volume_by_weekday(items(spark, data_dir), padded=False)


def weekday_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas and orders per weekday and hour."""
    return ops.weekday_hour_volume(items(spark, data_dir))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per number of pizzas in the order."""
    return ops.order_size_distribution(items(spark, data_dir))


def customer_order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, pizzas and first and last order time per delivery customer."""
    return ops.customer_order_frequency(items(spark, data_dir))


def daily_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed, assigned, picked up and cancelled per order day."""
    return ops.daily_order_funnel(items(spark, data_dir), deliveries(spark, data_dir))


def extra_topping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times each topping was asked for as an extra."""
    (pizza_toppings,) = tables(spark, data_dir, "pizza_toppings")
    return toppings.extra_topping_counts(items(spark, data_dir), pizza_toppings)


def excluded_topping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times each topping was asked to be left off."""
    (pizza_toppings,) = tables(spark, data_dir, "pizza_toppings")
    return toppings.excluded_topping_counts(items(spark, data_dir), pizza_toppings)


def recipe_topping_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard toppings of each pizza, one row per pizza and topping."""
    return toppings.recipe_topping_names(
        *tables(spark, data_dir, "pizza_names", "pizza_recipes", "pizza_toppings"))


def topping_usage_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toppings that went out on picked-up pizzas: recipe minus exclusions plus extras."""
    recipes, pizza_toppings = tables(spark, data_dir, "pizza_recipes", "pizza_toppings")
    return toppings.topping_usage_delivered(items(spark, data_dir), deliveries(spark, data_dir),
                                            recipes, pizza_toppings)


def pizza_modification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pizzas per name with any exclusion or extra."""
    (pizza_names,) = tables(spark, data_dir, "pizza_names")
    return toppings.pizza_modification_rate(items(spark, data_dir), pizza_names)


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and pizzas per final order status."""
    return ops.order_status_summary(items(spark, data_dir), deliveries(spark, data_dir))


def kitchen_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas to make for every order, with their final toppings and how many of each."""
    return toppings.kitchen_tickets(items(spark, data_dir), *tables(
        spark, data_dir, "pizza_names", "pizza_recipes", "pizza_toppings"))


def order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders that followed one another within the hour."""
    return bursts.order_bursts(bursts.orders_by_hour(items(spark, data_dir)))


def topping_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses of every topping on each day of December 2022 and January 2023, from the days before each month."""
    recipes, pizza_toppings = tables(spark, data_dir, "pizza_recipes", "pizza_toppings")
    daily = stage(toppings.daily_topping_uses(items(spark, data_dir), deliveries(spark, data_dir),
                                              recipes, pizza_toppings))
    return forecasts.forecast_topping_demand(daily, pizza_toppings, ["2022-12-01", "2023-01-01"])
