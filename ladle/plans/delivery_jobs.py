"""Runner and delivery-performance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.operators import approx, delivery as ops
from ladle.plans.common import deliveries, items, tables, unique_deliveries
from ladle.session import run_folder
from ladle.sources.publish import publish_table


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runner registrations per week from 2021-01-01, signed remainder."""
    (runners,) = tables(spark, data_dir, "runners")
    return ops.weekly_signups(runners)


def weekly_signups_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runner registrations per week from 2021-01-01, earlier dates in earlier weeks."""
    (runners,) = tables(spark, data_dir, "runners")
    return ops.weekly_signups(runners, floor=True)


def pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes field of each runner's pizza-weighted mean wait from order to pickup."""
    return ops.pickup_minutes(items(spark, data_dir), deliveries(spark, data_dir))


def pickup_minutes_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each runner's mean total minutes from order to pickup, each order once."""
    return ops.pickup_minutes_per_order(items(spark, data_dir), unique_deliveries(spark, data_dir))


def prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seconds from order to pickup per order size."""
    return ops.prep_time_by_size(items(spark, data_dir), deliveries(spark, data_dir))


def runner_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance per runner, rounded half up to two places."""
    return ops.runner_distance(deliveries(spark, data_dir))


def duration_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest minus shortest delivery duration."""
    return ops.duration_spread(deliveries(spark, data_dir))


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """km/h of every picked-up delivery with its order size."""
    return ops.delivery_speed(items(spark, data_dir), deliveries(spark, data_dir))


def delivery_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picked-up rows out of assigned rows per runner, truncated percent."""
    return ops.delivery_success_rate(deliveries(spark, data_dir))


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per runner: assigned, delivered, picked up, percent, distance and speed."""
    (runners,) = tables(spark, data_dir, "runners")
    return ops.runner_scorecard(runners, deliveries(spark, data_dir))


def peak_deliveries_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most deliveries under way at one moment and runners at work, per clock hour."""
    return ops.peak_deliveries_per_hour(unique_deliveries(spark, data_dir))


def runner_weekly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picked-up deliveries and kilometres per runner and week."""
    return ops.runner_weekly_deliveries(deliveries(spark, data_dir))


def distance_duration_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of distance and duration per runner."""
    return ops.distance_duration_correlation(unique_deliveries(spark, data_dir))


def timing_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries picked up before the order or more than two hours after it."""
    return ops.timing_anomaly_report(items(spark, data_dir), unique_deliveries(spark, data_dir))


def build_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order-level fact table and return it read back."""
    fact = ops.order_fact(items(spark, data_dir), unique_deliveries(spark, data_dir))
    return publish_table(fact, run_folder(spark, "order_fact") + "/order_fact")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of duration per runner."""
    return approx.approx_duration_quantiles(deliveries(spark, data_dir))


def approx_pickup_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the wait from order to pickup."""
    return approx.approx_pickup_wait_quantiles(items(spark, data_dir), unique_deliveries(spark, data_dir))
