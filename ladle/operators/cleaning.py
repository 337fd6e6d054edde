"""Cleaning the order and delivery feeds. Both keep every input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ladle.functions.cleaning import (
    blank_if_missing, cancellation_or_null, measure_from_text, measure_unparsed,
    pickup_unparsed, timestamp_from_text)


def clean_order_items(customer_orders: DataFrame) -> DataFrame:
    """Missing topping modifiers (NULL or the exact text 'null') become ''.

    Matching is case-sensitive and nothing is trimmed or split, so 'NaN' and
    ' 4' stay; '' means the customer asked for no change.
    """
    return customer_orders.select(
        "order_id", "customer_id", "pizza_id",
        blank_if_missing(F.col("exclusions")).alias("exclusions"),
        blank_if_missing(F.col("extras")).alias("extras"),
        "order_time")


def clean_deliveries(runner_orders: DataFrame, strict: bool = False) -> DataFrame:
    """Typed pickup time, distance (km) and duration (minutes); missing
    cancellation spellings become NULL.

    Units are dropped, not converted: the digits and dots left are read as
    kilometres or minutes, so '1h 05m' reads as 105. Values that do not parse
    become NULL and ``delivery_quarantine`` lists their raw rows; with
    ``strict=True`` they fail the query instead.
    """
    return runner_orders.select(
        "order_id", "runner_id",
        timestamp_from_text(F.col("pickup_time"), strict).alias("pickup_time"),
        measure_from_text(F.col("distance"), strict=strict).alias("distance"),
        measure_from_text(F.col("duration"), strict=strict).alias("duration"),
        cancellation_or_null(F.col("cancellation")).alias("cancellation"))


def distinct_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Each raw runner_orders row once (re-sent repeats dropped), then cleaned."""
    return clean_deliveries(runner_orders.distinct())


def delivery_quarantine(runner_orders: DataFrame) -> DataFrame:
    """Raw runner_orders rows holding a value that ``clean_deliveries`` had to drop."""
    return runner_orders.filter(
        pickup_unparsed(F.col("pickup_time"))
        | measure_unparsed(F.col("distance"))
        | measure_unparsed(F.col("duration")))
