"""Orders of one customer that follow one another within the hour.

Any two orders in one clock hour are less than an hour apart, so a customer's orders are first summed up by
hour. Bursts are then chains of hours, and even the busiest customer has no more hours than the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ladle.functions.temporal import seconds_between, wall_micros

#: Seconds between two orders from which on they belong to different bursts. Not more than an hour.
GAP = 3600


def orders_by_hour(items: DataFrame) -> DataFrame:
    """(customer_id, hour, order_id, first_time, last_time, pizzas) of dated items; ``items`` may be a stream."""
    hour = F.call_function("div", wall_micros(F.col("order_time")), F.lit(3_600_000_000))
    return (items.filter(F.col("order_time").isNotNull())
            .groupBy("customer_id", hour.alias("hour"), "order_id")
            .agg(F.min("order_time").alias("first_time"), F.max("order_time").alias("last_time"),
                 F.count(F.lit(1)).alias("pizzas")))


def order_bursts(orders: DataFrame) -> DataFrame:
    """One row for each burst: its first and last time, distinct orders and pizzas.

    ``orders`` comes from ``orders_by_hour``. Rows without a customer are left out.
    """
    # An order may have rows in several hours. With the order's hour before this one at hand, a burst can count
    # it where it first appears, and hours are summed up without going back to the orders.
    by_order = Window.partitionBy("customer_id", "order_id").orderBy("hour")
    hours = (orders.filter(F.col("customer_id").isNotNull())
             .withColumn("previous_hour", F.lag("hour").over(by_order))
             .groupBy("customer_id", "hour", "previous_hour")
             .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
                  F.count("order_id").alias("orders"), F.sum("pizzas").alias("pizzas")))
    by_time = Window.partitionBy("customer_id").orderBy("hour", "first_time")
    latest_before = F.max("last_time").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(seconds_between(latest_before, F.col("first_time")) < GAP, None).otherwise(F.col("hour"))
    first_in_burst = F.col("previous_hour").isNull() | (F.col("previous_hour") < F.col("burst"))
    return (hours.withColumn("begins", begins)
            .withColumn("burst", F.last("begins", ignorenulls=True).over(by_time))
            .groupBy("customer_id", "burst")
            .agg(F.min("first_time").alias("burst_start"), F.max("last_time").alias("burst_end"),
                 F.sum(F.when(first_in_burst, F.col("orders")).otherwise(0)).alias("orders"),
                 F.sum("pizzas").alias("pizzas"))
            .drop("burst"))
