"""Streaming transformations and the runners that attach their sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.functions.cleaning import timestamp_from_text
from ladle.functions.numeric import truncated_percent
from ladle.functions.temporal import instant_as_ntz, ntz_as_instant, seconds_between
from ladle.operators.cleaning import clean_deliveries, delivery_quarantine
from ladle.operators.bursts import orders_by_hour
from ladle.operators.loyalty import SUSHI_BONUS, POINTS_PER_UNIT, product_multiplier
from ladle.streaming.io import (MERGE_EVERY, append_changelog, append_files, read_latest, run,
                                state_on_disk)


def hourly_volume(items: DataFrame) -> DataFrame:
    """Running pizzas per hour of day; no watermark, so late rows always count."""
    return (items.filter(F.col("order_time").isNotNull())
            .groupBy(F.hour("order_time").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("pizza_count")))


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Running spend per customer, pricing each streamed item from the static menu."""
    return (purchases.join(menu.select("product_id", "price"), "product_id")
            .groupBy("customer_id").agg(F.sum("price").cast("long").alias("total_spent")))


def delivery_counts(runner_orders: DataFrame) -> DataFrame:
    """Running picked-up and assigned rows per runner."""
    return (runner_orders.withColumn("pickup", timestamp_from_text(F.col("pickup_time")))
            .groupBy("runner_id")
            .agg(F.count("pickup").alias("delivered"), F.count(F.lit(1)).alias("total")))


def purchase_points(purchases: DataFrame, menu: DataFrame, rate: int = POINTS_PER_UNIT,
                    multipliers: dict[str, int] | None = None) -> DataFrame:
    """Running points per customer over priced purchases, before membership."""
    multipliers = SUSHI_BONUS if multipliers is None else multipliers
    points = F.col("price") * F.lit(rate) * product_multiplier(F.col("product_name"), multipliers)
    return (purchases.join(menu.select("product_id", "product_name", "price"), "product_id")
            .groupBy("customer_id").agg(F.sum(points).cast("long").alias("total_points")))


def member_points(points: DataFrame, members: DataFrame) -> DataFrame:
    """Points of members: each customer's points once per member row with a
    join date, as if every purchase were joined to every such row.

    Applying membership when the result is read keeps the stream free of a
    join keyed by customer, so a customer holding many purchases is only a
    running sum in state.
    """
    enrolled = (members.filter(F.col("join_date").isNotNull()).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("member_rows")))
    return points.join(enrolled, "customer_id").select(
        "customer_id", (F.col("total_points") * F.col("member_rows")).cast("long").alias("total_points"))


def distinct_rows(runner_orders: DataFrame) -> DataFrame:
    """Each distinct row the first time it is seen; the seen rows are kept in state."""
    return runner_orders.dropDuplicates()


def hourly_windows(items: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Pizzas and distinct orders per clock hour, emitted once the latest order
    time seen passes the window end by ``lateness``; later rows are dropped.

    Distinct orders are counted by a first aggregation per (hour, order) and a
    second per hour, both closed by the same watermark.
    """
    timed = (items.filter(F.col("order_time").isNotNull())
             .withColumn("event_time", ntz_as_instant(F.col("order_time")))
             .withWatermark("event_time", lateness))
    per_order = (timed.groupBy(F.window("event_time", "1 hour").alias("hour"), "order_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    per_hour = (per_order.groupBy(F.window(F.window_time("hour"), "1 hour").alias("window"))
                .agg(F.sum("n").alias("pizza_count"), F.count(F.lit(1)).alias("orders")))
    return per_hour.select(instant_as_ntz(F.col("window.start")).alias("window_start"),
                           instant_as_ntz(F.col("window.end")).alias("window_end"),
                           F.col("pizza_count").cast("long"), F.col("orders").cast("long"))


def order_pickups(items: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Every order with every pickup of it, as soon as both have arrived.

    Both sides stay in state for good, since a partner may come at any time; repeats are dropped before
    they reach it. No watermark is kept, so a wrong time in one row cannot end the wait of another.
    """
    orders = items.filter(F.col("order_time").isNotNull()).select("order_id", "order_time").dropDuplicates()
    pickups = (clean_deliveries(runner_orders).filter(F.col("pickup_time").isNotNull())
               .select("order_id", "runner_id", "pickup_time").dropDuplicates())
    return orders.join(pickups, "order_id").select(
        "order_id", "order_time", "runner_id", "pickup_time",
        seconds_between(F.col("order_time"), F.col("pickup_time")).alias("wait_seconds"))


# ------------------------------------------------------------------- runners

def run_clean_deliveries(runner_orders: DataFrame, out_dir: str) -> tuple[str, str]:
    """Append cleaned rows and quarantined raw rows; returns the two table paths."""
    clean, quarantine = f"{out_dir}/runner_orders", f"{out_dir}/quarantine"
    run(append_files(clean_deliveries(runner_orders), clean, f"{out_dir}/_checkpoints/clean"),
        append_files(delivery_quarantine(runner_orders), quarantine,
                     f"{out_dir}/_checkpoints/quarantine"))
    return clean, quarantine


def run_distinct_rows(runner_orders: DataFrame, out_dir: str) -> str:
    """Append each distinct row once to ``out_dir``; returns the table path."""
    path = f"{out_dir}/runner_orders"
    with state_on_disk(runner_orders.sparkSession):
        query = append_files(distinct_rows(runner_orders), path, f"{out_dir}/_checkpoints/distinct")
    run(query)
    return path


def run_order_pickups(items: DataFrame, runner_orders: DataFrame, out_dir: str) -> str:
    """Append each match of an order and a pickup once to ``out_dir``; returns the table path."""
    path = f"{out_dir}/order_pickups"
    with state_on_disk(items.sparkSession):
        query = append_files(order_pickups(items, runner_orders), path, f"{out_dir}/_checkpoints/pickups")
    run(query)
    return path


def run_orders_by_hour(items: DataFrame, out_dir: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Keep each customer's orders by clock hour current in ``out_dir``; returns their latest state.

    ``order_bursts`` of it are the bursts so far. A late row changes its own hour only, and the bursts that it
    extends or joins follow from that.
    """
    with state_on_disk(items.sparkSession):
        return run_keyed(orders_by_hour(items), out_dir, ["customer_id", "order_id", "hour"], merge_every,
                         dealt_by=["customer_id", "order_id"])


def start_keyed(aggregate: DataFrame, out_dir: str, keys: list[str],
                processing_time: str | None = "1 minute", merge_every: int = MERGE_EVERY):
    """Start a keyed streaming aggregate writing its changelog below ``out_dir``.

    With a ``processing_time`` the query keeps running (stop it with
    ``query.stop()``); read its current values with ``latest_keyed``.
    """
    return append_changelog(aggregate, f"{out_dir}/changelog", f"{out_dir}/_checkpoints/aggregate",
                            keys, processing_time, merge_every)


def latest_keyed(aggregate: DataFrame, out_dir: str, keys: list[str],
                 dealt_by: list[str] | None = None) -> DataFrame:
    """The latest value per key written by ``start_keyed`` so far; ``dealt_by`` as in ``read_latest``."""
    values = [c for c in aggregate.columns if c not in keys]
    return read_latest(aggregate.sparkSession, f"{out_dir}/changelog", keys, values, aggregate.schema,
                       dealt_by)


def run_keyed(aggregate: DataFrame, out_dir: str, keys: list[str],
              merge_every: int = MERGE_EVERY, dealt_by: list[str] | None = None) -> DataFrame:
    """Run a keyed streaming aggregate to the end of its input and read back
    the latest value per key."""
    run(start_keyed(aggregate, out_dir, keys, processing_time=None, merge_every=merge_every))
    return latest_keyed(aggregate, out_dir, keys, dealt_by)


def delivery_success_rate(counts: DataFrame) -> DataFrame:
    """Truncated success percent from streamed picked-up and assigned counts."""
    return counts.withColumn("delivery_percent",
                             truncated_percent(F.col("delivered"), F.col("total")))


def _watermark_hour(spark: SparkSession, checkpoint: str) -> str:
    """The hour of the latest event-time watermark that ``checkpoint`` records."""
    mark = F.max(F.get_json_object("value", "$.nextBatchWatermarkMs").cast("long"))
    millis = spark.read.text(f"{checkpoint}/commits").agg(mark).first()[0] or 0
    hour = dt.datetime(1970, 1, 1) + dt.timedelta(hours=millis // 3_600_000)
    return hour.isoformat(" ")


def run_hourly_windows(items: DataFrame, source: DataFrame, out_dir: str,
                       lateness: str = "2 hours") -> DataFrame:
    """Append closed windows, then, at the end of a finite input, emit the
    windows still open.

    ``source`` is the same input read as a batch; only its rows at or after
    the hour of the last recorded watermark are read to build the open windows, so the
    flush touches the tail of the input, not all of it.
    """
    closed = f"{out_dir}/closed_windows"
    checkpoint = f"{out_dir}/_checkpoints/windows"
    run(append_files(hourly_windows(items, lateness), closed, checkpoint))
    spark = items.sparkSession
    emitted = spark.read.schema(hourly_windows(items, lateness).schema).parquet(closed)
    tail = source.filter(F.col("order_time") >= F.lit(_watermark_hour(spark, checkpoint)).cast("timestamp_ntz"))
    hour = F.window(ntz_as_instant(F.col("order_time")), "1 hour")
    open_windows = (tail.withColumn("hour", hour)
                    .groupBy(instant_as_ntz(F.col("hour.start")).alias("window_start"))
                    .agg(F.count(F.lit(1)).alias("pizza_count"),
                         F.count_distinct("order_id").alias("orders"))
                    .join(emitted.select("window_start"), "window_start", "left_anti")
                    .select("window_start",
                            F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
                            "pizza_count", "orders"))
    flushed = f"{out_dir}/open_windows"
    open_windows.write.mode("overwrite").parquet(flushed)
    return emitted.unionByName(spark.read.schema(emitted.schema).parquet(flushed))


