"""Runner and delivery performance over cleaned deliveries.

``deliveries`` is runner_orders after ``clean_deliveries``. Times are
zoneless, so waits are wall-clock differences in whole seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ladle.functions.numeric import half_up_mean, minute_field, truncated_percent
from ladle.functions.predicates import NAMED_CANCELLATIONS, cancelled_by_name, delivered_by_name
from ladle.functions.temporal import from_wall_micros, seconds_between, wall_micros, week_start

# First day of the first signup week, and the longest expected wait from
# order to pickup, in seconds.
ANCHOR = "2021-01-01"
TWO_HOURS = 7200

# Longest delivery, in minutes, that counts as under way until it ends.
LONGEST_DELIVERY = 1440
_HOUR = 3_600_000_000  # microseconds


def weekly_signups(runners: DataFrame, anchor: str | dt.date = ANCHOR, days: int = 7,
                   floor: bool = False) -> DataFrame:
    """Registrations per ``days``-long period from ``anchor``.

    ``floor=False`` keeps the sign of the day offset in the remainder (dates
    before the anchor move forward); ``floor=True`` places them in earlier
    periods. Undated runners form a NULL group.
    """
    start = week_start(F.col("registration_date"), anchor, days, floor)
    return runners.groupBy(start.alias("start_of_week")).agg(
        F.count(F.lit(1)).alias("signups"))


def order_groups(items: DataFrame) -> DataFrame:
    """(order_id, order_time, n_items): pizzas per order and order time."""
    return items.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("n_items"))


def pickup_minutes(items: DataFrame, deliveries: DataFrame, per_order: bool = False,
                   total_minutes: bool = False) -> DataFrame:
    """Each runner's mean wait from order to pickup.

    By default every (pizza, delivery row) pair of an order counts, so a
    three-pizza order weighs three times, and the result is the minutes
    *field* of the mean (``avg_arrival_minutes``): 75 minutes gives 15, and
    the sign of a negative mean (pickup logged before the order) is kept.
    ``per_order=True`` counts each timed order once against each picked-up
    delivery row (pass each raw delivery row once, see ``distinct_deliveries``);
    ``total_minutes=True`` returns the mean in minutes as ``avg_minutes``.

    The mean is kept as an exact (seconds, pairs) sum and divided once.
    """
    if per_order:
        pairs = order_waits(items, deliveries).withColumn("weight", F.lit(1).cast("long"))
    else:
        pairs = (order_groups(items).join(deliveries, "order_id")
                 .withColumn("wait_seconds", seconds_between(F.col("order_time"), F.col("pickup_time")))
                 .withColumnRenamed("n_items", "weight"))
    stats = pairs.groupBy("runner_id").agg(
        F.sum(F.col("wait_seconds") * F.col("weight")).alias("wait_seconds"),
        F.coalesce(F.sum(F.when(F.col("wait_seconds").isNotNull(), F.col("weight"))),
                   F.lit(0)).alias("pairs"))
    if total_minutes:
        mean = F.when(F.col("pairs") > 0, F.col("wait_seconds") / F.col("pairs") / 60.0)
        return stats.select("runner_id", mean.cast("double").alias("avg_minutes"))
    return stats.select("runner_id", minute_field(F.col("wait_seconds"), F.col("pairs"))
                        .alias("avg_arrival_minutes"))


def order_waits(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct timed orders joined to picked-up delivery rows, with
    ``wait_seconds`` from order to pickup (negative waits kept).

    ``deliveries`` should hold each raw delivery row once (``distinct_deliveries``).
    """
    orders = (items.filter(F.col("order_time").isNotNull())
              .select("order_id", "order_time").distinct())
    runs = deliveries.filter(F.col("pickup_time").isNotNull())
    return (orders.join(runs, "order_id")
            .withColumn("wait_seconds",
                        seconds_between(F.col("order_time"), F.col("pickup_time"))))


def pickup_minutes_per_order(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean total minutes from order to pickup per runner, each order once."""
    return pickup_minutes(items, deliveries, per_order=True, total_minutes=True)


def prep_time_by_size(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean seconds from order to pickup per order size (pizzas in the order)."""
    runs = deliveries.filter(F.col("pickup_time").isNotNull())
    joined = order_groups(items).join(runs, "order_id")
    return (joined.groupBy(F.col("n_items").alias("pizzas_order_count"))
            .agg(F.avg(seconds_between(F.col("order_time"), F.col("pickup_time")))
                 .alias("avg_time_seconds")))


def runner_distance(deliveries: DataFrame) -> DataFrame:
    """Mean distance per runner, rounded half up to 2 places from the exact mean."""
    return deliveries.groupBy("runner_id").agg(
        half_up_mean(F.sum("distance"), F.count("distance")).alias("avg_distance"))


def duration_spread(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest duration over all rows; NULL without durations."""
    return deliveries.agg((F.max("duration") - F.min("duration")).alias("difference"))


def delivery_speed(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """km/h of every picked-up delivery row with its order size, rounded half
    up to 2 places from the exact decimal quotient; NULL for a zero duration."""
    runs = deliveries.filter(F.col("pickup_time").isNotNull())
    joined = order_groups(items).join(runs, "order_id")
    speed = F.when(F.col("duration") != 0,
                   F.round(F.lit(60) * F.col("distance") / F.col("duration"), 2))
    return joined.select("order_id", "runner_id", F.col("n_items").alias("pizzas_count"),
                         "distance", "duration", speed.cast("double").alias("speed"))


def delivery_success_rate(deliveries: DataFrame) -> DataFrame:
    """Rows picked up out of rows assigned per runner, as a truncated percent."""
    stats = deliveries.groupBy("runner_id").agg(
        F.count("pickup_time").alias("delivered"), F.count(F.lit(1)).alias("total"))
    return stats.withColumn("delivery_percent",
                            truncated_percent(F.col("delivered"), F.col("total")))


def runner_scorecard(runners: DataFrame, deliveries: DataFrame,
                     reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> DataFrame:
    """One row per known or active runner: assigned, delivered by name, picked
    up, success percent, mean distance and mean speed."""
    has_speed = (F.col("distance").isNotNull() & F.col("duration").isNotNull()
                 & (F.col("duration") > 0))
    speed = F.when(has_speed, F.lit(60) * F.col("distance") / F.col("duration"))
    stats = (deliveries.filter(F.col("runner_id").isNotNull()).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(delivered_by_name(F.col("cancellation"), reasons)).alias("delivered"),
        F.count("pickup_time").alias("picked_up"),
        half_up_mean(F.sum("distance"), F.count("distance")).alias("avg_distance"),
        F.avg(speed).cast("double").alias("avg_speed")))
    known = runners.filter(F.col("runner_id").isNotNull()).select("runner_id", "registration_date")
    joined = known.join(stats, "runner_id", "full")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("assigned", "delivered", "picked_up")}
    return joined.select(
        "runner_id", "registration_date", counts["assigned"].alias("assigned"),
        counts["delivered"].alias("delivered"), counts["picked_up"].alias("picked_up"),
        truncated_percent(counts["picked_up"], counts["assigned"]).alias("delivery_percent"),
        "avg_distance", "avg_speed")


def runner_weekly_deliveries(deliveries: DataFrame, anchor: str | dt.date = ANCHOR,
                             days: int = 7) -> DataFrame:
    """Picked-up deliveries and kilometres per runner and period from ``anchor``."""
    picked = deliveries.filter(F.col("pickup_time").isNotNull())
    start = week_start(F.to_date("pickup_time"), anchor, days, floor=True)
    return picked.groupBy("runner_id", start.alias("week_start")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("distance").alias("total_km"))


def distance_duration_correlation(deliveries: DataFrame) -> DataFrame:
    """Pearson correlation of distance and duration per runner; NULL with
    fewer than two rows or a constant measure. ``deliveries`` should hold each
    raw delivery row once (``distinct_deliveries``)."""
    rows = (deliveries
            .filter(F.col("distance").isNotNull() & F.col("duration").isNotNull())
            .select("runner_id", "distance", "duration", F.col("distance").cast("double").alias("d"),
                    F.col("duration").cast("double").alias("t")))
    # Covariance over the product of standard deviations, divided only when
    # neither measure is constant. The exact decimals tell that; merged partial
    # deviations of a constant may be slightly above 0.
    stats = rows.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("d", "t").alias("cov"),
        F.stddev_pop("d").alias("sd_d"), F.stddev_pop("t").alias("sd_t"),
        (F.min("distance") < F.max("distance")).alias("d_varies"),
        (F.min("duration") < F.max("duration")).alias("t_varies"))
    defined = F.col("d_varies") & F.col("t_varies")
    return stats.select("runner_id", "n", F.when(defined, F.col("cov") / (F.col("sd_d") * F.col("sd_t")))
                        .alias("correlation"))


def timing_anomaly_report(items: DataFrame, deliveries: DataFrame,
                          limit_seconds: int = TWO_HOURS) -> DataFrame:
    """Deliveries picked up before the order time or more than ``limit_seconds`` after."""
    waits = order_waits(items, deliveries)
    kind = (F.when(F.col("wait_seconds") < 0, F.lit("before_order"))
            .when(F.col("wait_seconds") > limit_seconds, F.lit("over_two_hours")))
    return (waits.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("order_id", "runner_id", "order_time", "pickup_time", "wait_seconds", "kind"))


def order_fact(items: DataFrame, deliveries: DataFrame,
               reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> DataFrame:
    """One row per order and delivery row (or one row with NULL delivery
    columns), with pizza count, cancellation flag and wait. ``deliveries``
    should hold each raw delivery row once (``distinct_deliveries``)."""
    orders = items.groupBy("order_id", "customer_id", "order_time").agg(
        F.count(F.lit(1)).alias("pizza_count"))
    joined = orders.join(deliveries, "order_id", "left")
    return joined.select(
        "order_id", "customer_id", "order_time", "pizza_count", "runner_id", "pickup_time",
        "distance", "duration", "cancellation",
        cancelled_by_name(F.col("cancellation"), reasons).alias("cancelled"),
        seconds_between(F.col("order_time"), F.col("pickup_time")).alias("wait_seconds"))


def peak_deliveries_per_hour(deliveries: DataFrame, longest: int = LONGEST_DELIVERY) -> DataFrame:
    """Most deliveries under way at one moment, and the runners at work, in every clock hour.

    A delivery is under way from its pickup until its duration has passed; those
    longer than ``longest`` minutes are left out. ``deliveries`` should hold each raw delivery
    row once (``distinct_deliveries``).

    Each delivery is cut at the hours, so that every hour is swept by itself: whatever began
    earlier enters at its first moment. Changes at one moment are added up before the sweep,
    which leaves at most a few thousand moments an hour, however many deliveries there are.
    """
    pickup = wall_micros(F.col("pickup_time"))
    hour = F.call_function("div", F.col("begins"), F.lit(_HOUR))
    last_hour = F.call_function("div", F.col("ends") - 1, F.lit(_HOUR))
    parts = (deliveries.filter(F.col("pickup_time").isNotNull() & (F.col("duration") > 0)
                               & (F.col("duration") <= longest))
             .select("runner_id", pickup.alias("begins"),
                     (pickup + (F.col("duration") * 60_000_000).cast("long")).alias("ends"))
             .withColumn("hour", F.explode(F.sequence(hour, last_hour))))
    enters = F.struct(F.greatest(F.col("begins"), F.col("hour") * _HOUR).alias("at"), F.lit(1).alias("change"))
    leaves = F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change"))
    changes = (parts.select("hour", F.inline(F.array(enters, leaves)))
               .filter(F.col("at") < (F.col("hour") + 1) * _HOUR)
               .groupBy("hour", "at").agg(F.sum("change").alias("change")))
    so_far = (Window.partitionBy("hour").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    peaks = (changes.select("hour", F.sum("change").over(so_far).alias("under_way"))
             .groupBy("hour").agg(F.max("under_way").alias("peak_deliveries")))
    runners = parts.groupBy("hour").agg(F.count_distinct("runner_id").alias("active_runners"))
    return peaks.join(runners, "hour").select(
        from_wall_micros(F.col("hour") * _HOUR).alias("hour_start"), "peak_deliveries", "active_runners")
