"""Forecasts of topping demand and of customers' spend, learned from the months before."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ladle.operators.loyalty import priced_purchases
from ladle.sources.publish import stage

#: Days before a forecast that its trend and its weekdays are learned from.
DEMAND_DAYS = 182
#: Days' worth of the overall mean that each weekday's own mean is mixed with.
WEEKDAY_CAUTION = 13.0


def forecast_topping_demand(daily: DataFrame, toppings: DataFrame, begins: list[dt.date | str],
                            history_days: int = DEMAND_DAYS) -> DataFrame:
    """Daily uses of every topping for the months that begin on ``begins``.

    ``daily`` (topping_id, day, uses) comes from ``daily_topping_uses``; days without a row count as 0. A
    month's forecast is learned only from the days before it: a straight line through each topping's last
    ``history_days`` days, times how much each weekday is above or below the mean.
    """
    spark = daily.sparkSession
    months = spark.createDataFrame([(dt.date.fromisoformat(str(day)),) for day in begins], "begins date")
    # Complete calendars: a few hundred days for each month and topping.
    toppings = toppings.select("topping_id", "topping_name")
    first_day = F.broadcast(daily.agg(F.min("day").alias("first")))
    past = (months.join(first_day)
            .withColumn("day", F.explode(F.sequence(
                F.greatest(F.date_sub("begins", history_days), F.least("first", F.date_sub("begins", 14))),
                F.date_sub("begins", 1))))
            .join(toppings.select("topping_id"))
            .join(daily, ["topping_id", "day"], "left")
            .select("begins", "topping_id", "day", F.coalesce("uses", F.lit(0)).alias("uses"),
                    F.datediff("day", "begins").alias("x"), F.weekday("day").alias("weekday")))
    past = stage(past)
    lines = past.groupBy("begins", "topping_id").agg(
        F.regr_slope("uses", "x").alias("slope"), F.regr_intercept("uses", "x").alias("level"),
        F.avg("uses").alias("mean"))
    # Weekdays differ alike for all toppings, and together they are less noisy.
    whole = past.groupBy("begins").agg(F.avg("uses").alias("mean"))
    weekdays = (past.groupBy("begins", "weekday").agg(F.sum("uses").alias("uses"), F.count_distinct("day").alias("days"),
                                                      F.count(F.lit(1)).alias("rows"))
                .join(whole, "begins")
                .select("begins", "weekday", F.when(F.col("mean") > 0, (
                    F.col("uses") / F.col("rows") * F.col("days") / F.col("mean") + WEEKDAY_CAUTION)
                    / (F.col("days") + WEEKDAY_CAUTION)).otherwise(1.0).alias("factor")))
    days = months.select("begins", F.explode(F.sequence("begins", F.last_day("begins"))).alias("day"))
    expected = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.datediff("day", "begins"))
    return (days.withColumn("weekday", F.weekday("day")).join(weekdays, ["begins", "weekday"])
            .join(lines, "begins").join(toppings, "topping_id")
            .select("topping_id", "topping_name", "day",
                    F.coalesce(expected * F.col("factor"), F.lit(0.0)).alias("predicted_uses")))


#: Customers that a group needs for its median to count; others fall back to a coarser group.
ALIKE = 30


def _habits(spend: DataFrame, begins: dt.date) -> DataFrame:
    """Customers with a purchase before ``begins``, in groups of like habits.

    ``last`` is what they spent in the quarter before; ``fine`` tells apart by the last two quarters and the
    visits of the last one, ``coarse`` by the mean quarter of the last year, all in steps of half a doubling.
    """
    def months_before(n: int) -> F.Column:
        return F.add_months(F.lit(begins), -n)

    def step(value: F.Column) -> F.Column:
        return F.floor(2 * F.log2(value + 1))

    day = F.col("order_date")
    last = day >= months_before(3)
    known = (spend.filter(day < F.lit(begins)).groupBy("customer_id").agg(
        F.sum(F.when(last, F.col("spend")).otherwise(0)).alias("last"),
        F.sum(F.when(~last & (day >= months_before(6)), F.col("spend")).otherwise(0)).alias("before"),
        F.sum(F.when(day >= months_before(12), F.col("spend")).otherwise(0)).alias("year"),
        F.least(F.count_if(last), F.lit(6)).alias("visits"), F.min("order_date").alias("first")))
    quarters = F.least(F.datediff(F.lit(begins), "first"), F.lit(365)) / 91
    return known.select("customer_id", "last",
                        F.struct(step(F.col("last")), step(F.col("before")), "visits").alias("fine"),
                        step(F.col("year") / quarters).alias("coarse"))


def forecast_customer_spend(purchases: DataFrame, menu: DataFrame, begins: list[dt.date | str]) -> DataFrame:
    """What each customer will spend in the quarters that begin on ``begins``.

    A forecast is what the median customer with like habits went on to spend one quarter earlier. Only
    purchases before the quarter are used, and the median keeps the absolute error small although many
    customers do not return. Undated purchases are left out.
    """
    # One row for each customer and day.
    spend = stage(priced_purchases(purchases, menu).filter(F.col("order_date").isNotNull())
                  .groupBy("customer_id", "order_date").agg(F.coalesce(F.sum("price"), F.lit(0)).alias("spend")))

    def forecast(begin: dt.date) -> DataFrame:
        earlier = begin.replace(year=begin.year - (begin.month <= 3), month=(begin.month - 4) % 12 + 1)
        next_spend = (spend.filter(F.col("order_date").between(F.lit(earlier), F.date_sub(F.lit(begin), 1)))
                      .groupBy("customer_id").agg(F.sum("spend").alias("actual")))
        seen = (_habits(spend, earlier).join(next_spend, "customer_id", "left")
                .withColumn("actual", F.coalesce("actual", F.lit(0))))
        found = _habits(spend, begin)
        for group, least in (("fine", ALIKE), ("coarse", 1)):
            medians = (seen.groupBy(group).agg(F.percentile_approx("actual", 0.5).alias(f"{group}_median"),
                                               F.count(F.lit(1)).alias("n"))
                       .filter(F.col("n") >= least).drop("n"))
            found = found.join(medians, group, "left")
        return found.select(F.lit(begin).alias("quarter_start"), "customer_id",
                            F.coalesce("fine_median", "coarse_median", "last").cast("double")
                            .alias("predicted_spend"))

    return reduce(DataFrame.unionByName, [forecast(dt.date.fromisoformat(str(begin))) for begin in begins])
