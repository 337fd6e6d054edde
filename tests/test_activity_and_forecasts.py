"""Mergeable day summaries against exact counts, and forecasts against what came to pass."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ladle.operators import activity, forecasts
from ladle.operators.loyalty import priced_purchases
from ladle.plans import loyalty_jobs
from ladle.plans.common import items, tables
from tests.conftest import data_dir

START = dt.date(2021, 1, 1)


def day(n):
    return START + dt.timedelta(days=n)


def test_any_range_of_days_from_the_summaries(spark, tmp_path):
    draw, path = random.Random(4), str(tmp_path / "summaries")
    bought = [(f"C{draw.randrange(900)}", day(draw.choice([draw.randrange(60), draw.randrange(700)]))) for _ in range(4000)]
    purchases = spark.createDataFrame([*bought, ("C1", None)], "customer_id string, order_date date")
    assert activity.day_summaries(spark, path).count() == 0
    early, late = (purchases.where(f"order_date {sign} '2021-02-10'") for sign in ("<", ">="))
    for part in (early, late, early):  # the last as if a run had been repeated
        activity.summarise_days(part, path)
    summaries = activity.day_summaries(spark, path)
    assert summaries.count() == len({d for _, d in bought})
    ranges = [(a, a + draw.choice([0, 1, 6, 29, 300, 1500])) for a in range(-40, 720, 9)]
    frame = spark.createDataFrame([(k, day(a), day(b)) for k, (a, b) in enumerate(ranges)],
                                  "k int, first_day date, last_day date")
    found = {r["k"]: r["active_customers"] for r in activity.active_customers(summaries, frame).collect()}
    for k, (a, b) in enumerate(ranges):
        exact = len({c for c, d in bought if day(a) <= d <= day(b)})
        assert abs(found.get(k, 0) - exact) <= 0.03 * exact + 1
        assert (k in found) == (exact > 0)


def test_rolling_ranges_end_with_their_day(spark, tmp_path):
    purchases = spark.createDataFrame([("a", day(0)), ("b", day(6)), ("c", day(7)), ("a", day(7))],
                                      "customer_id string, order_date date")
    activity.summarise_days(purchases, str(tmp_path / "s"))
    found = activity.rolling_active_customers(activity.day_summaries(spark, str(tmp_path / "s")), (7, 30))
    assert sorted(map(tuple, found.collect())) == [
        (day(0), 7, 1), (day(0), 30, 1), (day(6), 7, 2), (day(6), 30, 2), (day(7), 7, 3), (day(7), 30, 3)]


def test_a_month_is_forecast_without_its_own_orders(spark):
    toppings = spark.createDataFrame([(1, "Basil"), (2, "Never used")], "topping_id int, topping_name string")
    past = [(1, day(n), 10 + n) for n in range(90)]
    for later in ([], [(1, day(n), 100_000) for n in range(90, 120)]):
        daily = spark.createDataFrame(past + later, "topping_id int, day date, uses long")
        found = forecasts.forecast_topping_demand(daily, toppings, [day(90)])
        rows = {(r["topping_id"], r["day"]): r["predicted_uses"] for r in found.collect()}
        assert rows[1, day(100)] == pytest.approx(110, rel=0.05) and rows[2, day(100)] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spend_forecast_beats_last_quarter(spark, folder):
    folder = data_dir(folder)
    found = loyalty_jobs.customer_spend_forecast(spark, folder).cache()
    assert found.where("predicted_spend IS NULL OR predicted_spend < 0").count() == 0
    priced = priced_purchases(*tables(spark, folder, "purchases", "menu"))
    for quarter in ("2022-10-01", "2023-01-01"):
        known = priced.where(F.col("order_date") < quarter).select("customer_id").distinct()
        own = found.where(F.col("quarter_start") == quarter)
        assert own.count() == known.count() == own.join(known, "customer_id").count()

    def spent(begin, end, name):
        return (priced.where(f"order_date >= '{begin}' AND order_date < '{end}'")
                .groupBy("customer_id").agg(F.sum("price").alias(name)))

    error, plain = (found.where("quarter_start = '2022-10-01'")
                    .join(spent("2022-10-01", "2023-01-01", "actual"), "customer_id", "left")
                    .join(spent("2022-07-01", "2022-10-01", "before"), "customer_id", "left").na.fill(0)
                    .agg(F.sum(F.abs(F.col("predicted_spend") - F.col("actual"))),
                         F.sum(F.abs(F.col("before") - F.col("actual")))).first())
    assert error <= 0.85 * plain


def test_forecasts_of_empty_tables(spark):
    purchases, menu = tables(spark, data_dir("sf0.001"), "purchases", "menu")
    assert forecasts.forecast_customer_spend(purchases.limit(0), menu, ["2022-10-01"]).count() == 0
    toppings = spark.createDataFrame([(1, "Basil")], "topping_id int, topping_name string")
    daily = spark.createDataFrame([], "topping_id int, day date, uses long")
    found = forecasts.forecast_topping_demand(daily, toppings, ["2022-12-01"]).collect()
    assert [r["predicted_uses"] for r in found] == [0.0] * 31
