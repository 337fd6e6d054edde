"""Order metrics and delivery performance on the ten-order sample and edge cases."""

from __future__ import annotations

import pytest

from ladle.operators import delivery as R, orders as M
from ladle.operators.cleaning import clean_deliveries, clean_order_items
from tests.compare import assert_same_rows
from tests.samples import (D, T, PIZZA_NAME_ROWS, RUNNER_ROWS, delivery,
                           frame)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def sample(spark):
    orders, runs = delivery(spark)
    return clean_order_items(orders), clean_deliveries(runs), runs


def test_counts_and_runner_deliveries(spark, sample):
    items, runs, raw = sample
    assert rows(M.items_ordered(items)) == [(14,)]
    assert rows(M.unique_orders(items)) == [(10,)]
    assert_same_rows(rows(M.deliveries_per_runner(runs)), [(1, 4), (2, 3), (3, 1)])
    names = frame(spark, "pizza_names", PIZZA_NAME_ROWS)
    assert_same_rows(rows(M.delivered_by_product(items, names, raw)),
                     [("Meatlovers", 9), ("Vegetarian", 3)])
    assert_same_rows(rows(M.product_mix(items)),
                     [(101, 2, 1), (102, 2, 1), (103, 3, 1), (104, 3, 0), (105, 0, 1)])
    assert rows(M.largest_delivered_order(items, runs)) == [(3,)]


def test_changes_both_ways(spark, sample):
    items, runs, _ = sample
    assert_same_rows(rows(M.changes_per_customer(items, runs)),
                     [(101, 2, 0), (102, 3, 0), (103, 3, 0), (104, 3, 0), (105, 1, 0)])
    assert_same_rows(rows(M.changes_per_customer(items, runs, blank_is_change=False)),
                     [(101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)])
    assert rows(M.items_with_both_changes(items, runs)) == [(12,)]
    assert rows(M.items_with_both_changes(items, runs, blank_is_change=False)) == [(1,)]


def test_volume_by_hour_and_weekday(spark, sample):
    items, _, _ = sample
    assert_same_rows(rows(M.volume_by_hour(items)),
                     [(11, 1), (12, 2), (13, 3), (18, 3), (19, 1), (21, 3), (23, 1)])
    assert_same_rows(rows(M.volume_by_weekday(items)),
                     [("Friday   ", 1), ("Saturday ", 5), ("Thursday ", 3), ("Wednesday", 5)])
    assert_same_rows(rows(M.volume_by_weekday(items, padded=False)),
                     [("Friday", 1), ("Saturday", 5), ("Thursday", 3), ("Wednesday", 5)])


def test_delivery_performance(spark, sample):
    items, runs, _ = sample
    runners = frame(spark, "runners", RUNNER_ROWS)
    assert_same_rows(rows(R.weekly_signups(runners)),
                     [(D(2021, 1, 1), 2), (D(2021, 1, 8), 1), (D(2021, 1, 15), 1)])
    assert_same_rows(rows(R.pickup_minutes(items, runs)), [(1, -4), (2, 23), (3, 10)])
    assert_same_rows(rows(R.prep_time_by_size(items, runs)),
                     [(1, 741.4), (2, -22297.5), (3, 1757.0)])
    assert_same_rows(rows(R.runner_distance(runs)), [(1, 15.85), (2, 23.93), (3, 10.0)])
    assert float(rows(R.duration_spread(runs))[0][0]) == 30.0
    speeds = {r[0]: r[5] for r in rows(R.delivery_speed(items, runs))}
    assert speeds == {8: 93.6, 7: 60.0, 10: 60.0, 2: 44.44, 3: 40.2, 5: 40.0, 1: 37.5, 4: 35.1}
    assert_same_rows(rows(R.delivery_success_rate(runs)),
                     [(1, 4, 4, 100), (2, 3, 4, 75), (3, 1, 2, 50)])


def test_signups_before_the_anchor(spark):
    runners = frame(spark, "runners", [(1, D(2020, 12, 30)), (2, None)])
    assert_same_rows(rows(R.weekly_signups(runners)), [(D(2021, 1, 1), 1), (None, 1)])
    assert_same_rows(rows(R.weekly_signups(runners, floor=True)), [(D(2020, 12, 25), 1), (None, 1)])


def test_two_of_three_is_66_and_weather_is_delivered_by_name(spark):
    # Made-up runner rows for the test.
    runs = [(1, 7, "2020-01-01 10:10:00", "5", "10", None),
            (2, 7, "2020-01-01 11:10:00", "5", "10", "Weather"),
            (3, 7, "2020-01-01 12:10:00", "5", "10", None),
            (4, 7, "null", "null", "null", "Weather")]
    runs = clean_deliveries(frame(spark, "runner_orders", runs[:2] + runs[3:] + [runs[2]]))
    three = runs.filter("order_id != 3")
    assert rows(R.delivery_success_rate(three)) == [(7, 2, 3, 66)]
    assert rows(M.deliveries_per_runner(three)) == [(7, 3)]


def test_seventy_five_minute_wait_reads_15(spark):
    orders = [(1, 1, 1, "", "", T(2020, 1, 1, 10, 0))]
    runs = [(1, 5, "2020-01-01 11:15:00", "5", "10", None)]
    items, dl = delivery(spark, orders=orders, runs=runs)
    assert rows(R.pickup_minutes(clean_order_items(items), clean_deliveries(dl))) == [(5, 15)]
    assert rows(R.pickup_minutes_per_order(items, clean_deliveries(dl))) == [(5, 75.0)]


def test_runner_with_only_cancelled_orders(spark):
    runs = clean_deliveries(frame(spark, "runner_orders",
                                  [(1, 9, "null", "null", "null", "Customer Cancellation")]))
    orders, _ = delivery(spark, orders=[(1, 1, 1, "", "", None)])
    assert rows(M.deliveries_per_runner(runs)) == []
    assert rows(R.pickup_minutes(orders, runs)) == [(9, None)]
    assert rows(R.runner_distance(runs)) == [(9, None)]
    assert rows(R.delivery_success_rate(runs)) == [(9, 0, 1, 0)]


def test_empty_inputs(spark):
    items, runs = delivery(spark, orders=[], runs=[])
    runs = clean_deliveries(runs)
    assert rows(M.items_ordered(items)) == [(0,)]
    assert rows(M.unique_orders(items)) == [(0,)]
    assert rows(M.largest_delivered_order(items, runs)) == [(None,)]
    assert rows(M.items_with_both_changes(items, runs)) == [(None,)]
    assert rows(R.duration_spread(runs)) == [(None,)]


def test_zero_duration_gives_null_speed(spark):
    orders, dl = delivery(spark, orders=[(1, 1, 1, "", "", None)],
                          runs=[(1, 1, "2020-01-01 10:00:00", "5km", "0", None)])
    assert rows(R.delivery_speed(orders, clean_deliveries(dl)))[0][5] is None


def test_scorecard_keeps_runners_without_rows(spark, sample):
    _, runs, _ = sample
    card = {r[0]: r for r in rows(R.runner_scorecard(frame(spark, "runners", RUNNER_ROWS), runs))}
    assert card[4][2:6] == (0, 0, 0, None)
    assert card[1][2:7] == (4, 4, 4, 100, 15.85)


def test_cleaning_rules(spark):
    # Made-up raw rows for the test, one per spelling.
    raw = frame(spark, "runner_orders", [
        (1, 1, "", "1.2.3", "0", "NaN"),
        (2, 1, None, "5KM", "1h 05m", ""),
        (3, 1, "2021-13-01 10:00:00", "3k.m.", "25", "null"),
        (4, None, "null", "null", None, " Customer Cancellation")])
    got = rows(clean_deliveries(raw))
    assert [r[2] for r in got] == [None] * 4
    # "3k.m." strips to "3..", which is not a number.
    assert [None if r[3] is None else float(r[3]) for r in got] == [None, 5.0, None, None]
    assert [None if r[4] is None else float(r[4]) for r in got] == [0.0, 105.0, 25.0, None]
    assert [r[5] for r in got] == [None, None, None, " Customer Cancellation"]
    from ladle.operators.cleaning import delivery_quarantine
    assert sorted(r[0] for r in rows(delivery_quarantine(raw))) == [1, 3]


def test_clean_order_items_is_idempotent_and_keeps_rows(spark):
    orders, _ = delivery(spark)
    once = clean_order_items(orders)
    assert once.count() == orders.count()
    assert rows(once.filter("exclusions is null or extras is null")) == []
    assert_same_rows(rows(clean_order_items(once)), rows(once))



def test_order_status_summary(spark, sample):
    items, runs, _ = sample
    got = dict((r[0], r[1:]) for r in rows(M.order_status_summary(items, runs)))
    assert got == {"picked_up": (8, 12), "restaurant_cancelled": (1, 1), "customer_cancelled": (1, 1)}
    orders, _ = delivery(spark)
    extra = frame(spark, "runner_orders", [(11, 1, "null", "null", "null", "Weather"),
                                           (12, 1, "null", "null", "null", None)])
    more = orders.unionByName(frame(spark, "customer_orders", [(11, 1, 1, "", "", None),
                                                              (12, 1, 1, "", "", None),
                                                              (13, 1, 1, "", "", None)]))
    got = dict((r[0], r[1]) for r in rows(M.order_status_summary(
        clean_order_items(more), runs.unionByName(clean_deliveries(extra)))))
    assert (got["other_cancelled"], got["assigned_not_picked"], got["no_runner"]) == (1, 1, 1)


def test_pickup_minutes_options(spark, sample):
    items, runs, _ = sample
    got = {r[0]: round(r[1], 2) for r in rows(R.pickup_minutes(items, runs, per_order=True,
                                                                total_minutes=True))}
    assert got == {1: -180.67, 2: 20.01, 3: 10.47}
    weighted = {r[0]: round(r[1], 2) for r in rows(R.pickup_minutes(items, runs, total_minutes=True))}
    assert weighted[1] == round(-87956 / 6 / 60, 2)


def test_product_mix_and_week_parameters(spark, sample):
    items, _, _ = sample
    mix = {r[0]: r[1:] for r in rows(M.product_mix(items, products={2: "veg", 3: "unknown"}))}
    assert mix[105] == (1, 0)
    runners = frame(spark, "runners", RUNNER_ROWS)
    assert_same_rows(rows(R.weekly_signups(runners, anchor="2021-01-03", days=14, floor=True)),
                     [(D(2020, 12, 20), 1), (D(2021, 1, 3), 3)])
