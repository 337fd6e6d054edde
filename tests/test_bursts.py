"""Bursts of orders: odd rows keep their meaning, and the table of orders is joined to nothing."""

from __future__ import annotations

from ladle.operators.bursts import order_bursts, orders_by_hour
from ladle.plans import order_jobs
from tests.conftest import data_dir
from tests.plans_util import physical_plan
from tests.samples import T, frame


def bursts_of(spark, orders):
    """Sorted (customer_id, burst_start, burst_end, orders, pizzas) of made-up (order_id, customer_id, time)."""
    items = frame(spark, "customer_orders", [(o, c, 1, "", "", time) for o, c, time in orders])
    return sorted(map(tuple, order_bursts(orders_by_hour(items)).collect()))


def test_an_order_with_several_times_counts_once_in_each_burst(spark):
    morning, noon, late = T(2021, 1, 1, 9, 50), T(2021, 1, 1, 10, 40), T(2021, 1, 1, 11, 30)
    evening, after = T(2021, 1, 1, 20, 0), T(2021, 1, 1, 21, 0)
    assert bursts_of(spark, [(1, 7, morning), (1, 7, noon), (2, 7, noon), (1, 7, late), (2, 7, late), (3, 7, late),
                             (1, 7, evening), (1, 7, evening), (1, 7, after)]) == [
        (7, morning, late, 3, 6), (7, evening, evening, 1, 2), (7, after, after, 1, 1)]


def test_rows_of_one_hour_link_through_the_earliest_and_latest(spark):
    # Order 1 comes back in the hour of order 2: its row there is the later one and must not open a burst.
    start, first, again, end = (T(2021, 1, 1, 9, 30), T(2021, 1, 1, 10, 20), T(2021, 1, 1, 10, 50),
                                T(2021, 1, 1, 11, 45))
    assert bursts_of(spark, [(1, 7, start), (1, 7, again), (2, 7, first), (3, 7, end)]) == [(7, start, end, 3, 4)]


def test_rows_without_customer_order_or_time(spark):
    time = T(2021, 1, 1, 9, 0)
    assert bursts_of(spark, [(1, None, time), (None, 7, time), (None, 7, time), (2, 7, None)]) == [
        (7, time, time, 0, 2)]
    assert bursts_of(spark, []) == []


def test_orders_are_read_once_and_joined_to_nothing(spark):
    plan = physical_plan(order_jobs.order_bursts(spark, data_dir("sf0.01")))
    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan
