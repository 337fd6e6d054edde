"""Order, delivery and data-quality jobs against their reference SQL on
generated feeds.

The generated rows are made up for the test: every missing-value spelling,
units with and without spaces, malformed numbers and times, unknown pizzas,
orphan deliveries, re-sent rows, orders with several order times and
runners with only cancelled orders.
"""

from __future__ import annotations

import datetime as dt
import importlib
import tempfile

from hypothesis import HealthCheck, given, settings, strategies as st

from ladle.operators import sql as reference_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_views
from tests.samples import frame

MODULES = ("ladle.plans.order_jobs", "ladle.plans.delivery_jobs", "ladle.plans.quality_jobs")
LOYALTY_ONLY = {"load_loyalty_tables", "audit_loyalty_columns"}
BASE = dt.datetime(2021, 1, 1, 11, 0, 0)

MODIFIER = st.sampled_from([None, "", "null", "NaN", "4", "2, 6", " 4", "1,1", "x", "4, 31"])
ORDER = st.tuples(st.integers(1, 8), st.integers(1, 3), st.integers(1, 3), MODIFIER, MODIFIER,
                  st.one_of(st.none(), st.integers(0, 3).map(lambda h: BASE + dt.timedelta(hours=h))))
PICKUP = st.one_of(st.sampled_from([None, "null", "", "2021-13-01 00:00:00", "2021-01-01T12:00:00"]),
                   st.integers(-90, 200).map(lambda m: (BASE + dt.timedelta(minutes=m))
                                             .strftime("%Y-%m-%d %H:%M:%S")))
DISTANCE = st.sampled_from([None, "null", "10km", "5.5 km", "7", "1.2.3", "3k.m.", "0", "12.345km"])
DURATION = st.sampled_from([None, "null", "20 mins", "15", "0", "1h 05m", "25minutes", "40 minute"])
CANCELLATION = st.sampled_from([None, "", "null", "NaN", "Restaurant Cancellation",
                                "Customer Cancellation", "Weather", "customer cancellation"])
RUN = st.tuples(st.integers(1, 9), st.one_of(st.none(), st.integers(1, 3)), PICKUP, DISTANCE,
                DURATION, CANCELLATION)
RUNNERS = [(1, dt.date(2020, 12, 30)), (2, dt.date(2021, 1, 9)), (4, None)]
NAMES = [(1, "Meatlovers"), (2, "Vegetarian"), (4, "Meatlovers")]
RECIPES = [(1, "1, 2, 3, 4"), (2, "4 ,6, x")]
TOPPINGS = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (6, "Mushrooms")]
# Loyalty tables are needed by the integrity and duplicate reports.
PURCHASES = [("A", dt.date(2021, 1, 1), 1), ("A", dt.date(2021, 1, 1), 1), ("B", None, 9)]
MENU = [(1, "sushi", 10)]
MEMBERS = [("A", dt.date(2021, 1, 1)), ("Z", None)]


def job(name):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if fn is not None:
            return fn
    return None


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(ORDER, min_size=1, max_size=40), st.lists(RUN, min_size=1, max_size=25))
def test_delivery_jobs_match_sql_on_generated_feeds(spark, orders, runs):
    folder = tempfile.mkdtemp(prefix="ladle-gen-")
    tables = {"customer_orders": orders, "runner_orders": runs, "runners": RUNNERS,
              "pizza_names": NAMES, "pizza_recipes": RECIPES, "pizza_toppings": TOPPINGS,
              "purchases": PURCHASES, "menu": MENU, "members": MEMBERS}
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    con = duck_views(folder, tuple(tables))
    try:
        for name in reference_sql.names():
            fn = job(name)
            if fn is None or name in LOYALTY_ONLY:
                continue
            cursor = con.execute(reference_sql.load(name))
            expected = cursor.fetchall()
            result = fn(spark, folder)
            assert result.columns == [d[0] for d in cursor.description], name
            try:
                assert_same_rows([tuple(r) for r in result.collect()], expected)
            except AssertionError as failure:
                raise AssertionError(f"{name}: {failure}") from failure
    finally:
        con.close()
