"""Small hand-checkable inputs built in the tests.

Loyalty: three customers (A, B, C), fifteen items, a three-item menu and two
members. Delivery: ten orders of fourteen pizzas, their runner rows with
every missing-value spelling, four runners and two pizza names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ladle.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def sales_rows() -> list[tuple]:
    a = [("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 2),
         ("A", D(2021, 1, 10), 3), ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3)]
    b = [("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 4), 1),
         ("B", D(2021, 1, 11), 1), ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3)]
    c = [("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3)]
    return a + b + c


MENU_ROWS = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBER_ROWS = [("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))]


def loyalty(spark: SparkSession, sales=None, menu=None, members=None):
    return (frame(spark, "purchases", sales if sales is not None else sales_rows()),
            frame(spark, "menu", menu if menu is not None else MENU_ROWS),
            frame(spark, "members", members if members is not None else MEMBER_ROWS))


ORDER_ROWS = [
    (1, 101, 1, "", "", T(2020, 1, 1, 18, 5, 2)),
    (2, 101, 1, "", "", T(2020, 1, 1, 19, 0, 52)),
    (3, 102, 1, "", "", T(2020, 1, 2, 12, 51, 23)),
    (3, 102, 2, "", None, T(2020, 1, 2, 12, 51, 23)),
    (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
    (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
    (4, 103, 2, "4", "", T(2020, 1, 4, 13, 23, 46)),
    (5, 104, 1, "null", "1", T(2020, 1, 8, 21, 0, 29)),
    (6, 101, 2, "null", "null", T(2020, 1, 8, 21, 3, 13)),
    (7, 105, 2, "null", "1", T(2020, 1, 8, 21, 20, 29)),
    (8, 102, 1, "null", "null", T(2020, 1, 9, 23, 54, 33)),
    (9, 103, 1, "4", "1, 5", T(2020, 1, 10, 11, 22, 59)),
    (10, 104, 1, "null", "null", T(2020, 1, 11, 18, 34, 49)),
    (10, 104, 1, "2, 6", "1, 4", T(2020, 1, 11, 18, 34, 49)),
]

RUNNER_ORDER_ROWS = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-02 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]

RUNNER_ROWS = [(1, D(2021, 1, 1)), (2, D(2021, 1, 3)), (3, D(2021, 1, 8)), (4, D(2021, 1, 15))]
PIZZA_NAME_ROWS = [(1, "Meatlovers"), (2, "Vegetarian")]
RECIPE_ROWS = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
TOPPING_ROWS = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"),
                (6, "Mushrooms"), (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"),
                (11, "Tomatoes"), (12, "Tomato Sauce")]


def delivery(spark: SparkSession, orders=None, runs=None):
    return (frame(spark, "customer_orders", orders if orders is not None else ORDER_ROWS),
            frame(spark, "runner_orders", runs if runs is not None else RUNNER_ORDER_ROWS))
