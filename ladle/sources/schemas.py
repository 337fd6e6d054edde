"""Declared schemas of the source tables.

Keys are never enforced by the feeds, so every column is nullable. Runner
fields stay raw text here; ``ladle.operators.cleaning`` types them.
"""

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.IntegerType()),
])

MENU = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.IntegerType()),
])

MEMBERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("join_date", T.DateType()),
])

PROGRAMME_CONTACTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("contact_date", T.DateType()),
    T.StructField("channel", T.StringType()),
])

TAKEAWAY_ITEMS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.IntegerType()),
])

CUSTOMER_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("pizza_id", T.IntegerType()),
    T.StructField("exclusions", T.StringType()),
    T.StructField("extras", T.StringType()),
    T.StructField("order_time", T.TimestampNTZType()),
])

RUNNER_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("runner_id", T.LongType()),
    T.StructField("pickup_time", T.StringType()),
    T.StructField("distance", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("cancellation", T.StringType()),
])

RUNNERS = T.StructType([
    T.StructField("runner_id", T.LongType()),
    T.StructField("registration_date", T.DateType()),
])

PIZZA_NAMES = T.StructType([
    T.StructField("pizza_id", T.IntegerType()),
    T.StructField("pizza_name", T.StringType()),
])

PIZZA_RECIPES = T.StructType([
    T.StructField("pizza_id", T.IntegerType()),
    T.StructField("toppings", T.StringType()),
])

PIZZA_TOPPINGS = T.StructType([
    T.StructField("topping_id", T.IntegerType()),
    T.StructField("topping_name", T.StringType()),
])

# Cleaned runner_orders: typed pickup time and measures.
CLEAN_DELIVERIES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("runner_id", T.LongType()),
    T.StructField("pickup_time", T.TimestampNTZType()),
    T.StructField("distance", T.DecimalType(12, 2)),
    T.StructField("duration", T.DecimalType(12, 2)),
    T.StructField("cancellation", T.StringType()),
])

SCHEMAS = {
    "purchases": PURCHASES,
    "menu": MENU,
    "members": MEMBERS,
    "programme_contacts": PROGRAMME_CONTACTS,
    "takeaway_items": TAKEAWAY_ITEMS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}

LOYALTY_TABLES = ("purchases", "menu", "members")
DELIVERY_TABLES = ("customer_orders", "runner_orders", "runners", "pizza_names",
                   "pizza_recipes", "pizza_toppings")
