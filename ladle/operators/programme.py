"""How customers come to the loyalty programme, and what it does for sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ladle.operators.loyalty import upsert_members


def last_contact_before_purchase(purchases: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every purchase with the customer's last programme contact on an earlier day.

    Of several contacts on that day, the one with the smallest channel counts; an empty channel only
    if there is no other text, and NULL only if there is no text at all. A contact on the day of the
    purchase does not count.

    The search runs over one row for each day on which a customer bought or was contacted. Even the
    busiest customer has no more of them than the calendar has days. The found contacts are joined to the
    purchases by customer and day.
    """
    # Sorts texts first, then '', then NULL.
    choice = F.struct(F.coalesce((F.col("channel") == "").cast("int"), F.lit(2)).alias("nth"), "channel")
    by_day = (contacts.filter(F.col("contact_date").isNotNull())
              .groupBy("customer_id", F.col("contact_date").alias("day"))
              .agg(F.min(choice).getField("channel").alias("channel"))
              .withColumn("contact", F.struct(F.col("day").alias("contact_date"), "channel")))
    bought = (purchases.filter(F.col("order_date").isNotNull())
              .select("customer_id", F.col("order_date").alias("day")).distinct())
    earlier = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    found = (bought.withColumn("bought", F.lit(True))
             .unionByName(by_day.drop("channel"), allowMissingColumns=True)
             .withColumn("day", F.unix_date("day"))
             .select("customer_id", "day", "bought", F.last("contact", ignorenulls=True).over(earlier).alias("contact"))
             .filter(F.col("bought") & F.col("contact").isNotNull())
             .select("customer_id", F.date_from_unix_date("day").alias("order_date"), "contact.*"))
    return (purchases.join(found, ["customer_id", "order_date"], "left")
            .select("customer_id", "order_date", "product_id", "contact_date", "channel",
                    F.datediff("order_date", "contact_date").alias("days_since_contact")))


def time_to_join_curve(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """The share of customers who have not joined by each number of days after their first purchase.

    Customers who have not joined yet count as long as they were followed, to the last day of
    purchases (the product-limit estimate). Those who joined before they first bought are left out.
    """
    first = (purchases.filter(F.col("order_date").isNotNull())
             .groupBy("customer_id").agg(F.min("order_date").alias("start")))
    end = F.broadcast(purchases.agg(F.max("order_date").alias("end")))  # one row
    joined = F.coalesce(F.col("join_date") <= F.col("end"), F.lit(False))
    followed = (first.join(upsert_members(members), "customer_id", "left").join(end)
                .filter(F.col("join_date").isNull() | (F.col("join_date") >= F.col("start")))
                .select(F.datediff(F.when(joined, F.col("join_date")).otherwise(F.col("end")), "start")
                        .alias("days"), joined.alias("has_joined")))
    # One row for each number of days from here on, so the windows hold no more than the calendar does.
    per_day = followed.groupBy("days").agg(F.count(F.lit(1)).alias("left"),
                                           F.count_if("has_joined").alias("joined"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_day.withColumn("at_risk", F.sum("left").over(longer)).filter(F.col("joined") > 0)
            .select("days", "at_risk", "joined",
                    F.product(1 - F.col("joined") / F.col("at_risk")).over(so_far).alias("share_not_joined")))
