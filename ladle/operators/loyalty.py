"""Customer and loyalty-programme analytics over purchases, menu and members.

Purchases are the fact table: one row per item bought, identical rows being
separate items. Customer ids are compared as exact text.

Skew: one house account can hold a large share of purchases. Aggregations run
with map-side partial aggregation, and the member-level questions work on
``member_item_counts``, where identical purchase rows are first collapsed into
one row with a count; a single customer then contributes at most one row per
day and product to any shuffle or window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ladle.functions.rows import repeat_rows

# Points earned per currency unit spent, and the products (exact names) whose
# points are multiplied, with their multiplier.
POINTS_PER_UNIT = 10
SUSHI_BONUS = {"sushi": 2}


def priced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with their menu name and price; NULL or unknown products drop out."""
    return purchases.join(menu.select("product_id", "product_name", "price"), "product_id")


def membership_flag(order_date: Column, join_date: Column) -> Column:
    """'X' when bought on or after joining, '' otherwise (including NULL dates)."""
    return F.when(order_date >= join_date, F.lit("X")).otherwise(F.lit(""))


def product_multiplier(product_name: Column, multipliers: dict[str, int]) -> Column:
    """Points multiplier of a product name (exact match), 1 when not listed."""
    expr = F.lit(1)
    for name, factor in multipliers.items():
        expr = F.when(product_name == F.lit(name), F.lit(factor)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- per customer

def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of every priced item per customer; NULL prices are skipped."""
    return (priced_purchases(purchases, menu)
            .groupBy("customer_id")
            .agg(F.sum("price").cast("long").alias("total_spent")))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase dates per customer (0 when all are NULL)."""
    return (purchases.groupBy("customer_id")
            .agg(F.count_distinct("order_date").cast("long").alias("visited_days")))


def purchase_order_key(order_date: Column, product_id: Column) -> Column:
    """One long that sorts purchases by date (undated last), then product id.

    Bits 62 and up hold the undated flag, bits 32-61 the day number and bits
    0-31 the product id, each offset to be non-negative.
    """
    undated = order_date.isNull().cast("long")
    day = F.coalesce(F.datediff(order_date, F.lit("1970-01-01").cast("date")), F.lit(0)).cast("long")
    return (undated * F.lit(1 << 62) + (day + F.lit(1 << 28)) * F.lit(1 << 32)
            + (product_id.cast("long") + F.lit(1 << 31)))


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per customer: the earliest dated item (NULL dates last), ties
    broken by the lowest product id.

    The minimum of a single long key is a hash aggregate combined map-side,
    so a large customer never lands whole on one task; the product name is
    looked up from the menu afterwards.
    """
    menu_names = menu.select("product_id", "product_name")
    first = (purchases.join(menu_names.select("product_id"), "product_id", "left_semi")
             .groupBy("customer_id")
             .agg(F.min(purchase_order_key(F.col("order_date"), F.col("product_id"))).alias("key")))
    chosen = first.select("customer_id",
                          ((F.col("key") % F.lit(1 << 32)) - F.lit(1 << 31)).cast("int").alias("product_id"))
    return chosen.join(menu_names, "product_id").select(
        "customer_id", "product_name", F.lit(1).cast("long").alias("item_order"))


def product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items bought per product name over all customers."""
    return (priced_purchases(purchases, menu).groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("order_count")))


def top_product(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most bought product names; ties go to the smaller name."""
    return (product_counts(purchases, menu)
            .orderBy(F.desc("order_count"), F.asc("product_name")).limit(k))


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought product names, keeping ties.

    The window runs on (customer, name) counts, so its partitions hold at most
    one row per product name.
    """
    counts = (priced_purchases(purchases, menu)
              .groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("order_count")))
    by_count = Window.partitionBy("customer_id").orderBy(F.desc("order_count"))
    return (counts.withColumn("rank", F.rank().over(by_count).cast("long"))
            .filter(F.col("rank") == 1))


def top_spenders(purchases: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend, ties by customer id, ranked 1..k."""
    top = (customer_spend(purchases, menu).filter(F.col("total_spent").isNotNull())
           .orderBy(F.desc("total_spent"), F.asc("customer_id")).limit(k))
    # The window sorts the k rows kept by the limit, never the full table.
    order = Window.orderBy(F.desc("total_spent"), F.asc("customer_id"))
    return top.select(F.row_number().over(order).alias("rank"), "customer_id", "total_spent")


def visit_gaps(purchases: DataFrame) -> DataFrame:
    """Days since the customer's previous visit day, for every visit day.

    Visit days are deduplicated first, so a window partition holds at most one
    row per calendar day of that customer.
    """
    days = (purchases.filter(F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    previous = F.lag("order_date").over(by_day)
    return days.select(
        "customer_id", "order_date",
        F.row_number().over(by_day).alias("visit_number"),
        F.datediff(F.col("order_date"), previous).alias("days_since_previous"))


def monthly_customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and spend per customer and calendar month (dated, priced rows)."""
    return (priced_purchases(purchases, menu)
            .filter(F.col("order_date").isNotNull())
            .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("long").alias("spend")))


# ------------------------------------------------------------ member staging

def member_item_counts(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                       members_only: bool = True) -> DataFrame:
    """Priced purchases of members in a compact form, flagged by join date.

    One row per (customer, date, product, member row) with ``n_items``, the
    number of identical purchase rows. Each members row joins separately, so
    a customer enrolled twice sees every purchase twice. With
    ``members_only=False`` customers without a member row keep their
    purchases with a NULL join date, and member rows with NULL dates count.

    Columns: customer_id, order_date, product_id, product_name, price,
    join_date, membership, n_items.
    """
    items = (purchases.groupBy("customer_id", "order_date", "product_id")
             .agg(F.count(F.lit(1)).alias("n_items")))
    priced = items.join(menu.select("product_id", "product_name", "price"), "product_id")
    enrolled = members.select("customer_id", "join_date")
    if members_only:
        joined = priced.join(enrolled.filter(F.col("join_date").isNotNull()), "customer_id")
    else:
        joined = priced.join(enrolled, "customer_id", "left")
    return joined.select(
        "customer_id", "order_date", "product_id", "product_name", "price", "join_date",
        membership_flag(F.col("order_date"), F.col("join_date")).alias("membership"),
        "n_items")


def member_sales(member_counts: DataFrame) -> DataFrame:
    """One row per purchased item and member row, as staged for the member questions."""
    return repeat_rows(
        member_counts.select("customer_id", "order_date", "product_name", "price",
                             "join_date", "membership", "n_items"),
        "n_items")


def _rows_on_first_date(rows: DataFrame, date_order: Column) -> DataFrame:
    """Every item of each customer on the date that sorts first by ``date_order``.

    Items are first collapsed to (customer, date, product) counts, so a window
    partition holds at most one row per day and product of one customer, and
    the rank filter lets Spark keep only each customer's first date before
    the shuffle.
    """
    per_day = (rows.groupBy("customer_id", "order_date", "product_name")
               .agg(F.sum("n_items").alias("n_items")))
    by_date = Window.partitionBy("customer_id").orderBy(date_order)
    first = per_day.withColumn("purchase_order", F.rank().over(by_date)).filter(F.col("purchase_order") == 1)
    return repeat_rows(
        first.select("customer_id", "product_name", "order_date",
                     F.col("purchase_order").cast("long"), "n_items"),
        "n_items")


def first_after_join(member_counts: DataFrame) -> DataFrame:
    """Every item bought on each member's first purchase date on or after joining."""
    after = member_counts.filter(F.col("membership") == "X")
    return _rows_on_first_date(after, F.col("order_date").asc_nulls_last())


def last_before_join(member_counts: DataFrame) -> DataFrame:
    """Every item bought on the last purchase date before joining.

    An undated purchase ranks as the latest, as a descending sort with NULLs
    first would place it.
    """
    before = member_counts.filter(F.col("membership") == "")
    return _rows_on_first_date(before, F.col("order_date").desc_nulls_first())


def spend_before_join(member_counts: DataFrame) -> DataFrame:
    """Spend and item count per member before joining (undated items included)."""
    return (member_counts.filter(F.col("membership") == "")
            .groupBy("customer_id")
            .agg(F.sum(F.col("price") * F.col("n_items")).cast("long").alias("total_spent"),
                 F.sum("n_items").cast("long").alias("total_items")))


def loyalty_points(member_counts: DataFrame, rate: int = POINTS_PER_UNIT,
                   multipliers: dict[str, int] | None = None) -> DataFrame:
    """Points per customer: price x rate x product multiplier, summed over all
    staged rows, purchases before joining included."""
    multipliers = SUSHI_BONUS if multipliers is None else multipliers
    points = (F.col("price") * F.lit(rate) * product_multiplier(F.col("product_name"), multipliers)
              * F.col("n_items"))
    return (member_counts.groupBy("customer_id")
            .agg(F.sum(points).cast("long").alias("total_points")))


def cumulative_member_points(member_counts: DataFrame, rate: int = POINTS_PER_UNIT,
                             multipliers: dict[str, int] | None = None) -> DataFrame:
    """Running total of each member's points at the end of every month they bought.

    The window runs over one row per (customer, month).
    """
    multipliers = SUSHI_BONUS if multipliers is None else multipliers
    points = F.coalesce(F.col("price") * F.lit(rate)
                        * product_multiplier(F.col("product_name"), multipliers), F.lit(0))
    monthly = (member_counts.filter(F.col("order_date").isNotNull())
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum(points * F.col("n_items")).cast("long").alias("month_points")))
    running = (Window.partitionBy("customer_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_points",
                              F.sum("month_points").over(running).cast("long"))


def first_week_sales(member_counts: DataFrame, days: int = 7,
                     before: str | dt.date = "2021-02-01") -> DataFrame:
    """Member items per customer, day, product and price before the cutoff,
    flagged 'X' from the join date to join date + ``days`` - 1 inclusive."""
    cutoff = F.lit(str(before)).cast("date")
    in_week = F.col("order_date").between(F.col("join_date"),
                                          F.date_add(F.col("join_date"), days - 1))
    return (member_counts.filter(F.col("order_date") < cutoff)
            .groupBy("customer_id", "order_date", "product_name", "price", "join_date")
            .agg(F.sum("n_items").cast("long").alias("order_count"))
            .select("customer_id", "order_date", "product_name", "price", "order_count",
                    F.when(in_week, F.lit("X")).otherwise(F.lit("")).alias("within_first_week")))


def first_week_points(week_sales: DataFrame, rate: int = POINTS_PER_UNIT,
                      multipliers: dict[str, int] | None = None, promo: int = 2) -> DataFrame:
    """Points when every item earns ``promo``x in the first week; the promotion
    and the product bonus do not stack (the larger applies)."""
    multipliers = SUSHI_BONUS if multipliers is None else multipliers
    factor = F.greatest(
        F.when(F.col("within_first_week") == "X", F.lit(promo)).otherwise(F.lit(1)),
        product_multiplier(F.col("product_name"), multipliers))
    points = F.col("price") * F.col("order_count") * F.lit(rate) * factor
    return week_sales.groupBy("customer_id").agg(F.sum(points).cast("long").alias("total_points"))


# ------------------------------------------------------------ member table

def upsert_members(members: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per customer with the earliest non-NULL join date.

    Merging with an ``existing`` member table keeps the earlier of the stored
    and incoming dates, so the result does not depend on batch order.
    """
    rows = members.select("customer_id", "join_date")
    if existing is not None:
        rows = existing.select("customer_id", "join_date").unionByName(rows)
    return rows.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def customer_loyalty_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                             rate: int = POINTS_PER_UNIT,
                             multipliers: dict[str, int] | None = None) -> DataFrame:
    """One row per purchasing customer: spend, visit days, favourite product,
    earliest join date, membership and points (each purchase counted once)."""
    multipliers = SUSHI_BONUS if multipliers is None else multipliers
    priced = purchases.join(menu.select("product_id", "product_name", "price"),
                            "product_id", "left")
    points = F.col("price") * F.lit(rate) * product_multiplier(F.col("product_name"), multipliers)
    base = priced.groupBy("customer_id").agg(
        F.sum("price").cast("long").alias("total_spent"),
        F.count_distinct("order_date").cast("long").alias("visited_days"),
        F.sum(points).cast("long").alias("total_points"))
    counts = (priced_purchases(purchases, menu).groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("order_count")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("order_count"), F.asc("product_name"))
    favourite = (counts.withColumn("pick", F.row_number().over(best)).filter(F.col("pick") == 1)
                 .select("customer_id", F.col("product_name").alias("favourite_product")))
    joined = (members.filter(F.col("join_date").isNotNull()).groupBy("customer_id")
              .agg(F.min("join_date").alias("join_date")))
    return (base.join(favourite, "customer_id", "left").join(joined, "customer_id", "left")
            .select("customer_id", "total_spent", "visited_days", "favourite_product",
                    "join_date", F.col("join_date").isNotNull().alias("is_member"),
                    "total_points"))


def member_spend_uplift(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Mean spend per visit day before and after joining, per member.

    Members come from ``upsert_members`` (earliest non-NULL join date);
    customers whose join dates are all NULL are not members here.
    """
    enrolled = upsert_members(members).filter(F.col("join_date").isNotNull())
    daily = (priced_purchases(purchases, menu).filter(F.col("order_date").isNotNull())
             .groupBy("customer_id", "order_date")
             .agg(F.sum("price").alias("day_spend")))
    before = F.col("order_date") < F.col("join_date")
    stats = (daily.join(enrolled, "customer_id").groupBy("customer_id").agg(
        F.count_if(before).alias("days_before"),
        F.count_if(~before).alias("days_after"),
        F.sum(F.when(before, F.col("day_spend"))).cast("long").alias("spend_before"),
        F.sum(F.when(~before, F.col("day_spend"))).cast("long").alias("spend_after")))
    mean_before = F.when(F.col("days_before") > 0, F.col("spend_before") / F.col("days_before"))
    mean_after = F.when(F.col("days_after") > 0, F.col("spend_after") / F.col("days_after"))
    return (stats.withColumn("mean_before", mean_before.cast("double"))
            .withColumn("mean_after", mean_after.cast("double"))
            .withColumn("uplift", F.col("mean_after") - F.col("mean_before")))


def join_month_cohort_activity(purchases: DataFrame, menu: DataFrame,
                               members: DataFrame) -> DataFrame:
    """Members grouped by join month: active members and spend per month since joining."""
    enrolled = (upsert_members(members).filter(F.col("join_date").isNotNull())
                .withColumn("cohort", F.trunc("join_date", "month")))
    sizes = enrolled.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = ((F.year("month") * 12 + F.month("month"))
             - (F.year("join_date") * 12 + F.month("join_date")))
    # Spend per customer and month first: one row per active month of a
    # customer reaches the join with the member table.
    monthly = (priced_purchases(purchases, menu).filter(F.col("order_date").isNotNull())
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("price").alias("spend")))
    activity = (monthly.join(enrolled, "customer_id")
                .groupBy("cohort", since.cast("int").alias("months_since_join"))
                .agg(F.count(F.lit(1)).alias("active_members"),
                     F.sum("spend").cast("long").alias("spend")))
    return activity.join(sizes, "cohort").select(
        "cohort", "months_since_join", "cohort_size", "active_members", "spend")


def product_revenue_by_month(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items, revenue and distinct buyers per product name and calendar month."""
    return (priced_purchases(purchases, menu).filter(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("month"), "product_name")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("long").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers")))


def monthly_retention(purchases: DataFrame) -> DataFrame:
    """Per calendar month: customers buying, those new that month, those who
    also bought the month before, and that share of the previous month's buyers.

    Works on distinct (customer, month) pairs; the window over a customer's
    months holds at most one row per calendar month.
    """
    active = (purchases.filter(F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    by_month = Window.partitionBy("customer_id").orderBy("month")
    flagged = active.select(
        "month",
        (F.row_number().over(by_month) == 1).alias("is_new"),
        (F.lag("month").over(by_month) == F.add_months("month", -1)).alias("was_active"))
    per_month = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("is_new")).alias("new_customers"),
        F.count_if(F.col("was_active")).alias("retained_customers"))
    earlier = per_month.select(F.add_months("month", 1).alias("month"),
                               F.col("active_customers").alias("previous_active"))
    return (per_month.join(earlier, "month", "left")
            .withColumn("retention_rate", F.col("retained_customers") / F.col("previous_active"))
            .drop("previous_active"))


def spend_per_visit_by_status(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Visit days, items and spend by membership status on the day of the
    visit: 'non_member', 'before_joining' or 'after_joining' (earliest join
    date per customer), with mean spend and items per visit day.

    Purchases are first reduced to one row per customer and day.
    """
    enrolled = upsert_members(members).filter(F.col("join_date").isNotNull())
    daily = (priced_purchases(purchases, menu).filter(F.col("order_date").isNotNull())
             .groupBy("customer_id", "order_date")
             .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("spend")))
    status = (F.when(F.col("join_date").isNull(), F.lit("non_member"))
              .when(F.col("order_date") < F.col("join_date"), F.lit("before_joining"))
              .otherwise(F.lit("after_joining")))
    return (daily.join(enrolled, "customer_id", "left").groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).alias("visit_days"), F.sum("items").cast("long").alias("items"),
                 F.sum("spend").cast("long").alias("spend"))
            .withColumn("spend_per_visit", F.col("spend") / F.col("visit_days"))
            .withColumn("items_per_visit", F.col("items") / F.col("visit_days")))


def _typed_alike(code: Column) -> Column:
    """A customer code without outer white space and with a-z as A-Z."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_replace(code, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), letters, letters.upper())


def recover_member_purchases(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases under mistyped customer codes, with the member each code fits.

    A code is mistyped if no member has it, but some have it but for case and outer white
    space. ``customer_id`` is NULL if it fits several of them (``candidates``).
    """
    enrolled = members.filter(F.col("join_date").isNotNull()).select("customer_id").distinct()
    fits = (enrolled.groupBy(_typed_alike(F.col("customer_id")).alias("alike"))
            .agg(F.count(F.lit(1)).alias("candidates"), F.min("customer_id").alias("member")))
    points = F.col("price") * POINTS_PER_UNIT * product_multiplier(F.col("product_name"), SUSHI_BONUS)
    # Summed up by customer at once, so that a task holds a row per customer and not one per product too.
    bought = (purchases.join(menu.withColumn("known", F.lit(1)), "product_id", "left")
              .groupBy("customer_id")
              .agg(F.count("known").alias("items"), F.sum("price").alias("total_spent"),
                   F.sum(points).cast("long").alias("total_points"))
              # An anti join would be moved before the sums, and sort all purchases.
              .join(enrolled.withColumn("exact", F.lit(True)), "customer_id", "left").where("exact is null"))
    return (bought.withColumn("alike", _typed_alike(F.col("customer_id"))).join(fits, "alike")
            .select(F.col("customer_id").alias("typed_id"),
                    F.when(F.col("candidates") == 1, F.col("member")).alias("customer_id"),
                    "candidates", "items", "total_spent", "total_points"))
