"""Data-quality reports: column profiles, duplicates, conflicts and orphans.

Every profile is a single aggregation pass per table; the per-column
results are laid out as rows with ``inline`` instead of one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

SENTINELS = ("null", "NaN")


def _untrimmed(c: Column) -> Column:
    return c != F.regexp_replace(c, r"^\s+|\s+$", "")


def column_profile(df: DataFrame, table_name: str, stage: str | None = None,
                   sentinels: tuple[str, ...] = SENTINELS, with_text_checks: bool = False) -> DataFrame:
    """One row per column: type, rows, NULLs, blanks ('' exactly) and sentinel
    texts (exact, case-sensitive). Non-text columns have 0 blanks and sentinels.

    ``with_text_checks`` adds ``n_untrimmed`` (text with leading or trailing
    white space) and ``n_distinct`` (exact distinct non-NULL values).
    """
    aggs, layout = [F.count(F.lit(1)).alias("n_rows")], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, T.StringType)
        aggs.append(F.count_if(c.isNull()).alias(f"null_{i}"))
        if is_text:
            aggs += [F.count_if(c == F.lit("")).alias(f"blank_{i}"),
                     F.count_if(c.isin(*sentinels)).alias(f"sentinel_{i}")]
        if with_text_checks:
            if is_text:
                aggs.append(F.count_if(_untrimmed(c)).alias(f"untrimmed_{i}"))
            aggs.append(F.count_distinct(c).alias(f"distinct_{i}"))
        zero = F.lit(0).cast("long")
        entry = [F.lit(field.name).alias("column_name"),
                 F.lit(field.dataType.simpleString()).alias("data_type"),
                 F.col("n_rows"), F.col(f"null_{i}").alias("n_null"),
                 (F.col(f"blank_{i}") if is_text else zero).alias("n_blank"),
                 (F.col(f"sentinel_{i}") if is_text else zero).alias("n_sentinel")]
        if with_text_checks:
            entry += [(F.col(f"untrimmed_{i}") if is_text else zero).alias("n_untrimmed"),
                      F.col(f"distinct_{i}").alias("n_distinct")]
        layout.append(F.struct(*entry))
    profile = df.agg(*aggs).select(F.inline(F.array(*layout)))
    head = [F.lit(table_name).alias("table_name")]
    if stage is not None:
        head.append(F.lit(stage).alias("stage"))
    return profile.select(*head, "*")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, repeats and keys (first column) with differing rows."""
    key = df.columns[0]
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("variants"),
                                             F.sum("copies").alias("copies"))
    totals = per_key.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
                         F.coalesce(F.sum("variants"), F.lit(0)).cast("long").alias("distinct_rows"),
                         F.count_if(F.col("variants") > 1).alias("conflicting_keys"))
    return totals.select(
        F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.lit(key).alias("key_column"), "conflicting_keys")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equals NULL, text compared exactly)."""
    return df.distinct()


def conflicting_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys carrying more than one distinct row, with the number of distinct rows."""
    return (df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("distinct_rows") > 1))


def orphan_keys(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                customer_orders: DataFrame, runner_orders: DataFrame, runners: DataFrame,
                pizza_names: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """(check_name, key, rows): keys of each relation without a partner, with
    the number of offending rows behind each key.

    NULL keys are not violations except in ``purchase_not_member`` (customer
    ids are never NULL there).
    """
    def check(name: str, rows: DataFrame, key: str, other: DataFrame, other_key: str,
              distinct: bool = False) -> DataFrame:
        keys = rows.select(F.col(key).alias("k"))
        if name != "purchase_not_member":
            keys = keys.filter(F.col("k").isNotNull())
        # Both sides are counted together: a key holding many rows is one row by the time it is
        # shuffled, and a task holds each key once, where a join would hash and sort both sides.
        partners = other.select(F.col(other_key).alias("k"), F.lit(0).alias("own")).where("k is not null")
        grouped = (keys.withColumn("own", F.lit(1)).unionByName(partners)
                   .groupBy("k").agg(F.sum("own").alias("rows"), F.min("own").alias("alone"))
                   .where("alone = 1").drop("alone"))
        if distinct:
            grouped = grouped.withColumn("rows", F.lit(1).cast("long"))
        return grouped.select(F.lit(name).alias("check_name"),
                              F.col("k").cast("string").alias("key"), "rows")

    return union_all([
        check("purchase_unknown_product", purchases, "product_id", menu, "product_id"),
        check("purchase_not_member", purchases, "customer_id", members, "customer_id"),
        check("member_without_purchase", members, "customer_id", purchases, "customer_id", True),
        check("item_unknown_pizza", customer_orders, "pizza_id", pizza_names, "pizza_id"),
        check("pizza_without_recipe", pizza_names, "pizza_id", pizza_recipes, "pizza_id", True),
        check("order_without_delivery", customer_orders, "order_id", runner_orders, "order_id", True),
        check("delivery_without_order", runner_orders, "order_id", customer_orders, "order_id"),
        check("delivery_unknown_runner", runner_orders, "runner_id", runners, "runner_id"),
    ])


CHECKS = ("purchase_unknown_product", "purchase_not_member", "member_without_purchase",
          "item_unknown_pizza", "pizza_without_recipe", "order_without_delivery",
          "delivery_without_order", "delivery_unknown_runner")


def integrity_counts(orphans: DataFrame) -> DataFrame:
    """Violations per check, 0 for checks without offending keys."""
    spark = orphans.sparkSession
    names = spark.createDataFrame([(c,) for c in CHECKS], "check_name string")
    counts = orphans.groupBy("check_name").agg(F.sum("rows").cast("long").alias("violations"))
    return (names.join(counts, "check_name", "left")
            .select("check_name", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))
