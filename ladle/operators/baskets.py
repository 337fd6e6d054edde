"""Sets of products that are ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, functions as F

from ladle.sources.publish import stage


def frequent_product_sets(items: DataFrame, menu: DataFrame, smallest: int = 3, least_baskets: int = 5,
                          one_in: int = 1000) -> DataFrame:
    """Sets of ``smallest`` or more menu products that are together on enough receipts.

    Enough is ``least_baskets`` and one in ``one_in`` of all baskets. A basket is a receipt with its
    different menu products. Sets are grown from frequent smaller ones only (FP-growth), with the
    baskets dealt out by product, so that no task looks at sets that cannot be frequent.
    """
    baskets = stage(items.join(menu.select("product_id"), "product_id", "left_semi")
                    .groupBy("receipt_id").agg(F.collect_set("product_id").alias("items")))
    total = baskets.count()
    needed = max(least_baskets, -(-total // one_in))
    # Half a basket below the limit, so that rounding cannot lose a set.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(total, 1)))
    sets = stage(growth.fit(baskets).freqItemsets)
    shares = F.broadcast(sets.filter(F.size("items") == 1).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("items")[0], F.col("freq") / total))).alias("shares")))  # as long as the menu
    expected = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.element_at("shares", item))
    support = F.col("freq") / total
    return (sets.filter((F.size("items") >= smallest) & (F.col("freq") >= needed)).join(shares)
            .select(F.array_join(F.sort_array("items"), ",").alias("product_ids"), F.size("items").alias("set_size"),
                    F.col("freq").alias("baskets"), support.alias("support"), (support / expected).alias("lift")))
