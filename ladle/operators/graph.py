"""Connected components of products linked by co-purchase.

Two products are linked when one customer bought both on the same day. To
avoid emitting every pair of a basket, each basket links its products to the
basket's smallest product only (a star); stars connect exactly the same
products as all pairs would. Components are then found by iterative
minimum-label propagation over the product graph, one join and one
aggregation per round, with the labels checkpointed each round so that the
lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ladle.session import ensure_checkpoint_dir
from ladle.sources.publish import stage


def co_purchase_edges(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """(src, dst) star edges between menu products sharing a basket (customer, day).

    Each basket's distinct products are gathered in one aggregation (a set
    bounded by the menu, combined map-side); every product then links to the
    basket's smallest one.
    """
    baskets = (purchases.filter(F.col("order_date").isNotNull())
               .join(menu.select("product_id"), "product_id", "left_semi")
               .groupBy("customer_id", "order_date")
               .agg(F.collect_set("product_id").alias("products")))
    return (baskets.select(F.explode("products").alias("src"), F.array_min("products").alias("dst"))
            .filter(F.col("src") != F.col("dst")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest node id reachable from each node.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = links.checkpoint(eager=True)
    labels = nodes.select("id", F.col("id").alias("component")).checkpoint(eager=True)
    while True:
        offered = (links.join(labels.withColumnRenamed("id", "dst"), "dst")
                   .select(F.col("src").alias("id"), "component"))
        updated = (labels.unionByName(offered).groupBy("id")
                   .agg(F.min("component").alias("component"))
                   .join(labels.select("id"), "id", "left_semi"))
        updated = updated.checkpoint(eager=True)
        changed = (updated.alias("n").join(labels.alias("o"), "id")
                   .filter(F.col("n.component") != F.col("o.component")))
        stable = changed.isEmpty()
        labels = updated
        if stable:
            return labels


def co_purchase_components(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Component (smallest reachable product id) and its size for every menu product."""
    nodes = menu.select(F.col("product_id").alias("id")).distinct()
    labels = connected_components(nodes, co_purchase_edges(purchases, menu))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").alias("product_id"), "component", "component_size"))


def product_pair_rules(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Support, confidence and lift of every two menu products that share a basket.

    A basket is what one customer bought on one day. Equal baskets are counted
    first; each is a set of menu products, so its pairs are bounded by the menu.
    """
    baskets = (purchases.filter(F.col("order_date").isNotNull())
               .join(menu.select("product_id"), "product_id", "left_semi")
               .groupBy("customer_id", "order_date")
               .agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    kinds = stage(baskets.groupBy("products").agg(F.count(F.lit(1)).alias("n")))
    shared = stage(kinds.select("products", "n", F.explode("products").alias("product_id"))
                   .select("n", "product_id", F.explode("products").alias("other_product_id"))
                   .groupBy("product_id", "other_product_id").agg(F.sum("n").alias("baskets_both")))
    single = shared.filter(F.col("product_id") == F.col("other_product_id"))
    own = (single.join(menu, "product_id")
           .select("product_id", "product_name", F.col("baskets_both").alias("own")))
    other = own.toDF("other_product_id", "other_product_name", "others")
    total = kinds.agg(F.sum("n").alias("total"))  # one row
    confidence = F.col("baskets_both") / F.col("own")
    return (shared.filter(F.col("product_id") != F.col("other_product_id"))
            .join(own, "product_id").join(other, "other_product_id").join(F.broadcast(total))
            .select("product_id", "other_product_id", "product_name", "other_product_name", "baskets_both",
                    (F.col("baskets_both") / F.col("total")).alias("support"), confidence.alias("confidence"),
                    (confidence / (F.col("others") / F.col("total"))).alias("lift")))
