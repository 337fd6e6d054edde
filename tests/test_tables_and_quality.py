"""Loading with declared schemas, publishing, profiles and integrity reports."""

from __future__ import annotations

import os
import tempfile

import pytest

from ladle.operators import quality
from ladle.plans.quality_jobs import publish_sources
from ladle.sources.publish import publish_table
from ladle.sources.schemas import MEMBERS
from ladle.sources.tables import SchemaMismatch, load_typed
from tests.conftest import data_dir
from tests.plans_util import physical_plan
from tests.samples import delivery, frame


def rows(df):
    return [tuple(r) for r in df.collect()]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ladle-test-")


def test_publish_replaces_on_rerun(spark):
    target = scratch()
    first = rows(publish_sources(spark, data_dir("sf0.001"), target, ("purchases", "menu", "members")))
    second = rows(publish_sources(spark, data_dir("sf0.001"), target, ("purchases", "menu", "members")))
    assert first == second
    assert all(r[1] == r[2] for r in first)


def test_missing_or_mistyped_column_fails_before_writing(spark):
    folder = scratch()
    spark.createDataFrame([("A",)], "customer_id string").write.parquet(f"{folder}/members.parquet")
    with pytest.raises(SchemaMismatch):
        load_typed(spark, f"{folder}/members.parquet", MEMBERS)
    spark.createDataFrame([("A", "2021-01-01")], "customer_id string, join_date string") \
        .write.parquet(f"{folder}/typed_wrong.parquet")
    with pytest.raises(SchemaMismatch):
        load_typed(spark, f"{folder}/typed_wrong.parquet", MEMBERS)
    target = scratch()
    with pytest.raises(SchemaMismatch):
        publish_sources(spark, folder, target, ("members",))
    assert os.listdir(target) == []


def test_text_sources_are_cast_and_checked(spark):
    folder = scratch()
    with open(f"{folder}/good.csv", "w") as f:
        f.write("customer_id,join_date\nA,2021-01-07\nB,\n")
    got = rows(load_typed(spark, f"{folder}/good.csv", MEMBERS, fmt="csv"))
    assert [r[0] for r in got] == ["A", "B"] and got[1][1] is None
    with open(f"{folder}/bad.csv", "w") as f:
        f.write("customer_id,join_date\nA,not a date\n")
    with pytest.raises(SchemaMismatch):
        load_typed(spark, f"{folder}/bad.csv", MEMBERS, fmt="csv")


def test_column_profile_counts(spark):
    _, runs = delivery(spark)
    profile = {r[2]: r for r in rows(quality.column_profile(runs, "runner_orders", "raw"))}
    assert profile["cancellation"][3:] == ("string", 10, 3, 2, 3)
    assert profile["order_id"][3:] == ("bigint", 10, 0, 0, 0)


def test_loyalty_profile_text_checks(spark):
    members = frame(spark, "members", [("A ", None), ("A", None), (" A", None), ("", None)])
    profile = rows(quality.column_profile(members, "members", with_text_checks=True))
    customer = [r for r in profile if r[1] == "customer_id"][0]
    assert customer[2:] == ("string", 4, 0, 1, 0, 2, 4)


def test_duplicates_and_conflicts(spark):
    _, runs = delivery(spark)
    doubled = runs.unionByName(runs.limit(2)).unionByName(
        frame(spark, "runner_orders", [(1, 9, "null", "null", "null", "Weather")]))
    summary = rows(quality.duplicate_summary(doubled, "runner_orders"))[0]
    assert summary == ("runner_orders", 13, 11, 2, "order_id", 1)
    assert rows(quality.conflicting_keys(doubled)) == [(1, 2)]
    distinct = quality.dedupe_rows(doubled)
    assert distinct.count() == 11 and quality.dedupe_rows(distinct).count() == 11


def test_integrity_checks(spark):
    orders, runs = delivery(spark)
    purchases = frame(spark, "purchases", [("A", None, 1), ("B", None, 999), ("B", None, None)])
    menu = frame(spark, "menu", [(1, "sushi", 10)])
    members = frame(spark, "members", [("A", None), ("Z", None), ("Z", None)])
    runners = frame(spark, "runners", [(1, None)])
    names = frame(spark, "pizza_names", [(1, "Meatlovers"), (2, "Vegetarian")])
    recipes = frame(spark, "pizza_recipes", [(1, "1")])
    orphans = quality.orphan_keys(purchases, menu, members, orders.filter("order_id != 10"), runs,
                                  runners, names, recipes)
    counts = dict(rows(quality.integrity_counts(orphans)))
    assert counts == {"purchase_unknown_product": 1, "purchase_not_member": 2,
                      "member_without_purchase": 1, "item_unknown_pizza": 0,
                      "pizza_without_recipe": 1, "order_without_delivery": 0,
                      "delivery_without_order": 1, "delivery_unknown_runner": 6}


def test_published_table_is_registered_by_name(spark):
    _, runs = delivery(spark)
    path = scratch() + "/runner_orders"
    publish_table(runs, path, table="delivery_feed.runner_orders")
    publish_table(runs, path, table="delivery_feed.runner_orders")
    assert spark.table("delivery_feed.runner_orders").count() == 10
    publish_table(runs.limit(3), path, mode="append", table="delivery_feed.runner_orders")
    assert spark.table("delivery_feed.runner_orders").count() == 13


def test_strict_cleaning_fails_on_unparseable_text(spark):
    from pyspark.errors import PySparkException
    from ladle.operators.cleaning import clean_deliveries
    _, runs = delivery(spark)
    assert clean_deliveries(runs, strict=True).count() == 10
    bad = frame(spark, "runner_orders", [(1, 1, "2021-01-01 10:00:00", "1.2.3", "5", None)])
    with pytest.raises(PySparkException):
        clean_deliveries(bad, strict=True).collect()
    assert clean_deliveries(bad).collect()[0][3] is None


def test_stage_snapshot_does_not_see_later_input(spark):
    from ladle.sources.publish import stage
    path = scratch() + "/members"
    frame(spark, "members", [("A", None)]).write.parquet(path)
    snapshot = stage(spark.read.parquet(path), "members_snapshot")
    frame(spark, "members", [("B", None)]).write.mode("append").parquet(path)
    assert snapshot.count() == 1
    assert spark.table("members_snapshot").count() == 1
    assert stage(spark.read.parquet(path), materialize=False).count() == 2


def test_bucketed_tables_join_without_shuffling(spark):
    from ladle.operators import orders
    from ladle.operators.cleaning import clean_deliveries, clean_order_items
    from tests.plans_util import physical_plan
    orders_df, runs = delivery(spark)
    root = scratch()
    items = publish_table(clean_order_items(orders_df), f"{root}/items", table="bucketed.items",
                          bucket_by=("order_id", 4))
    deliveries = publish_table(clean_deliveries(runs), f"{root}/runs", table="bucketed.runs",
                               bucket_by=("order_id", 4))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = physical_plan(orders.largest_delivered_order(items, deliveries))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange hashpartitioning" not in plan
    assert orders.largest_delivered_order(items, deliveries).collect()[0][0] == 3


def test_json_and_orc_sources(spark):
    from ladle.sources.schemas import MENU, PURCHASES
    folder = scratch()
    with open(f"{folder}/menu.json", "w") as f:
        f.write('{"product_id": 1, "product_name": "sushi", "price": 10}\n'
                '{"product_id": 2, "product_name": "curry"}\n')
    got = rows(load_typed(spark, f"{folder}/menu.json", MENU, fmt="json"))
    assert sorted(got, key=lambda r: r[0]) == [(1, "sushi", 10), (2, "curry", None)]
    purchases = frame(spark, "purchases", [("A", None, 1), ("B", None, 2)])
    purchases.write.orc(f"{folder}/purchases.orc")
    assert sorted(rows(load_typed(spark, f"{folder}/purchases.orc", PURCHASES, fmt="orc"))) == \
        [("A", None, 1), ("B", None, 2)]


def test_orphans_are_found_without_sorting_both_sides(spark):
    texts, numbers = (spark.createDataFrame(r, s) for r, s in (
        ([("a", 1), ("a", 2), ("b", None)], "customer_id string, product_id int"),
        ([(1, 1, 1, 1), (1, 1, 1, 1), (2, 2, 2, 2)], "order_id long, pizza_id int, runner_id long, product_id int")))
    members = spark.createDataFrame([("b",), ("c",), (None,)], "customer_id string")
    orphans = quality.orphan_keys(texts, numbers, members, numbers, numbers.where("order_id = 2"), numbers,
                                  numbers, numbers)
    assert sorted(map(tuple, orphans.collect())) == [
        ("member_without_purchase", "c", 1), ("order_without_delivery", "1", 1),
        ("purchase_not_member", "a", 2)]
    assert "Join" not in physical_plan(orphans)
