"""Restartable day-by-day loading and member merging."""

from __future__ import annotations

import tempfile

from ladle.operators.incremental import append_by_day, merge_members, read_day_table, read_members
from ladle.plans.loyalty_jobs import append_purchases_incremental
from tests.compare import assert_same_rows
from tests.samples import D, frame, loyalty, sales_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stopped_load_resumes_without_loss_or_repeats(spark):
    sales = sales_rows() + [("A", None, 2), ("A", None, 2), ("C", D(2021, 1, 1), 3)]
    purchases = frame(spark, "purchases", sales)
    table = tempfile.mkdtemp(prefix="ladle-days-")
    assert append_by_day(purchases, table, days_per_batch=2, max_batches=2) == 2
    partial = rows(read_day_table(spark, table))
    assert 0 < len(partial) < len(sales)
    append_by_day(purchases, table, days_per_batch=2)
    assert_same_rows(rows(read_day_table(spark, table)), sales)
    # A rerun finds every day unchanged and writes nothing.
    assert append_by_day(purchases, table) == 0
    assert_same_rows(rows(read_day_table(spark, table)), sales)


def test_late_rows_are_loaded_and_days_that_are_gone_disappear(spark):
    table = tempfile.mkdtemp(prefix="ladle-days-")
    append_by_day(frame(spark, "purchases", sales_rows()), table)
    late = [r for r in sales_rows() if r[1] != D(2021, 1, 1)] + [("D", D(2021, 1, 7), 1), ("D", None, 1)]
    assert append_by_day(frame(spark, "purchases", late), table) == 1
    assert_same_rows(rows(read_day_table(spark, table)), late)


def test_registered_load_resumes_in_a_named_folder(spark):
    source, out = (tempfile.mkdtemp(prefix="ladle-days-") for _ in range(2))
    purchases = frame(spark, "purchases", sales_rows())
    purchases.write.parquet(f"{source}/purchases.parquet")
    append_by_day(purchases, out, days_per_batch=1, max_batches=1)  # stopped after a day
    assert_same_rows(rows(append_purchases_incremental(spark, source, out)), sales_rows())


def test_a_stop_during_the_member_merge_loses_nothing(spark):
    _, _, members = loyalty(spark, members=[("A", D(2021, 1, 9)), ("B", None)])
    table = tempfile.mkdtemp(prefix="ladle-m-")
    merge_members(members, table)
    # What a stopped merge leaves behind: part of a version that was never recorded.
    members.limit(1).write.parquet(f"{table}/members-unfinished")
    assert_same_rows(rows(read_members(spark, table)), [("A", D(2021, 1, 9)), ("B", None)])
    again = merge_members(members.where("customer_id = 'B'"), table)
    assert_same_rows(rows(again), [("A", D(2021, 1, 9)), ("B", None)])


def test_member_merge_is_order_and_batch_independent(spark):
    _, _, members = loyalty(spark, members=[("A", D(2021, 1, 9)), ("A", D(2021, 1, 7)),
                                            ("B", None), ("B", D(2021, 2, 1)), ("C", None)])
    one = merge_members(members, tempfile.mkdtemp(prefix="ladle-m-") + "/members")
    table = tempfile.mkdtemp(prefix="ladle-m-") + "/members"
    merge_members(members.filter("customer_id != 'A'"), table)
    merge_members(members.filter("customer_id = 'A'"), table)
    again = merge_members(members, table)
    expected = [("A", D(2021, 1, 7)), ("B", D(2021, 2, 1)), ("C", None)]
    assert_same_rows(rows(one), expected)
    assert_same_rows(rows(again), expected)
