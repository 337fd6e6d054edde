"""Loyalty operators on the three-customer sample and on edge cases."""

from __future__ import annotations

import datetime as dt

from ladle.operators import loyalty as L
from tests.compare import assert_same_rows
from tests.plans_util import physical_plan
from tests.samples import D, loyalty, sales_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def counts(spark, **kw):
    purchases, menu, members = loyalty(spark, **kw)
    return L.member_item_counts(purchases, menu, members)


def test_member_sales_flags_each_side_of_the_join_date(spark):
    ms = rows(L.member_sales(counts(spark)))
    assert len(ms) == 12
    flags = {(c, f): sum(1 for r in ms if r[0] == c and r[5] == f) for c in "AB" for f in ("", "X")}
    assert flags == {("A", ""): 2, ("A", "X"): 4, ("B", ""): 3, ("B", "X"): 3}
    purchases, menu, members = loyalty(spark)
    everyone = L.member_sales(L.member_item_counts(purchases, menu, members, members_only=False))
    assert everyone.count() == 15


def test_customer_spend_visit_days_and_first_purchase(spark):
    purchases, menu, _ = loyalty(spark)
    assert_same_rows(rows(L.customer_spend(purchases, menu)), [("A", 76), ("B", 74), ("C", 36)])
    assert_same_rows(rows(L.visit_days(purchases)), [("A", 4), ("B", 6), ("C", 2)])
    assert_same_rows(rows(L.first_purchase(purchases, menu)),
                     [("A", "sushi", 1), ("B", "curry", 1), ("C", "ramen", 1)])


def test_top_and_favourite_products(spark):
    purchases, menu, _ = loyalty(spark)
    assert rows(L.top_product(purchases, menu)) == [("ramen", 8)]
    assert_same_rows(rows(L.favourite_products(purchases, menu)),
                     [("A", "ramen", 3, 1), ("B", "curry", 2, 1), ("B", "ramen", 2, 1),
                      ("B", "sushi", 2, 1), ("C", "ramen", 3, 1)])


def test_member_questions(spark):
    ms = counts(spark)
    assert_same_rows(rows(L.first_after_join(ms)),
                     [("A", "curry", D(2021, 1, 7), 1), ("B", "sushi", D(2021, 1, 11), 1)])
    assert_same_rows(rows(L.last_before_join(ms)),
                     [("A", "sushi", D(2021, 1, 1), 1), ("A", "curry", D(2021, 1, 1), 1),
                      ("B", "sushi", D(2021, 1, 4), 1)])
    assert_same_rows(rows(L.spend_before_join(ms)), [("A", 25, 2), ("B", 40, 3)])
    assert_same_rows(rows(L.loyalty_points(ms)), [("A", 860), ("B", 940)])


def test_points_for_every_customer_add_non_members(spark):
    purchases, menu, members = loyalty(spark)
    everyone = L.member_item_counts(purchases, menu, members, members_only=False)
    assert_same_rows(rows(L.loyalty_points(everyone)), [("A", 860), ("B", 940), ("C", 360)])


def test_first_week_sales_and_points(spark):
    week = L.first_week_sales(counts(spark))
    got = rows(week)
    assert len(got) == 10
    flagged = sorted((r[0], r[1]) for r in got if r[5] == "X")
    assert flagged == [("A", D(2021, 1, 7)), ("A", D(2021, 1, 10)), ("A", D(2021, 1, 11)),
                       ("B", D(2021, 1, 11))]
    assert [r[4] for r in got if r[0] == "A" and r[1] == D(2021, 1, 11)] == [2]
    assert_same_rows(rows(L.first_week_points(week)), [("A", 1370), ("B", 820)])


def test_first_week_boundaries(spark):
    # Join on 2021-01-10: day 6 (01-16) is inside, day 7 (01-17) outside; the
    # cutoff drops 02-01. Made-up customer for the test.
    sales = [("Z", D(2021, 1, 10), 2), ("Z", D(2021, 1, 16), 2), ("Z", D(2021, 1, 17), 2),
             ("Z", D(2021, 2, 1), 2)]
    week = L.first_week_sales(counts(spark, sales=sales, members=[("Z", D(2021, 1, 10))]))
    assert sorted((r[1], r[5]) for r in rows(week)) == [
        (D(2021, 1, 10), "X"), (D(2021, 1, 16), "X"), (D(2021, 1, 17), "")]


def test_identical_items_on_first_member_date_are_both_returned(spark):
    sales = [("A", D(2021, 1, 8), 1), ("A", D(2021, 1, 8), 1), ("A", D(2021, 1, 9), 2)]
    got = rows(L.first_after_join(counts(spark, sales=sales)))
    assert got == [("A", "sushi", D(2021, 1, 8), 1), ("A", "sushi", D(2021, 1, 8), 1)]


def test_tied_top_product_goes_to_the_smaller_name(spark):
    purchases, menu, _ = loyalty(spark, sales=[("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2)])
    assert rows(L.top_product(purchases, menu)) == [("curry", 1)]


def test_undated_member_sale(spark):
    sales = sales_rows() + [("A", None, 2)]
    purchases, menu, members = loyalty(spark, sales=sales)
    ms = L.member_item_counts(purchases, menu, members)
    flagged = [r for r in rows(L.member_sales(ms)) if r[1] is None]
    assert [r[5] for r in flagged] == [""]
    assert ("A", "sushi", 1) in rows(L.first_purchase(purchases, menu))
    assert [r for r in rows(L.last_before_join(ms)) if r[0] == "A"] == [("A", "curry", None, 1)]


def test_unknown_product_counts_as_a_visit_but_not_as_spend(spark):
    sales = sales_rows() + [("C", dt.date(2021, 3, 1), 999)]
    purchases, menu, _ = loyalty(spark, sales=sales)
    assert ("C", 3) in rows(L.visit_days(purchases))
    assert ("C", 36) in rows(L.customer_spend(purchases, menu))


def test_repeated_member_rows_repeat_purchases_and_upsert_keeps_earliest(spark):
    members = [("A", D(2021, 1, 7)), ("A", D(2021, 1, 7)), ("B", None), ("B", D(2021, 1, 9)),
               ("B", D(2021, 1, 3))]
    ms = counts(spark, members=members)
    assert dict(rows(L.loyalty_points(ms)))["A"] == 1720
    purchases, menu, members_df = loyalty(spark, members=members)
    assert_same_rows(rows(L.upsert_members(members_df)), [("A", D(2021, 1, 7)), ("B", D(2021, 1, 3))])


def test_case_and_spaces_make_different_customers(spark):
    # Made-up loyalty codes for the test.
    sales = [("CU01", D(2021, 1, 1), 1), ("cu01", D(2021, 1, 1), 1), ("CU01 ", D(2021, 1, 1), 1)]
    purchases, menu, _ = loyalty(spark, sales=sales)
    assert len(rows(L.customer_spend(purchases, menu))) == 3


def test_profile_top_spenders_and_gaps(spark):
    purchases, menu, members = loyalty(spark)
    profile = {r[0]: r for r in rows(L.customer_loyalty_profile(purchases, menu, members))}
    assert profile["A"] == ("A", 76, 4, "ramen", D(2021, 1, 7), True, 860)
    assert profile["B"][3] == "curry"
    assert profile["C"] == ("C", 36, 2, "ramen", None, False, 360)
    assert rows(L.top_spenders(purchases, menu, k=2)) == [(1, "A", 76), (2, "B", 74)]
    gaps = {(r[0], r[1]): r[2:] for r in rows(L.visit_gaps(purchases))}
    assert gaps[("B", D(2021, 1, 1))] == (1, None)
    assert gaps[("B", D(2021, 1, 4))] == (3, 2)


def test_cumulative_points_end_at_loyalty_points(spark):
    ms = counts(spark)
    cumulative = rows(L.cumulative_member_points(ms))
    last = {}
    for customer, month, _, total in sorted(cumulative, key=lambda r: (r[0], r[1])):
        last[customer] = total
    assert last == dict(rows(L.loyalty_points(ms)))


def test_monthly_retention(spark):
    # Made-up customers: X buys in January and February, Y only in February,
    # Z in January and March.
    sales = [("X", D(2021, 1, 5), 1), ("X", D(2021, 2, 3), 1), ("Y", D(2021, 2, 9), 2),
             ("Z", D(2021, 1, 20), 3), ("Z", D(2021, 3, 1), 3), ("Z", None, 3)]
    purchases, _, _ = loyalty(spark, sales=sales)
    got = {r[0]: r[1:] for r in rows(L.monthly_retention(purchases))}
    assert got == {D(2021, 1, 1): (2, 2, 0, None), D(2021, 2, 1): (2, 1, 1, 0.5),
                   D(2021, 3, 1): (1, 0, 0, 0.0)}


def test_points_and_promotion_parameters(spark):
    ms = counts(spark)
    # 5 points per unit, curry tripled: A = 10*5 + 3*15*5*2 + 12*5*3 = 680.
    got = dict(rows(L.loyalty_points(ms, rate=5, multipliers={"curry": 3})))
    assert got["A"] == 10 * 5 + 3 * 15 * 5 * 2 + 12 * 5 * 3
    week = L.first_week_sales(ms, days=2, before="2021-01-12")
    flagged = sorted((r[0], r[1]) for r in rows(week) if r[5] == "X")
    assert flagged == [("A", D(2021, 1, 7))]
    points = dict(rows(L.first_week_points(week, promo=3, multipliers={})))
    assert points["A"] == 10 * 10 + 15 * 10 + 15 * 10 * 3 + 12 * 10 + 2 * 12 * 10


def test_top_k_products(spark):
    purchases, menu, _ = loyalty(spark)
    assert rows(L.top_product(purchases, menu, k=3)) == [("ramen", 8), ("curry", 4), ("sushi", 3)]


def test_spend_per_visit_by_status(spark):
    purchases, menu, members = loyalty(spark)
    got = {r[0]: r[1:4] for r in rows(L.spend_per_visit_by_status(purchases, menu, members))}
    # A: 01-01 before joining (25); 01-07, 01-10, 01-11 after (15, 12, 24).
    # B: 01-01, 01-02, 01-04 before (15, 15, 10); 01-11, 01-16, 02-01 after (10, 12, 12).
    assert got == {"before_joining": (4, 5, 65), "after_joining": (6, 7, 85),
                   "non_member": (2, 3, 36)}


def test_mistyped_codes_are_found_after_summing_up(spark):
    purchases, menu, _ = loyalty(spark)
    members = spark.createDataFrame([("a ", D(2021, 1, 7)), ("B", D(2021, 1, 9)), ("b", None)],
                                    "customer_id string, join_date date")
    found = L.recover_member_purchases(purchases, menu, members)
    assert [r[:4] for r in rows(found)] == [("A", "a ", 1, 6)]
    assert "LeftAnti" not in physical_plan(found)  # it would sort all purchases
