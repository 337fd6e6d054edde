"""Approximate answers against exact counts, and components against a
brute-force union-find."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from ladle.operators import graph
from ladle.operators.cleaning import clean_deliveries, clean_order_items
from tests.conftest import data_dir
from tests.samples import D, frame

SF = "sf0.01"


def rank_ok(sorted_values, value, target, margin) -> bool:
    lo, hi = bisect.bisect_left(sorted_values, value), bisect.bisect_right(sorted_values, value)
    return lo < hi and lo <= target + margin and hi >= target - margin


def brute_components(nodes, baskets):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for basket in baskets:
        items = [p for p in basket if p in parent]
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            parent[max(a, b)] = min(a, b)
    comps = {n: find(n) for n in nodes}
    return {n: (c, sum(1 for m in nodes if comps[m] == c)) for n, c in comps.items()}


def test_components_match_union_find(spark):
    # Made-up baskets: 1-2 on one day, 2-3 on another, 5 with an unknown
    # product, 6 and 7 bought by different customers on the same day.
    sales = [("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 3),
             ("B", D(2021, 1, 2), 2), ("C", D(2021, 1, 3), 5), ("C", D(2021, 1, 3), 999),
             ("D", D(2021, 1, 4), 6), ("E", D(2021, 1, 4), 7), ("F", None, 4), ("F", None, 1)]
    menu = frame(spark, "menu", [(i, f"p{i}", 1) for i in range(1, 8)])
    got = {r[0]: (r[1], r[2]) for r in graph.co_purchase_components(frame(spark, "purchases", sales), menu).collect()}
    baskets = [[1, 2], [3, 2], [5, 999], [6], [7]]
    assert got == brute_components(list(range(1, 8)), baskets)
