"""Greedy string tiling against a version that searches every pair of places."""

import time

import numpy as np
from hypothesis import given, settings, strategies as st

from ladle.llm import decontaminate as d


def plain_tiles(text, item, size):
    """Marks the longest match of free words again and again."""
    free_text, free_item, found = set(range(len(text))), set(range(len(item))), []
    while True:
        best = (0, 0, 0)
        for t in range(len(text)):
            for i in range(len(item)):
                n = 0
                while (t + n in free_text and i + n in free_item and text[t + n] == item[i + n]):
                    n += 1
                best = max(best, (n, -t, -i))
        n, t, i = best[0], -best[1], -best[2]
        if n < size:
            return found
        found.append((n, t, i))
        free_text -= set(range(t, t + n))
        free_item -= set(range(i, i + n))


@settings(max_examples=150, deadline=None)
@given(st.text("abc", max_size=30), st.text("abc", min_size=3, max_size=14))
def test_tiles_are_the_longest_free_matches(text, item):
    words = [t.encode() for t in item]
    block = d._Block([(1, words)], 3)
    found = dict(block.matches(" ".join(text))).get(0, [])
    assert found == plain_tiles([t.encode() for t in text], words, 3)
    if found:
        numbers = [np.array([ord(c) for c in line], np.uint64) for line in (text, item)]
        assert d.repetitive_tiles(*numbers, 3) == found


def test_a_very_long_repetitive_text_takes_seconds():
    block = d._Block([(1, [b"0"] * 400), (2, [b"0", b"1"] * 200)], 5)
    began = time.monotonic()
    found = dict(block.matches("0 " * 200_000))
    assert found == {0: [(400, 0, 0)]}
    assert dict(block.matches("0 1 " * 100_000))[1] == [(400, 0, 0)]
    assert time.monotonic() - began < 30


def test_reordered_passages_are_found_and_odd_rows_are_not(spark):
    item = "one two three four five, six seven eight nine ten!"
    benchmark = spark.createDataFrame(
        [(1, item, "x"), (2, None, "x"), (3, "", "x"), (4, "one two", "x"), (1, item, "x")],
        "item_id long, text string, coverage string")
    docs = spark.createDataFrame([
        (10, "Six seven EIGHT nine ten - and then: one two three four five.", 1),
        (11, "one two three four five and no more", 1), (12, None, 1), (13, "", 1),
        (14, "filler " * 20000 + item, 1), (None, item, 1)],
        "doc_id long, text string, item_id int")
    found = d.benchmark_matches(docs, benchmark).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"], r["coverage"], r["longest"], len(r["tiles"]))
                  for r in found) == [(0, 1, 1.0, 10, 1)] * 2 + [(10, 1, 1.0, 5, 2)] * 2 + [
                      (14, 1, 1.0, 10, 1)] * 2
    in_blocks = d.benchmark_matches(docs, benchmark, block_words=1)
    assert in_blocks.count() == len(found)
    assert d.benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert d.benchmark_matches(docs, benchmark.limit(0)).count() == 0
