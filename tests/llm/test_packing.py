"""Packing: layouts hold every piece once, and are as few as an exhaustive search finds."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from ladle.llm import packing, tokens

lengths = st.lists(st.integers(1, 12), min_size=1, max_size=9)


def fewest(items, capacity):
    """The smallest number of sequences, by trying every sequence for every item."""
    best = len(items)

    def place(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= rest[0]}.values():
            place(rest[1:], [*rooms[:k], rooms[k] - rest[0], *rooms[k + 1:]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(items, reverse=True), [])
    return best


@settings(max_examples=300, deadline=None)
@given(lengths)
def test_fixed_sets_keep_the_optimum_and_all_pieces_are_laid_out(items):
    left = dict(Counter(items))
    fixed = packing.dominating_sets(left, 12)
    rest = [n for n, count in left.items() for _ in range(count)]
    assert sum(times for times, _ in fixed) + fewest(rest, 12) == fewest(items, 12)
    held = Counter()
    for times, content in fixed + packing.best_fit(left, 12):
        assert times > 0 and sum(n * uses for n, uses in content) <= 12
        for n, uses in content:
            held[n] += times * uses
    assert held == Counter(items)


def test_ids_equal_the_tokenizers_library():
    texts = ["", "Hello world, it's  12 o'clock\n\n\tÉté 中文 🙂 ", "<|endoftext|> x", "a" * 5000]
    path = tokens.default_vocabulary()
    library = Tokenizer.from_file(path)
    for as_text, special in ((False, tokens.load_special(path)), (True, None)):
        library.encode_special_tokens = as_text
        encode = tokens.encoder(tokens.load_ranks(path), special)
        for text in texts:
            assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_lie_gapless_and_hold_whole_texts(spark):
    texts = [(1, None), (2, ""), (3, "one two three " * 700), (4, "x"), (4, "x"), (None, "y z"), (5, " a" * 63)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, offset int")
    encode = tokens.encoder(tokens.load_ranks(tokens.default_vocabulary()))
    rows = packing.pack(packing.pieces(docs, tokens.default_vocabulary(), 64), 64, ranked_rows=10).collect()
    sequences, whole = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"]].append((r["piece"], r["start"], r["length"], bytes(r["ids"])))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    for i, text in texts:
        parts = sorted(whole[i])
        expected = [*encode(text or "").tolist(), 0] * (2 if i == 4 else 1)
        assert np.frombuffer(b"".join(p[3] for p in parts), "<u4").tolist() == expected
        assert i == 4 or [p[1] for p in parts] == np.cumsum([0, *[p[2] for p in parts]])[:-1].tolist()
        assert all(p[2] == 64 for p in parts[1:] if i != 4)
    assert packing.pack(packing.pieces(docs.limit(0), tokens.default_vocabulary())).count() == 0


def test_places_do_not_depend_on_the_order_of_rows(spark):
    rows = [(i, i % 5 + 1) for i in range(400)]
    places = []
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        items = spark.createDataFrame(rows, "id long, length long").repartition(seed + 2)
        places.append(sorted(map(tuple, packing.pack(items, 12, ranked_rows=30).collect())))
    assert places[0] == places[1]
