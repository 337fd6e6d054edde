"""SimHash fingerprints, their links and components against definitions written out."""

import random

import numpy as np
import xxhash
from hypothesis import given, settings, strategies as st

from ladle.llm import simhash
from ladle.llm.components import components, stars


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, linked):
    """{id: smallest id reachable}, by repeated passes over all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aB É\n\t\x0b中.", max_size=60) | st.just("word " * 700))
def test_fingerprint_is_the_majority_of_shingle_bits(text):
    got = simhash.fingerprint(simhash.shingle_hashes(text, 3))
    assert got % 2 ** 64 == plain_fingerprint(text)


def test_links_connect_all_fingerprints_within_the_radius(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for fp in list(prints)[:60]:  # neighbours at one to four bits, in chains
        for _ in range(draw.randint(1, 4)):
            fp ^= 1 << draw.randrange(64)
            prints.add(fp)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 2]
    expected = plain_components(signed, near)
    for tile_rows in (1, 3, 1000):
        found = components(simhash.links(frame, 2, tile_rows)).collect()
        assert {r["id"]: r["root"] for r in found} == {
            i: r for i, r in expected.items() if any(i in pair for pair in near)}


def test_the_highest_bit_counts_like_any_other(spark):
    base = 0xABC << 40
    prints = [base, base ^ (1 << 63) ^ (1 << 3), base ^ (0xFFFFFF << 40)]
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    assert {frozenset(r) for r in found} == {frozenset(signed[:2])}


def test_documents_with_nulls_copies_and_clashing_columns(spark):
    texts = [(1, None), (2, ""), (3, "one two three four"), (4, "ONE two  three\nfour"),
             (5, "x"), (6, " \t"), (None, "x"), (7, "a b c d e f g" * 3000)]
    docs = spark.createDataFrame([(i, t, 0, "b") for i, t in texts],
                                 "doc_id long, text string, fp int, bucket string")
    rows = simhash.near_duplicates(docs).collect()
    got = {r["doc_id"]: (r["fp"] % 2 ** 64, r["component_id"]) for r in rows}
    assert len(rows) == len(texts)
    assert got == {1: (0, 1), 2: (0, 1), 6: (0, 1), 3: (plain_fingerprint(texts[2][1]), 3),
                   4: (plain_fingerprint(texts[2][1]), 3), 5: (plain_fingerprint("x"), 5),
                   None: (plain_fingerprint("x"), 5), 7: (plain_fingerprint(texts[-1][1]), 7)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 5, 7]


def test_one_row_of_each_component_stays(spark):
    rows = [(None, "only here one two"), (None, "another text three four"), (7, "same row twice"),
            (7, "same row twice"), (None, "same row twice"), (7, "same number but other words")]
    kept = simhash.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({*rows} - {rows[4]}, key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    draw = random.Random(1)
    ids = list(range(400))
    draw.shuffle(ids)
    linked = list(zip(ids, ids[1:300])) + [(ids[300], i) for i in ids[301:]]
    expected = plain_components(ids, linked)
    found = components(spark.createDataFrame(linked + [(3, 3), (None, 1)], "a long, b long"))
    assert {r["id"]: r["root"] for r in found.collect()} == expected
    a, b = stars(*map(np.array, zip(*linked)))
    assert {**{i: i for i in ids}, **dict(zip(a.tolist(), b.tolist()))} == expected
