"""Vector links against all cosines."""

import numpy as np

from ladle.llm import embeddings
from tests.llm.test_simhash import plain_components


def test_links_and_components_match_all_cosines(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 32))
    rows = [c + draw.normal(size=32) * s for c in centres for s in (0, 0, .1, .2, .3, .4)]
    frame = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, level string, n int")
    unit = np.array([v / np.linalg.norm(v) for v in rows])
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    root = plain_components(range(len(rows)), np.argwhere(near).tolist())
    expected = {i: (int(near[i].sum()), root[i]) for i in range(len(rows))}
    for tile_rows in (7, 4096):
        found = embeddings.near_duplicates(frame, recall=0.9999, tile_rows=tile_rows).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [1.0, None], [1e-300, 1e-300], [1e300, 1e300],
           [1.0, 1.0], [1.0, 1.0, 0.0], [-0.0, 1.0], [0.0, 1.0]]
    frame = spark.createDataFrame(list(enumerate(odd)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
             embeddings.near_duplicates(frame).collect()}
    assert found == {**{i: (0, i) for i in range(12)}, 6: (2, 6), 7: (2, 6), 8: (2, 6),
                     10: (1, 10), 11: (1, 10)}
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_tables_follow_rows_and_recall():
    few, many = (embeddings.bit_tables(128, n, 0.9, 0.98) for n in (1000, 10 ** 9))
    assert {len(t) for t in few} == {8} and {len(t) for t in many} == {18}
    assert len(few) < len(many)


def test_links_among_vectors_far_from_the_origin(spark):
    pair = spark.createDataFrame([(1, [1.0, 0.1]), (2, [1.0, 0.2])], "vec_id long, embedding array<double>")
    assert [r["n_links"] for r in embeddings.near_duplicates(pair).collect()] == [1, 1]

    draw = np.random.default_rng(4)
    for size in (3, 48):
        bases = draw.normal(size=(400, size)) / np.sqrt(size) + 2 * np.eye(1, size)
        rows = np.concatenate([bases, bases + draw.normal(size=bases.shape) * 0.7 / np.sqrt(size)])
        unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        expected = (unit @ unit.T >= 0.9).sum() - len(rows)
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)],
                                      "vec_id long, embedding array<double>")
        found = embeddings.near_duplicates(frame, tile_rows=300).agg({"n_links": "sum"}).first()[0]
        assert 0.97 * expected <= found <= expected


def test_codes_leave_few_vectors_to_compare():
    draw = np.random.default_rng(5)
    rows = embeddings.unit([v.tobytes() for v in draw.normal(size=(3000, 64))])
    mean, projection = embeddings.fit_codes(rows)
    tables = embeddings.code_tables(rows, 10 ** 6, (mean, projection), 0.9, 0.98, 4096)
    codes = (rows - mean) @ projection >= 0
    apart = (codes[:1500] != codes[1500:]).sum(axis=1)
    assert (apart <= tables[0].radius).mean() < 0.01
    pairs = embeddings.borderline_pairs(rows[::-1][:1000], 0.9)[0]
    near = ((pairs[0] - mean) @ projection >= 0) != ((pairs[1] - mean) @ projection >= 0)
    assert (near.sum(axis=1) <= tables[0].radius).mean() > 0.99
