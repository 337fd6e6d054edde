"""Word labels against summing over all label sequences, and accuracy on made-up languages."""

import itertools
import random

import numpy as np

from ladle.llm import language

SYLLABLES = {"aa": ["ka", "ri", "to", "mu"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["é", "oi", "eau", "que"]}


def made_up_text(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_posteriors_equal_sums_over_all_sequences():
    draw = np.random.default_rng(0)
    scores, step = draw.normal(size=(7, 3)), draw.normal(size=(3, 3))
    got = language.posteriors(scores, np.array([2, 4, 1]), step)
    at = 0
    for size in (2, 4, 1):
        expected = np.zeros((size, 3))
        for path in itertools.product(range(3), repeat=size):
            weight = np.exp(sum(scores[at + t, k] for t, k in enumerate(path))
                            + sum(step[a, b] for a, b in zip(path, path[1:])))
            expected[range(size), path] += weight
        assert np.allclose(got[at:at + size], expected / expected.sum(axis=1, keepdims=True))
        at += size


def test_held_out_texts_and_switches(spark):
    draw = random.Random(2)
    rows = [(i, made_up_text(draw, lang, 80), lang) for i, lang in enumerate(draw.choices(list(SYLLABLES), k=300))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(language.passages(frame.where("doc_id < 200")))
    found = {r["doc_id"]: r["lang"] for r in language.identify(frame.where("doc_id >= 200"), model).collect()}
    assert sum(found[i] == lang for i, _, lang in rows[200:]) >= 98

    mixed = [(1, made_up_text(draw, "aa", 30) + " " + made_up_text(draw, "bb", 20)), (2, None),
             (3, ""), (4, "12 -- 3!"), (5, made_up_text(draw, "cc", 30_000)), (None, "karito")]
    odd = spark.createDataFrame([(i, t, "zz", 0.5) for i, t in mixed],
                                "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: r for r in language.identify(odd, model, chunk_chars=100).collect()}
    assert [got[i]["lang"] for i in (1, 2, 3, 4, 5, None)] == ["aa", "und", "und", "und", "cc", "aa"]
    assert [(r["lang"], r["words"]) for r in got[1]["runs"]] == [("aa", 30), ("bb", 20)]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.identify(odd.limit(0), model).count() == 0
    nothing = language.fit(language.passages(frame.limit(0)))
    assert {r["lang"] for r in language.identify(odd, nothing).collect()} == {"und"}


def test_only_unidentified_documents_go(spark):
    draw = random.Random(4)
    docs = spark.createDataFrame(
        [(i, made_up_text(draw, lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
        + [(900, None, "aa"), (901, "123", None)], "doc_id long, text string, lang string")
    kept = language.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(80))


def test_copies_short_texts_and_scripts_without_spaces(spark):
    draw = random.Random(5)
    # Made-up texts: one repeated very often, short ones, and random characters.
    copied = made_up_text(draw, "aa", 200)
    rows = [(copied, "aa")] * 500 + [(made_up_text(draw, "aa", 200), "aa") for _ in range(20)]
    rows += [(made_up_text(draw, "bb", 3), "bb") for _ in range(300)]
    rows += [("".join(draw.choices(chars, k=40)), lang) for lang, chars in
             (("zz", "的一是不了人我在有他"), ("jj", "のにはをたがでてとし")) for _ in range(50)]
    frame = spark.createDataFrame(rows, "text string, lang string")
    found = language.passages(frame)
    count = {lang: sum(lang == other for other, _ in found) for lang in ("aa", "bb", "zz", "jj")}
    assert count == {"aa": 21 * 8, "bb": 57, "zz": 100, "jj": 100}
    assert {len(words) for _, words in found} == {16}
    new = spark.createDataFrame([(1, "他有在我人"), (2, "しとてでが"), (3, made_up_text(draw, "bb", 4))],
                                "doc_id long, text string")
    labels = {r["doc_id"]: r["lang"] for r in language.identify(new, language.fit(found)).collect()}
    assert labels == {1: "zz", 2: "jj", 3: "bb"}
