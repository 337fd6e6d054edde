"""The lexicon is learned from made-up insults in made-up prose and found again under every disguise."""

import random
import re

from ladle.llm import toxicity as t


def prose(draw, words):
    return " ".join("".join(draw.choice("bdfgmnr") + draw.choice("aeou") for _ in range(draw.randint(2, 4)))
                    for _ in range(words))


def labelled(spark):
    """Texts with one insult, a family of words from one stem, and a phrase in which the insult is harmless."""
    draw, docs = random.Random(11), []
    for i in range(240):
        words = prose(draw, draw.randint(30, 90)).split()
        toxic = i % 4 == 0
        for _ in range(len(words) // 25 + 1 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(["zilkot", "vexxi" + prose(draw, 1)]))
        if i % 40 == 1:
            words[5:5] = ["the", "zilkot", "river"]
        docs.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string, toxic int")


def test_held_out_texts_are_told_apart(spark):
    docs = labelled(spark)
    texts, labels = docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id % 3 != 1")
    lexicon = t.learn_lexicon(texts, labels.union(labels).union(labels.selectExpr("doc_id", "null")))
    assert {entry.strip() for entry in lexicon.weights} == {"ziikot", "vexxi"}
    assert " ziikot river " in lexicon.exceptions
    scores = {r["doc_id"]: r["score"] for r in t.score_toxicity(texts, lexicon).collect()}
    held_out = [r for r in docs.collect() if r["doc_id"] % 3 == 1]
    assert all((scores[r["doc_id"]] >= t.THRESHOLD) == r["toxic"] for r in held_out)


def test_matches_equal_a_plain_search(spark):
    lexicon = t.Lexicon({" ziikot ": 3.0, " vexxi": 2.0}, [" ziikot river "], 1.0, -2.0)
    clean = "bada gome " * 20
    texts = [None, "", " .,!", clean, clean + "zilkot", clean + "ZILKOT!", clean + "z1lk0t", clean + "zіlkоt",
             clean + "zil­kot", clean + "ｚｉｌｋｏｔ", clean + "zilkots", clean + "vexxibudu", clean + "avexxi",
             clean + "zilkot river", clean + "zilkot river zilkot", "zilkot " * 50_000]
    rows = [(i, text, "b", "b") for i, text in enumerate(texts)] + [(None, "zilkot", "b", "b")] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string, matches string")
    found = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["matches"], r["score"])
                   for r in t.score_toxicity(frame, lexicon).collect())
    plain = {i: len(re.findall(r" ziikot (?!river )| vexxi", t.fold(text).replace(" ", "  ")
                               .replace("ziikot  river", "ziikot river"))) for i, text in enumerate(texts)}
    assert [(i, n) for i, n, _ in found] == [(-1, 1)] * 2 + sorted(plain.items())
    assert list(plain.values()) == [0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 0, 1, 0, 0, 1, 50_000]
    assert all(0 <= score <= 1 for *_, score in found)
    assert found[2][2] == found[5][2] < found[6][2] < found[-1][2]  # a match counts, and more of them count more


def test_without_labels_every_text_scores_low(spark):
    docs = labelled(spark)
    for labels in (docs.limit(0), docs.where("toxic = 0")):
        lexicon = t.learn_lexicon(docs.drop("toxic"), labels.select("doc_id", "toxic"))
        assert not lexicon.weights
        assert t.score_toxicity(docs, lexicon).where("score >= 0.5").count() == 0
    assert t.score_toxicity(docs.limit(0), lexicon).count() == 0
