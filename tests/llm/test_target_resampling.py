"""Weights, scores and ranks against the definitions written out for single documents."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

from ladle.llm import target_resampling as t

PROSE = "The cat sat, on the MAT: É1 and_it saw naïve cats 42 times; then the cat left the mat for good again. "


def features(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, percent):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    corpus = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    sought = Counter(bucket(f) for text in target for f in features(text)[1])
    size, goal = sum(corpus.values()), sum(sought.values())
    found, long_enough = {}, []
    for doc_id, text in docs:
        words, own = features(text)
        weight = sum(math.floor(1000 * math.log((sought[b] + 1) * (size + 10_000)
                                                / ((corpus[b] + 1) * (goal + 10_000))))
                     for b in map(bucket, own))
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        found[doc_id] = (len(own), weight, score)
        if len(words) >= 20:
            long_enough.append((-score, doc_id))
    drawn = sorted(long_enough)[:percent * len(long_enough) // 100]
    ranks = {doc_id: k for k, (_, doc_id) in enumerate(drawn, 1)}
    return {i: (*row, ranks.get(i)) for i, row in found.items()}


def test_documents_are_drawn_as_defined(spark):
    texts = [None, "", " \t.,", "one", "x" * 5000, "中文 字 naïve É", PROSE * 400]
    texts += [PROSE + f"number {i % 7} " * (i % 11) for i in range(60)]
    docs = [(i * 3 % 67 + 1, text) for i, text in enumerate(texts)]
    target = ["The cat sat on the mat", None, "", "number 3 number 3"]
    frame = spark.createDataFrame([(i, text, 0, "b") for i, text in docs],
                                  "doc_id long, text string, rank int, bucket string")
    goal = spark.createDataFrame([(text,) for text in target], "text string")
    for percent in (5, 40):
        got = {r["doc_id"]: tuple(r)[1:] for r in t.resample(frame, goal, percent).collect()}
        assert got == plain(docs, target, percent)


def test_ties_null_ids_and_empty_tables(spark):
    rows = [(None, PROSE), (None, PROSE), (5, PROSE), (5, PROSE), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    nothing = docs.limit(0)
    found = t.resample(docs, nothing, percent=100).collect()
    assert len(found) == 5 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]
    assert t.resample(nothing, docs).count() == 0
    assert t.resample(docs, docs, percent=0).where("rank is not null").count() == 0
