"""Phrases against counts of all runs of words, one language at a time."""

import random
import re
from collections import Counter

from ladle.llm import phrases


def plain(docs, least, top):
    counts, totals = {}, Counter()
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        found = []
        for p in candidates:
            if any(len(q) > len(p) and 100 * f[q] >= 80 * f[p]
                   and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q in candidates):
                continue
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                 for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


def test_phrases_equal_plain_counts(spark, monkeypatch):
    draw = random.Random(3)
    vocabulary = ["a", "B", "of", "the", "É", "中", "x-y", "\x00", " ", "New", "York", "City"]
    docs = [(draw.choice(["en", "de", None, "und"]),
             "".join(draw.choice(vocabulary) + draw.choice(["  ", " ", " ", " ", "\t", ". ", "\n", ","])
                     for _ in range(draw.randrange(60)))) for _ in range(120)]
    docs += [("en", None), ("en", ""), (None, " \t.,"), ("en", "new york city hall " * 400)]
    docs += [("fr", "une phrase qui revient toujours")] * 12
    frame = spark.createDataFrame([(lang, text, 0, "b") for lang, text in docs],
                                  "lang string, text string, rank int, phrase string")
    expected = plain(docs, 8, 40)
    assert len(expected) > 40
    for slot_bits, chunk in (((20, 30), 8_000_000), ((4, 4), 500)):  # the second with all slots crowded
        monkeypatch.setattr(phrases, "SLOT_BITS", slot_bits)
        monkeypatch.setattr(phrases, "_CHUNK", chunk)
        assert sorted(map(tuple, phrases.collocations(frame, least=8, top=40).collect())) == expected


def test_texts_without_phrases(spark):
    docs = spark.createDataFrame([("en", "one two"), (None, None)], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
