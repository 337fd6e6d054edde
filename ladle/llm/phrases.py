"""Phrases whose words occur together far more often than apart.

All counts come from one graph per language. Every word of a piece of text begins an edge,
which carries the words from there on, up to the longest phrase; near the end of a piece it is
shorter. Equal edges are added up. A shorter phrase is a node, and its count is what flows out of it: the sum
of the edges that begin with it, those that a piece's end cut short included. A phrase that nearly always goes
on as one longer phrase is an unbranched stretch of a path, and only the longer phrase is kept.

Most neighbouring words are too rare together to be part of any phrase. Runs of two words, then of three, are
therefore counted in hashed slots first, and edges end before a run whose slot stays below the least
count. A slot holds at least the run's own count, so no phrase is lost, however full the slots are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ladle.llm.common import keep, read
from ladle.llm.ranking import numbered

#: Words in the longest phrase.
LONGEST = 4
LEAST_COUNT = 30
#: A phrase is dropped if a longer one around it has this share of its count.
ABSORBED_PERCENT = 80
TOP = 2000
#: Slots for runs of words: a power of two near the number of words, in these limits (as bits).
#: One bit a slot is sent to every executor for each length, 128 MB at most.
SLOT_BITS = (20, 30)

#: Bytes of text that are counted together.
_CHUNK = 8_000_000
_BITMAP = 32_768  # bits in each part of a bitmap that Spark builds
_UPPER = bytes(range(65, 91))
_FOLD = bytes.maketrans(_UPPER + b"\t.,;:!?\x0b\x0c\r", _UPPER.lower() + b" " + b"\n" * 9)


class _Words(dict):
    """Numbers for words in order of appearance, with their hashes; 0 is the end of a piece, 1 no word."""

    def __init__(self) -> None:
        super().__init__({b"\n": 0, b"": 1})
        self.hashes = [0, 0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.hashes)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """For each language of a stretch of rows: its words, their hashes, and the texts as word numbers."""
    texts: dict[str, list[bytes]] = {}
    size = 0

    def numbers() -> Iterator:
        for lang, own in texts.items():
            words = _Words()
            line = np.concatenate([np.fromiter(
                map(words.__getitem__, (text.translate(_FOLD).replace(b"\n", b" \n ") + b" \n").split(b" ")),
                np.int64) for text in own])
            yield lang, list(words), np.array(words.hashes, np.uint64), line[line != 1]

    for batch in batches:
        for lang, text in zip(batch[0].to_pylist(), batch[1]):
            text = text.as_py()
            texts.setdefault(lang, []).append(text)
            size += len(text)
            if size >= _CHUNK:
                yield from numbers()
                texts, size = {}, 0
    yield from numbers()


def _later(values: np.ndarray) -> np.ndarray:
    """Each value's successor, and 0 for the last."""
    return np.append(values[1:], values.dtype.type(0))


def _slots(lang: str, hashes: np.ndarray, line: np.ndarray, words: int, bits: int) -> np.ndarray:
    """The slot of the run of ``words`` words that begins at each place."""
    own = hashes[line]
    run = own + np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    for _ in range(words - 1):
        own = _later(own)
        run = run * np.uint64(0x9E3779B97F4A7C15) + own
    return (run * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - bits)).astype(np.int64)


def _runs(lang: str, hashes: np.ndarray, line: np.ndarray, words: int, bits: int,
          frequent: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For 1, 2, ... ``words`` words: where a run of so many begins that may be frequent.

    ``frequent`` has the bitmaps for runs of two words and more, as far as they are known.
    """
    there = line > 0
    yield there
    for k in range(2, words + 1):
        there = there & _later(there)
        if k - 2 < len(frequent):
            slots = _slots(lang, hashes, line, k, bits)
            there &= (frequent[k - 2][slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
        yield there


def frequent_slots(texts: DataFrame, words: int, bits: int, least: int,
                   frequent: list[np.ndarray]) -> np.ndarray:
    """A bit for each slot: whether the runs of ``words`` words in it come to ``least`` or more."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, hashes, line in _chunks(batches):
            *_, there = _runs(lang, hashes, line, words, bits, shared.value)
            found, n = np.unique(_slots(lang, hashes, line, words, bits)[there], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["slot", "n"])

    place = F.col("slot") + 1  # Spark's bitmaps count from 1
    parts = (texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least)
             .groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bitmap = np.zeros(max(1, 2 ** bits // _BITMAP) * _BITMAP // 8, np.uint8)
    for part, own in parts.toLocalIterator():
        at = (part - 1) * _BITMAP // 8
        bitmap[at:at + len(own)] = np.frombuffer(own, np.uint8)
    return bitmap


def edges(texts: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, gram, n): how often each run of words begins at a word and ends as the graph's edges do.

    ``texts`` has lang (string) and text (binary), without nulls.
    """
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(max(int(size // 6).bit_length(), SLOT_BITS[0]), SLOT_BITS[1])
    frequent: list[np.ndarray] = []
    for words in range(2, longest):
        frequent.append(frequent_slots(texts, words, bits, least, frequent))
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, hashes, line in _chunks(batches):
            one, two, *more = _runs(lang, hashes, line, longest, bits, shared.value)
            # Columns of the words of each edge; 0 where it has ended.
            begins, word = np.flatnonzero(two), _later(line)
            grams = [line[begins], word[begins]]
            for there in more:
                word = _later(word)
                grams.append(np.where(there[begins], word[begins], 0))
            # Equal rows get equal numbers, one column after the other.
            number = grams[0]
            for column in grams[1:]:
                number = np.unique(number * len(words) + column, return_inverse=True)[1]
            _, first, n = np.unique(number, return_index=True, return_counts=True)
            names = [b" ".join([words[w] for w in row if w])
                     for row in zip(*[column[first].tolist() for column in grams])]
            alone = np.bincount(line[one & ~two], minlength=len(words))
            there = np.flatnonzero(alone)
            names += [words[w] for w in there.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names), pa.string()), pa.array(names, pa.binary()).cast(pa.string()),
                 pa.array(np.concatenate([n, alone[there]]).astype(np.int64))], ["lang", "gram", "n"])

    return (texts.mapInArrow(count, "lang string, gram string, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _whole(value: Column) -> Column:
    """For products beyond 64 bits."""
    return value.cast("decimal(38,0)")


def _end(phrase: str, words: Column) -> Column:
    """The first ``words`` of a phrase, or its last ones if negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words.cast("int"))


def _part(phrase: Column, first: Column, words: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Texts are cut into pieces at punctuation and line ends, and into words at spaces and tabs, with A-Z in
    lower case. A phrase of 2 to ``longest`` words that occurs ``least`` times or more (a) is compared with
    its two parts (l and r times) at the cut where it holds together worst: score is 2,000,000 a / (l + r),
    rounded down, ties going to the first cut. Returns lang, rank, phrase, a, l, r, n (all words
    of the language) and score. Null texts have no words, a null lang counts as ``und``, repeated rows count again,
    and other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.col("text").cast("string").cast("binary").alias("text")).where("text is not null")
    # What flows out of a node: all edges that begin with its words. All begin with no words at all.
    size = F.size(F.split("gram", " "))
    counts = keep(edges(texts, longest, least).select("lang", "n", F.explode(F.transform(
        F.sequence(F.lit(0), size), lambda k: _end("gram", k))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
        .where((F.col("a") >= least) | (F.col("phrase") == "")))
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    flow = counts.where("phrase != ''")

    words = F.size(F.split("phrase", " "))
    candidates = flow.where(words > 1)
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), words - 1))).select(
        "*", _end("phrase", F.col("cut")).alias("left"),
        _end("phrase", F.col("cut") - words).alias("right"))
    parts = [flow.select("lang", F.col("phrase").alias(side), F.col("a").alias(count))
             for side, count in (("left", "l"), ("right", "r"))]
    score = F.call_function("div", _whole(F.col("a")) * 2_000_000, _whole(F.col("l")) + _whole(F.col("r")))
    scored = (reduce(lambda df, part: df.join(part, ["lang", part.columns[1]]), parts, cuts)
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), words - 1), lambda k: F.transform(
        F.sequence(F.lit(1), words - k + 1), lambda at: _part(F.col("phrase"), at, k))))
    around = (candidates.where(words > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    firm = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull()
                   | (_whole(F.col("longer")) * 100 < _whole(F.col("a")) * ABSORBED_PERCENT))
            .select("lang", "phrase", "a", "worst.*"))
    return (numbered(firm, [F.desc("score"), F.desc("a"), F.asc("phrase")], "lang").where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language of the documents."""
    return collocations(read(spark, data_dir, "documents"))
